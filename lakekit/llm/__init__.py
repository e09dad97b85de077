"""Operators that prepare text for training language models: each takes and returns DataFrames.

Filters (`urls`, `language`, `toxicity`), duplicate removal (`exact_copies`, `near_copies`, `repeats`),
benchmark decontamination (`contamination`), tokenizers (`token_counts`, `pieces`), document scores
(`pseudo_likelihood`), the main text of web pages (`main_text`), conversation repair (`dialogues`) and a
manifest with proofs (`merkle`). `jobs` applies them to a lake's tables. Nothing else in the library imports this
package.
"""
