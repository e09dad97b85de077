"""Repair of conversations whose turns were lost, emptied, repeated, cut short or given the wrong role.

A sound conversation has the roles ``(system? (user assistant)+)?``. A generalised LR parser reads the turns
as they are and may, at a cost, delete a turn, change its role or insert one. All parses go on side by side as
stacks that share what lies beneath; of stacks with the same top only the one with the smallest cost is kept,
of equal costs the one whose edits come first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space.
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
#: Initials of roles that may follow each other.
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that was cut short costs if it stays.
TRUNCATED_COST = 5

#: The role grammar ``P -> u a | s u a | P u a`` as an LR automaton. State 0 is the start, state 4 follows a P;
#: a conversation may end in either. No two stacks have the same top.
SHIFT = {(0, "s"): 1, (1, "u"): 2, (0, "u"): 3, (4, "u"): 5, (2, "a"): 6, (3, "a"): 7, (5, "a"): 8}
#: States in which a rule is complete, with the number of its symbols.
REDUCE = {6: 3, 7: 2, 8: 3}
GOTO = {0: 4}
FINAL = (0, 4)


class Stack(NamedTuple):
    """The top of a parser stack; what is beneath is shared with others."""

    state: int
    beneath: Stack | None

    def shift(self, role: str) -> Stack | None:
        """The stack after a role, reduced as far as possible; None if the role cannot stand here."""
        if (state := SHIFT.get((self.state, role))) is None:
            return None
        stack = Stack(state, self)
        if length := REDUCE.get(state):
            for _ in range(length):
                stack = stack.beneath
            stack = Stack(GOTO[stack.state], stack)
        return stack


class Parse(NamedTuple):
    """Edits so far; parses compare by cost, then by edits. Of equal costs none continues another, so later edits never turn the order."""

    cost: int
    edits: str
    stack: Stack

    def after(self, edit: str, stack: Stack, more: int = 0) -> Parse:
        return Parse(self.cost + COST[edit] + more, self.edits + edit, stack)


def _best(parses: Iterable[Parse]) -> dict[int, Parse]:
    """Merge parses with the same stack top."""
    best: dict[int, Parse] = {}
    for parse in parses:
        if (other := best.get(parse.stack.state)) is None or parse[:2] < other[:2]:
            best[parse.stack.state] = parse
    return best


def _with_inserts(parses: dict[int, Parse]) -> dict[int, Parse]:
    """The parses and all better ones that inserted turns lead to."""
    while True:
        inserted = [p.after(INSERT, stack) for p in parses.values() for role in ROLES if (stack := p.stack.shift(role))]
        merged = _best([*parses.values(), *inserted])
        if merged == parses:
            return parses
        parses = merged


def _with_turn(parses: dict[int, Parse], role: str, fault: str) -> dict[int, Parse]:
    """The parses after one turn. A blank (``b``) or repeated (``d``) one must go, one cut short (``t``) may stay at a cost."""
    found = [p.after(DELETE, p.stack) for p in parses.values()]
    if fault not in "bd":
        more = TRUNCATED_COST if fault == "t" else 0
        for p in parses.values():
            if stack := p.stack.shift(role):
                found.append(p.after(KEEP, stack, more))
            found += [p.after(REROLE, stack, more) for other in ROLES if (stack := p.stack.shift(other))]
    return _best(found)


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[str, ...]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns, each given as its role's initial (``-`` for others) and its fault or a dot."""
    parses = _with_inserts(_best([Parse(0, "", Stack(0, None))]))
    settled = []
    for i, (role, fault) in enumerate(turns):
        parses = _with_inserts(_with_turn(parses, role, fault))
        if i % 256 == 255:  # what all parses begin with is settled
            shared = len(commonprefix([p.edits for p in parses.values()]))
            settled.append(next(iter(parses.values())).edits[:shared])
            parses = {top: p._replace(edits=p.edits[shared:]) for top, p in parses.items()}
    cost, edits, _ = min(parses[top] for top in FINAL if top in parses)
    return cost, "".join(settled) + edits


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Role and text of the repaired turns. A turn whose role is changed or that is inserted gets the role due at its place."""
    repaired: list[tuple[str, str]] = []
    left = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit != DELETE:
            due = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
            repaired.append((role if edit == KEEP else due, text))
    return repaired


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, best edits and repaired turns of one conversation, given as number, role and text in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(SPACE)
        faults.append("b" if not body else "d" if (role, text) in seen else "." if body.endswith(SENTENCE_ENDS) else "t")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    cost, edits = cheapest_edits(tuple((i if i in ("s", "u", "a") else "-") + f for i, f in zip(initials, faults)))
    numbers = {number for number, _, _ in turns if number is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits([t[1:] for t in turns], edits)],
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
FOUND = ", ".join([*(f"{name} long" for name in COUNTS), "audit string", "repaired array<struct<role: string, text: string>>"])
ARROW_FOUND = [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one task, whose turns arrive in order."""
    if (first := next(batches, None)) is None:
        return
    schema = pa.schema([first.schema.field(0), *ARROW_FOUND])
    rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = ({schema.names[0]: of} | repair([row[1:] for row in own]) for of, own in groupby(rows, key=itemgetter(0)))
    while part := list(islice(found, 1000)):
        yield pa.RecordBatch.from_pylist(part, schema=schema)


def repaired_digest(repaired: Column) -> Column:
    """SHA-256 of repaired turns, written as ``role:text`` and joined by line breaks."""
    return F.sha2(F.array_join(F.transform(repaired, lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n"), 256)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, how many turns are ``blank``, ``duplicate`` or ``truncated``,
    ``illegal`` successions of roles, ``cost`` and ``audit`` of the best repair (one letter for each edit: D, I, K, R), and
    the ``repaired`` turns.

    Turns are taken by number, null first; those of one number by role and text. A null role or text counts as
    empty, null as a conversation of its own. An empty table gives no rows. A task reads its conversations one
    after the other and holds one at a time, which its repaired text must fit in anyway.
    """
    slim = turns.select(conversation, F.col(turn).cast("long").alias("number"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = slim.repartition(conversation).sortWithinPartitions(conversation, "number", "role", "text")
    return ordered.mapInArrow(_repair_batches, f"`{conversation}` {slim.schema[0].dataType.simpleString()}, {FOUND}")
