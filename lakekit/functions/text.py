"""Text cleaning and extraction expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown for an order that has no customer id.
MISSING_CUSTOMER_LABEL = "(sem cliente_id cadastrado)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    """Collapse whitespace runs to one space, trim, then capitalise each space-separated word.

    ``"  INÊS   sá "`` becomes ``"Inês Sá"``; words are split on spaces only, so ``"ana-maria"``
    becomes ``"Ana-maria"``. Applying it twice changes nothing.
    """
    return F.initcap(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def normalize_email(c: Column | str) -> Column:
    """Remove every whitespace character, including inner ones, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), r"\s+", ""))


def email_domain(c: Column | str) -> Column:
    """Everything after the first ``@``; empty when there is none; NULL stays NULL."""
    e = _col(c)
    return F.when(e.isNull(), F.lit(None)).otherwise(F.regexp_extract(e, r"^[^@]*@(.*)$", 1))


def label_missing(c: Column | str, label: str = MISSING_CUSTOMER_LABEL) -> Column:
    """The value as text, or ``label`` when it is NULL or empty."""
    return F.coalesce(F.nullif(_col(c).cast("string"), F.lit("")), F.lit(label))


def regex_capture(c: Column | str, pattern: str, group: int = 1) -> Column:
    """One capture group of the first match, NULL when nothing (or only an empty string) matches."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def nth_token(c: Column | str, position: int) -> Column:
    """The 1-based ``position``-th whitespace-separated token (leading whitespace ignored); NULL if missing.

    One anchored regular expression, compiled once per query rather than a split per row.
    """
    return F.nullif(F.regexp_extract(_col(c), r"^\s*(?:\S+\s+){%d}(\S+)" % (position - 1), 1), F.lit(""))


def nth_token_value(c: Column | str, position: int) -> Column:
    """Text after the first ``=`` of the ``position``-th token; NULL if the token is missing, has no
    ``=``, or nothing follows it."""
    return F.nullif(F.regexp_extract(_col(c), r"^\s*(?:\S+\s+){%d}[^=\s]*=(\S*)" % (position - 1), 1), F.lit(""))


def name_with_city(name: Column | str, city: Column | str, sep: str = " - ") -> Column:
    """Trimmed name, a separator and the city; NULL when either is NULL."""
    return F.concat(F.trim(_col(name)), F.lit(sep), _col(city))
