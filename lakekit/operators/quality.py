"""Data-quality checks and the gate that blocks a load when a check fails.

Every check is one aggregate pass over the table; only the small report (one row per rule) is ever
brought to the driver, by ``enforce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when at least one quality rule fails; lists every failed rule."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        text = "; ".join(f"{f.get('table_name', '')}{'.' if f.get('table_name') else ''}{f['rule']} observed {f['observed']}" for f in failures)
        super().__init__(f"quality gate failed: {text}")


def quality_report(df: DataFrame, key: str = "id", not_null: Sequence[str] = ("email",), table_name: str | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``observed``, ``passed``.

    not_empty       observed = rows; passes when above 0.
    <col>_not_null  observed = rows whose column is NULL; passes at 0 (an empty string passes).
    <key>_unique    observed = rows minus distinct non-NULL keys, so a NULL key counts as a repeat.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    measures += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    measures.append(F.count_distinct(F.col(key)).alias("distinct_keys"))
    totals = df.agg(*measures)
    rules = [("not_empty", F.col("rows"), F.col("rows") > 0)]
    rules += [(f"{c}_not_null", F.col(f"null_{c}"), F.col(f"null_{c}") == 0) for c in not_null]
    surplus = F.col("rows") - F.col("distinct_keys")
    rules.append((f"{key}_unique", surplus, surplus == 0))
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), obs.cast("bigint").alias("observed"), ok.alias("passed")) for name, obs, ok in rules])
    )
    report = totals.select(rows.alias("r")).select("r.rule", "r.observed", "r.passed")
    if table_name is not None:
        report = report.select(F.lit(table_name).alias("table_name"), "*")
    return report


def failures(report: DataFrame) -> list[dict]:
    """Collect the (small) report and return its failed rules."""
    return [r.asDict() for r in report.collect() if not r["passed"]]


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` listing every failed rule of the report."""
    failed = failures(report)
    if failed:
        raise QualityGateError(failed)


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per required column, the rows where the value is NULL or the empty string."""
    totals = df.agg(*[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in columns]))
    return totals.select(rows.alias("r")).select("r.column_name", "r.violations")


def surplus_key_count(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct non-NULL keys: how many rows are surplus to their key."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("n"))


def row_counts(df: DataFrame, null_col: str) -> DataFrame:
    """Rows in total, with ``null_col`` NULL and with it set."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(null_col).isNull()).alias(f"rows_without_{null_col.removesuffix('_id')}"),
        F.count_if(F.col(null_col).isNotNull()).alias(f"rows_with_{null_col.removesuffix('_id')}"),
    )


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several layers side by side: one ``(layer, rows)`` row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows") for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per numeric column, typed.

    All statistics come from one aggregate pass; NULLs are ignored.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    totals = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                )
                for c in columns
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")
