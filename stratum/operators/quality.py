"""Named data-quality rules that warn, drop or fail.

A rule is a SQL predicate with an action.  A NULL predicate counts as a
violation.  Every rule is evaluated on every input row before any row is
dropped, so for each rule ``passed + failed`` equals the input row count.

* ``warn`` keeps violating rows and counts them.
* ``drop`` removes violating rows and counts them.
* ``fail`` stops the write: the first violating row raises an error naming the
  rule, so a streaming batch commits nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r} for rule {self.name}")

    def ok(self) -> Column:
        """TRUE where the row passes; NULL predicates fail."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def violation_metrics(rules: list[Rule]) -> list[Column]:
    """Aggregate columns: the input row count and one failure count per rule."""
    cols = [F.count(F.lit(1)).alias("rows")]
    cols += [F.count_if(~r.ok()).alias(r.name) for r in rules]
    return cols


def enforce(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply the rules' actions: drop violating rows of drop rules, raise on fail rules."""
    out = df
    for r in rules:
        if r.action == "fail":
            message = F.lit(f"data-quality rule {r.name} failed: {r.predicate}")
            out = out.filter(F.when(r.ok(), F.lit(True)).otherwise(F.raise_error(message)))
    drops = [r.ok() for r in rules if r.action == "drop"]
    for ok in drops:
        out = out.filter(ok)
    return out


def apply_rules(df: DataFrame, rules: list[Rule], metrics_name: str | None = None) -> DataFrame:
    """Count violations with ``observe`` (before any drop), then enforce the rules.

    On a stream the counts of each micro-batch appear in the query progress
    under ``metrics_name``; on a batch pass a ``pyspark.sql.Observation``
    name the same way.  Filters after ``observe`` are not pushed below it, so
    the counts always cover every input row.
    """
    observed = df.observe(metrics_name, *violation_metrics(rules)) if metrics_name else df
    return enforce(observed, rules)


def rule_report(df: DataFrame, dataset: str, rules: list[Rule]) -> DataFrame:
    """Passed and failed rows per rule over ``df``: one aggregate pass, then unpivot.

    Columns: dataset, rule, action, passed, failed.
    """
    sums = df.agg(*violation_metrics(rules))
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                     (F.col("rows") - F.col(r.name)).alias("passed"),
                     F.col(r.name).alias("failed")) for r in rules]
    return (sums.select(F.explode(F.array(*rows)).alias("m"))
            .select(F.lit(dataset).alias("dataset"), "m.rule", "m.action",
                    F.col("m.passed").cast("bigint").alias("passed"),
                    F.col("m.failed").cast("bigint").alias("failed")))


def rule_report_by(df: DataFrame, dataset: str, rules: list[Rule], group_cols: list[str]) -> DataFrame:
    """Like :func:`rule_report`, with one set of rows per group (e.g. per refresh run)."""
    sums = df.groupBy(*group_cols).agg(*violation_metrics(rules))
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                     (F.col("rows") - F.col(r.name)).alias("passed"),
                     F.col(r.name).alias("failed")) for r in rules]
    return (sums.select(*group_cols, F.explode(F.array(*rows)).alias("m"))
            .select(*group_cols, F.lit(dataset).alias("dataset"), "m.rule", "m.action",
                    F.col("m.passed").cast("bigint").alias("passed"),
                    F.col("m.failed").cast("bigint").alias("failed")))
