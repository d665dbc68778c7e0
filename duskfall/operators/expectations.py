"""Named row predicates that must hold before anything is published.

A rule holds for a row when its predicate is true; null counts as a
violation. There is no warn or drop mode: ``enforce`` aborts the query,
``violation_counts`` reports, ``require_counts`` checks them before a write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """Raised when a data expectation has violations."""


@dataclass(frozen=True)
class Rule:
    name: str
    holds: Column

    def broken(self) -> Column:
        return ~F.coalesce(self.holds, F.lit(False))


def enforce(df: DataFrame, rules: Sequence[Rule], keep: Column | None = None) -> DataFrame:
    """Return ``df``, or its rows where ``keep`` holds, but fail on the first row that breaks a
    rule, naming the first rule it breaks.

    Rules and ``keep`` are one condition, tested in this order. So no later step can drop a broken
    row before it is checked: a filter of its own could, as Spark moves filters and turns outer
    joins into inner ones.
    """
    verdict = F.lit(True) if keep is None else keep
    for rule in reversed(rules):
        failure = F.raise_error(F.lit(f"expectation failed: {rule.name}")).cast("boolean")
        verdict = F.when(rule.broken(), failure).otherwise(verdict)
    return df.where(verdict)


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its violation count, from a single aggregate pass."""
    agg = df.agg(*[F.count_if(r.broken()).alias(r.name) for r in rules])
    stack = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")


def require_counts(counts: DataFrame) -> None:
    """Raise if a (rule, violations) frame holds any non-zero count."""
    failed = [(r["rule"], r["violations"]) for r in counts.where("violations <> 0").collect()]
    if failed:
        detail = ", ".join(f"{k}={v}" for k, v in failed)
        raise ExpectationFailed(f"expectations failed: {detail}")
