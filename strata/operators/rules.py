"""Data-quality rules: drop, warn and fail actions, pass/fail reports, and quarantine.

A rule is a name, a boolean column that is TRUE when a row passes, and an action:

* ``drop`` - rows failing it are removed from the published table (and quarantined);
* ``warn`` - rows are kept; failures are only counted;
* ``fail`` - any failing row aborts the run before anything is published.

A rule passes only when its condition is TRUE; NULL counts as a failure. Every rule is evaluated to a
non-null boolean once, so ``keep`` and ``reject`` are exact complements and no row is lost to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import passes

DROP, WARN, FAIL = "drop", "warn", "fail"


@dataclass(frozen=True)
class Rule:
    """One named data-quality rule."""

    name: str
    condition: Column
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN, FAIL):
            raise ValueError(f"unknown rule action {self.action!r}")

    @property
    def passed(self) -> Column:
        return passes(self.condition)


class RuleViolation(RuntimeError):
    """Raised when a fail-level rule or check is broken; nothing should be published."""


def _of(rules: Sequence[Rule], *actions: str) -> list[Rule]:
    return [r for r in rules if r.action in actions]


def all_pass(rules: Sequence[Rule]) -> Column:
    """TRUE when every given rule passes (TRUE for an empty list)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passed
    return cond


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows passing every drop (and fail) rule; warn rules never remove rows."""
    return df.filter(all_pass(_of(rules, DROP, FAIL)))


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The exact complement of :func:`expect_or_drop`."""
    return df.filter(~all_pass(_of(rules, DROP, FAIL)))


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, action, passed, failed`` with passed + failed = input rows.

    All rules are counted in a single aggregation (partial counts per partition, one tiny shuffle),
    then the one-row result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(r.passed).alias(f"__p{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"__p{i}").alias("passed"))
        for i, r in enumerate(rules)
    ])).alias("r")
    return (counts.select("__rows", stacked)
            .select(F.col("r.rule").alias("rule"), F.col("r.action").alias("action"),
                    F.col("r.passed").cast("bigint").alias("passed"),
                    (F.col("__rows") - F.col("r.passed")).cast("bigint").alias("failed")))


def check_report(report: DataFrame) -> None:
    """Raise :class:`RuleViolation` if any fail-level rule in a :func:`rule_report` has failures."""
    bad = report.filter((F.col("action") == FAIL) & (F.col("failed") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r['rule']} ({r['failed']} rows)" for r in bad)
        raise RuleViolation(f"fail rules broken: {detail}")


def expect_or_fail(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Abort with :class:`RuleViolation` if any row breaks a fail rule; otherwise return ``df``.

    The check is one aggregation over ``df``; the input is returned unchanged (lazily) so the
    caller publishes it only after the check has passed.
    """
    fail_rules = _of(rules, FAIL)
    if fail_rules:
        check_report(rule_report(df, fail_rules))
    return df


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> DataFrame:
    """Attach pass counts as named observed metrics (works on streams: one set per micro-batch)."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(r.passed).alias(r.name) for r in rules]
    return df.observe(name, *metrics)
