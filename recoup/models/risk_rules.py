"""Interpretable risk rules taken from the leaves of a shallow decision tree.

The tree is grown from one histogram of the whole portfolio per level. Split thresholds come from fixed grids,
such as whole years of age, so the rules are easy to review and deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from recoup.schemas import Schema
from recoup.sources.frames import create_small_df
from recoup.sources.workspace import materialize

RULES_SCHEMA: Schema = {
    "rule_no": "int",
    "rule_text": "string",
    "borrowers": "bigint",
    "defaults": "bigint",
    "default_rate": "double",
}


class _ThresholdGrid(NamedTuple):
    """A feature's candidate thresholds ``step / per_unit`` from 0 to ``top``, where ``step`` is the bin index."""

    feature: str
    per_unit: int
    top: int

    def step_sql(self) -> str:
        """Return SQL for the index of the first threshold at or above the feature value. Nulls map to bin 0."""
        nearest_sql = f"rint({self.feature} * {self.per_unit})"
        bin_sql = f"{nearest_sql} + IF({self.feature} > {nearest_sql} / {self.per_unit}, 1, 0)"
        return f"int(least(greatest({bin_sql}, 0), {self.top * self.per_unit + 1}))"


_THRESHOLD_GRIDS = (
    _ThresholdGrid("ext_score_avg", per_unit=100, top=1),
    _ThresholdGrid("dti", per_unit=100, top=2),
    _ThresholdGrid("age_years", per_unit=1, top=100),
    _ThresholdGrid("employment_years", per_unit=2, top=50),
    _ThresholdGrid("region_rating_client", per_unit=1, top=3),
)


class _Condition(NamedTuple):
    grid: _ThresholdGrid
    comparison: str
    step: int


@dataclass(frozen=True)
class _Rule:
    conditions: tuple[_Condition, ...]
    borrowers: int
    defaults: int

    @property
    def text(self) -> str:
        predicates = (
            f"{grid.feature} {op} {step / grid.per_unit:g}"
            for grid, op, step in self.conditions
        )
        return " AND ".join(predicates) or "TRUE"

    @property
    def steps_sql(self) -> str:
        """The rule as a SQL predicate on bin indices instead of raw feature values."""
        return (
            " AND ".join(
                f"{grid.feature} {op} {step}" for grid, op, step in self.conditions
            )
            or "TRUE"
        )

    @property
    def log_likelihood(self) -> float:
        class_counts = (self.defaults, self.borrowers - self.defaults)
        return sum(
            count * math.log(count / self.borrowers) for count in class_counts if count
        )

    def narrowed(self, condition: _Condition, borrowers: int, defaults: int) -> "_Rule":
        """Return the rule with ``condition`` added, replacing any looser one with the same feature and operator."""
        other_conditions = tuple(
            other for other in self.conditions if other[:2] != condition[:2]
        )
        return _Rule((*other_conditions, condition), borrowers, defaults)


def learn_rules(
    profiles: DataFrame, depth: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Learn disjoint rules that cover all labelled borrowers, riskiest first, each covering at least ``min_share``.

    A missing value satisfies every ``<=`` condition and no ``>`` condition.
    """
    bin_exprs = (f"{grid.step_sql()} AS {grid.feature}" for grid in _THRESHOLD_GRIDS)
    binned = materialize(
        profiles.filter("target IN (0, 1)").selectExpr("target", *bin_exprs)
    )
    total, defaults = binned.agg(F.count("*"), F.sum("target")).first()
    rules = [_Rule((), total, defaults)] if total else []
    for _ in range(depth if total else 0):
        histograms, min_borrowers = (
            _compute_histograms(binned, rules),
            min_share * total,
        )
        rules = [
            leaf
            for rule_index, rule in enumerate(rules)
            for leaf in _find_best_split(
                rule,
                [
                    histograms[rule_index, grid_index]
                    for grid_index in range(len(_THRESHOLD_GRIDS))
                ],
                min_borrowers,
            )
        ]
    ranked = sorted(
        rules, key=lambda rule: (-rule.defaults / rule.borrowers, rule.text)
    )
    rows = [
        (
            rule_no,
            rule.text,
            rule.borrowers,
            rule.defaults,
            rule.defaults / rule.borrowers,
        )
        for rule_no, rule in enumerate(ranked, 1)
    ]
    return create_small_df(profiles.sparkSession, rows, RULES_SCHEMA)


def _compute_histograms(
    binned: DataFrame, rules: Sequence[_Rule]
) -> dict[tuple[int, int], list[Row]]:
    """Count borrowers and defaults per rule, feature and bin. Collects a few thousand rows at most."""
    when_clauses = " ".join(
        f"WHEN {rule.steps_sql} THEN {rule_index}"
        for rule_index, rule in enumerate(rules)
    )
    features_sql = ", ".join(grid.feature for grid in _THRESHOLD_GRIDS)
    counts = (
        binned.selectExpr(
            f"CASE {when_clauses} END AS rule",
            f"array({features_sql}) AS steps",
            "target",
        )
        .selectExpr("rule", "posexplode(steps) AS (grid, step)", "target")
        .groupBy("rule", "grid", "step")
        .agg(F.count("*").alias("borrowers"), F.sum("target").alias("defaults"))
    )
    histograms = defaultdict(list)
    for row in sorted(counts.collect()):
        histograms[row.rule, row.grid].append(row)
    return histograms


def _find_best_split(
    rule: _Rule, histograms: Sequence[Sequence[Row]], min_borrowers: float
) -> Sequence[_Rule]:
    """Return the two child rules with the highest log-likelihood, or the rule itself if no valid split improves it."""
    valid_splits = (
        split
        for grid, histogram in zip(_THRESHOLD_GRIDS, histograms, strict=True)
        for split in _iter_candidate_splits(rule, grid, histogram)
        if min(leaf.borrowers for leaf in split) >= min_borrowers
    )
    return max(
        [(rule,), *valid_splits],
        key=lambda split: sum(leaf.log_likelihood for leaf in split),
    )


def _iter_candidate_splits(
    rule: _Rule, grid: _ThresholdGrid, histogram: Sequence[Row]
) -> Iterator[tuple[_Rule, _Rule]]:
    borrowers = defaults = 0
    for row in histogram[:-1]:
        borrowers = borrowers + row.borrowers
        defaults = defaults + row.defaults
        yield (
            rule.narrowed(_Condition(grid, "<=", row.step), borrowers, defaults),
            rule.narrowed(
                _Condition(grid, ">", row.step),
                rule.borrowers - borrowers,
                rule.defaults - defaults,
            ),
        )
