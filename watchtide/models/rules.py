"""A shallow decision tree that classifies slow requests, expressed as rules."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.events import FLAT_EVENT_COLUMNS, explode_dimensions, is_slow
from watchtide.functions.statistics import exact
from watchtide.functions.time import utc_date
from watchtide.sources.scratch import materialize

RULE_DIMENSIONS = ("feature", "region", "os", "app_version", "country", "event_date")


@dataclass(frozen=True)
class Condition:
    """A null-safe ``name=value`` or ``name!=value`` predicate. Nulls match only the latter."""

    name: str
    value: str
    equal: bool

    def __str__(self) -> str:
        return f"{self.name}{'=' if self.equal else '!='}{self.value}"

    def holds(self) -> Column:
        return F.col(self.name).eqNullSafe(self.value) == self.equal


Rule = tuple[Condition, ...]


def _assign_rule_ids(event_counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule_id``, the 1-based index of the single rule that each row matches."""
    matches = [reduce(and_, [c.holds() for c in rule], F.lit(True)) for rule in rules]
    return event_counts.withColumn(
        "rule_id", F.array_position(F.array(*matches), True).cast("int")
    )


def _find_best_splits(
    event_counts: DataFrame, rules: list[Rule]
) -> dict[int, tuple[str, str]]:
    """Return the split that most reduces each rule's Gini impurity, omitting rules with no gain."""
    assigned = _assign_rule_ids(event_counts, rules)
    rule_totals = assigned.groupBy("rule_id").agg(
        F.sum("events").alias("n"), F.sum("slow_events").alias("k")
    )
    candidate_splits = (
        assigned.select("*", explode_dimensions(RULE_DIMENSIONS))
        .where(F.col("dimension_value").isNotNull())
        .groupBy("rule_id", "dimension", "dimension_value")
        .agg(F.sum("events").alias("events"), F.sum("slow_events").alias("slow_events"))
    )
    # The impurity decrease is proportional to contrast**2 over the parent and child node sizes.
    contrast = (exact("slow_events") * F.col("n") - exact("k") * F.col("events")).cast(
        "double"
    )
    gain = F.try_divide(contrast**2 / F.col("events"), F.col("n") - F.col("events"))
    condition = F.struct("dimension", "dimension_value")
    best_splits = (
        candidate_splits.join(rule_totals, "rule_id")
        .where(gain > 0)
        .groupBy("rule_id")
        .agg(F.min_by(condition, F.struct(-gain, condition)))
    )
    return dict(best_splits.collect())


def fit_slow_request_rules(events: DataFrame, max_conditions: int = 4) -> DataFrame:
    """Fit mutually exclusive, exhaustive rules that separate slow events from normal ones.

    Events are pre-aggregated once per combination of dimension values. Each tree level then takes
    one aggregation over those counts, and only the best splits are collected to the driver.
    """
    event_counts = materialize(
        events.select(*FLAT_EVENT_COLUMNS, utc_date("event_time").alias("event_date"))
        .groupBy(*RULE_DIMENSIONS)
        .agg(F.count("*").alias("events"), F.count_if(is_slow()).alias("slow_events"))
        .withColumn("event_date", F.col("event_date").cast("string"))
    )
    rules: list[Rule] = [()]
    for _ in range(max_conditions):
        splits = _find_best_splits(event_counts, rules)
        if not splits:
            break
        next_rules: list[Rule] = []
        for rule_id, rule in enumerate(rules, start=1):
            if rule_id in splits:
                next_rules += [
                    (*rule, Condition(*splits[rule_id], equal))
                    for equal in (True, False)
                ]
            else:
                next_rules.append(rule)
        rules = next_rules

    rule_descriptions = F.array(
        *[F.lit([str(c) for c in rule]).cast("array<string>") for rule in rules]
    )
    return (
        _assign_rule_ids(event_counts, rules)
        .groupBy("rule_id")
        .agg(F.sum("events").alias("events"), F.sum("slow_events").alias("slow_events"))
        .select(
            "rule_id",
            F.element_at(rule_descriptions, F.col("rule_id")).alias("conditions"),
            "events",
            "slow_events",
        )
    )
