"""Declarative quality rules, all evaluated together in one aggregation."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    get,
    isnan,
    lit,
    posexplode,
    when,
)

from orderlake.functions.columns import column
from orderlake.functions.numbers import zero_if_null
from orderlake.schema import CATEGORIES

PASSED = "Passed"
FAILED = "Failed"

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality constraint that a table must satisfy."""

    name: str

    @property
    @abstractmethod
    def requirement(self) -> str:
        """A human-readable description of the rule."""

    @abstractmethod
    def tally(self) -> Column:
        """Return the aggregate metric used to evaluate the rule. It is zero for empty input."""

    def violations(self, metric: Column) -> Column:
        """Derive the violation count from the rule's aggregate metric."""
        return metric


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule that is evaluated independently for each row."""

    column_name: str

    @abstractmethod
    def holds(self) -> Column:
        """Return a predicate for rows that satisfy the rule."""

    def broken(self) -> Column:
        """Return a predicate for rows that violate the rule. Nulls count as violations."""
        return ~self.holds().eqNullSafe(True)

    def tally(self) -> Column:
        return count_if(self.broken())


@dataclass(frozen=True)
class Complete(RowRule):
    """The column must not contain nulls."""

    @property
    def requirement(self) -> str:
        return f"{self.column_name} must not be null"

    def holds(self) -> Column:
        return column(self.column_name).isNotNull()


@dataclass(frozen=True)
class Bound(RowRule):
    """Every value must meet a threshold. NaN, which Spark sorts above all numbers, always fails."""

    comparison: str
    threshold: float

    @property
    def requirement(self) -> str:
        return f"{self.column_name} must be {self.comparison} {self.threshold}"

    def holds(self) -> Column:
        value = column(self.column_name)
        return COMPARISONS[self.comparison](value, self.threshold) & ~isnan(value)


@dataclass(frozen=True)
class InSet(RowRule):
    """Every value must exactly match one of the allowed values."""

    allowed: Sequence[str]

    @property
    def requirement(self) -> str:
        return f"{self.column_name} must be one of [{', '.join(self.allowed)}]"

    def holds(self) -> Column:
        return column(self.column_name).isin(list(self.allowed))


@dataclass(frozen=True)
class Unique(Rule):
    """The column must not contain duplicates. Nulls are ignored."""

    column_name: str

    @property
    def requirement(self) -> str:
        return f"{self.column_name} must not repeat"

    def tally(self) -> Column:
        value = column(self.column_name)
        return count(value) - count_distinct(value)


@dataclass(frozen=True)
class RowCount(Rule):
    """The row count must meet a threshold."""

    comparison: str
    threshold: float

    @property
    def requirement(self) -> str:
        return f"the row count must be {self.comparison} {self.threshold}"

    def tally(self) -> Column:
        return count("*")

    def violations(self, metric: Column) -> Column:
        return (~COMPARISONS[self.comparison](metric, self.threshold)).cast("bigint")


VALUE_RULES = (
    Bound("amount_not_negative", "amount", ">=", 0),
    Bound("quantity_positive", "quantity", ">", 0),
    InSet("category_known", "category", CATEGORIES),
)

# The seven rules that orders must pass to be published.
ORDER_RULES = (
    Complete("order_id_complete", "order_id"),
    Unique("order_id_unique", "order_id"),
    Complete("event_time_complete", "event_time"),
    *VALUE_RULES,
    RowCount("has_rows", ">", 0),
)


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows_checked`` and ``violations_by_rule`` per group, or for the whole table."""
    violations = array(*(rule.violations(rule.tally()) for rule in rules))
    return df.groupBy(*by).agg(
        count("*").alias("rows_checked"), violations.alias("violations_by_rule")
    )


def to_outcomes(violation_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Convert violation counts to outcomes. A group with null counts is treated as empty."""
    empty_violations = array(*(rule.violations(lit(0)) for rule in rules))
    exploded_violations = posexplode(coalesce("violations_by_rule", empty_violations))
    rule_name = get(lit([rule.name for rule in rules]), "index")
    requirement = get(lit([rule.requirement for rule in rules]), "index")
    reason = format_string("%s (violations: %d)", requirement, "violations")
    is_failed = col("violations") > 0
    return violation_counts.select(
        "*", exploded_violations.alias("index", "violations")
    ).select(
        *violation_counts.drop("rows_checked", "violations_by_rule").columns,
        rule_name.alias("rule"),
        when(is_failed, FAILED).otherwise(PASSED).alias("outcome"),
        zero_if_null("rows_checked").alias("rows_checked"),
        "violations",
        when(is_failed, reason).alias("failure_reason"),
    )


def evaluate(
    df: DataFrame, rules: Sequence[Rule] = ORDER_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the outcome, row count, violation count and failure reason per group and rule."""
    return to_outcomes(count_violations(df, rules, by), rules)


def failed_rule_names(rules: Sequence[RowRule] = VALUE_RULES) -> Column:
    """Return the sorted, comma-separated names of the rules a row violates, or an empty string."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return concat_ws(",", *(when(rule.broken(), rule.name) for rule in sorted_rules))
