"""Suggest data quality rules from published orders for columns the quality gate does not check."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, percentile_approx
from pyspark.sql.types import NumericType, StringType

from orderlake.functions.columns import column
from orderlake.functions.numbers import finite_or_null
from orderlake.operators.sketches import QUANTILE_ACCURACY, find_hot_keys
from orderlake.quality.rules import ORDER_RULES, Rule
from orderlake.quality.rulesets import evaluate_definitions
from orderlake.schema import DATE_PARTS
from orderlake.sources.tables import create_inline_table

RULESET = "suggested"

# Minimum fraction of values that must satisfy a candidate rule; the rest are treated as bad data.
MIN_SUPPORT = 0.95
# Minimum fraction of rows a string must appear in to count as a valid value rather than a typo.
MIN_VALUE_SHARE = 0.01
# Range bounds are derived from these quantiles so that a few outliers cannot widen them.
RANGE_QUANTILES = (0.001, 0.999)

_SUGGESTION_SCHEMA = """
    rule_id bigint, ruleset string, rule_kind string, column_name string, comparison string,
    threshold double, allowed_values array<string>, similar_rule_id bigint
"""


def suggest_rules(
    orders: DataFrame,
    existing: Sequence[Mapping] = (),
    active_rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Suggest completeness, range and allowed-value rules as rows for a rule table.

    Each rule is evaluated against all orders. ``violations`` and ``support`` report the results,
    and ``ready`` marks rules with no violations, which can be enforced immediately.
    ``similar_rule_id`` identifies an ``existing`` rule that constrains the column in the same way.
    """
    checked_columns = {getattr(rule, "column_name", None) for rule in active_rules}
    unchecked_df = orders.drop(*DATE_PARTS, *filter(None, checked_columns))
    candidates = sorted(_generate_candidate_rules(unchecked_df), key=_rule_key)
    first_id = 1 + max((rule["rule_id"] for rule in existing), default=0)
    rules_by_id_desc = sorted(existing, key=lambda rule: -rule["rule_id"])
    rule_ids = {_rule_key(rule): rule["rule_id"] for rule in rules_by_id_desc}
    definitions = [
        rule
        | {
            "rule_id": rule_id,
            "ruleset": RULESET,
            "similar_rule_id": rule_ids.get(_rule_key(rule)),
        }
        for rule_id, rule in enumerate(candidates, start=first_id)
    ]
    results_df = evaluate_definitions(orders, definitions).select(
        "rule_id",
        "violations",
        (1 - col("violations") / max(1, orders.count())).alias("support"),
        (col("violations") == 0).alias("ready"),
    )
    return create_inline_table(
        orders.sparkSession, definitions, _SUGGESTION_SCHEMA
    ).join(results_df, "rule_id")


def _rule_key(rule: Mapping) -> tuple:
    """Return a key of the rule's column, kind and, for bounds, comparison direction."""
    return (
        rule.get("column_name"),
        rule["rule_kind"],
        (rule.get("comparison") or "")[:1],
    )


def _generate_candidate_rules(df: DataFrame) -> Iterator[dict]:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    range_exprs = (
        percentile_approx(
            finite_or_null(column(name)), RANGE_QUANTILES, 5 * QUANTILE_ACCURACY
        )
        for name in numeric_cols
    )
    count_exprs = (count(column(name)) for name in df.columns)
    total, counts, ranges = df.agg(
        count("*"), array(*count_exprs), array(*range_exprs)
    ).first()
    non_null_counts = dict(zip(df.columns, counts))

    for name in df.columns:
        if non_null_counts[name] and non_null_counts[name] >= MIN_SUPPORT * total:
            yield {"rule_kind": "complete", "column_name": name}
    for name, quantiles in zip(numeric_cols, ranges):
        if quantiles:
            bound = {"rule_kind": "bound", "column_name": name}
            yield bound | {
                "comparison": ">=",
                "threshold": 0.0 - _round_up(-quantiles[0]),
            }
            yield bound | {"comparison": "<=", "threshold": _round_up(quantiles[1])}

    # Safe to collect: each column has at most 1 / MIN_VALUE_SHARE frequent values.
    frequent = (
        find_hot_keys(df, string_cols, MIN_VALUE_SHARE).collect() if string_cols else []
    )
    for name in string_cols:
        values = {
            row.key_value: row.estimated_rows
            for row in frequent
            if row.column_name == name
        }
        if values and sum(values.values()) >= MIN_SUPPORT * non_null_counts[name]:
            yield {
                "rule_kind": "in_set",
                "column_name": name,
                "allowed_values": sorted(values),
            }


def _round_up(value: float) -> float:
    """Round up to one significant digit: 396.2 gives 400, and -2.07 gives -2."""
    if value == 0:
        return 0.0
    exponent = math.floor(math.log10(abs(value)))
    return float(f"{math.ceil(round(value / 10.0**exponent, 9))}e{exponent}")
