"""User-defined quality rules, stored as rows of a table.

Each row has ``rule_id``, ``ruleset``, ``rule_kind`` (complete, unique, bound, in_set or row_count)
and, depending on the kind, ``column_name``, ``comparison``, ``threshold`` and ``allowed_values``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StringType, StructType

from orderlake.quality.rules import (
    COMPARISONS,
    Bound,
    Complete,
    InSet,
    RowCount,
    Rule,
    Unique,
    evaluate,
)
from orderlake.sources.tables import create_inline_table

ERROR = "Error"
RULES_PER_SCAN = 500


def read_definitions(rule_table: DataFrame) -> list[dict]:
    """Collect the rule definitions to the driver, which needs them all to build expressions."""
    return [row.asDict() for row in rule_table.toLocalIterator()]


def to_rule(definition: Mapping, schema: StructType) -> Rule | None:
    """Build a rule, or return None if the definition is incomplete or does not match the schema."""
    name = str(definition["rule_id"])
    column_name = definition.get("column_name")
    data_type = schema[column_name].dataType if column_name in schema.names else None
    comparison = definition.get("comparison")
    threshold = definition.get("threshold")
    has_valid_comparison = comparison in COMPARISONS and threshold is not None
    allowed = definition.get("allowed_values")

    match definition["rule_kind"]:
        case "complete" if data_type is not None:
            return Complete(name, column_name)
        case "unique" if data_type is not None:
            return Unique(name, column_name)
        case "bound" if has_valid_comparison and isinstance(data_type, NumericType):
            return Bound(name, column_name, comparison, threshold)
        case "in_set" if allowed is not None and isinstance(data_type, StringType):
            return InSet(
                name, column_name, [value for value in allowed if value is not None]
            )
        case "row_count" if has_valid_comparison:
            return RowCount(name, comparison, threshold)
    return None


def evaluate_definitions(
    df: DataFrame, definitions: Sequence[Mapping], rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Return each rule's ``outcome`` and ``violations``, with one scan per ``rules_per_scan`` rules.

    A rule that cannot be evaluated has the outcome ``Error`` and does not affect the others.
    """
    definitions_df = create_inline_table(
        df.sparkSession, definitions, "rule_id bigint, ruleset string"
    )
    rules = [
        rule for definition in definitions if (rule := to_rule(definition, df.schema))
    ]
    if not rules:
        null_violations = lit(None).cast("bigint")
        return definitions_df.withColumns(
            {"outcome": lit(ERROR), "violations": null_violations}
        )
    batches = (
        rules[i : i + rules_per_scan] for i in range(0, len(rules), rules_per_scan)
    )
    outcomes = reduce(DataFrame.union, (evaluate(df, batch) for batch in batches))
    outcomes_by_id = outcomes.selectExpr(
        "CAST(rule AS bigint) AS rule_id", "outcome", "violations"
    )
    return definitions_df.join(outcomes_by_id, "rule_id", "left").fillna(
        ERROR, ["outcome"]
    )
