"""Type inference and schema drift detection for the top-level fields of JSON Lines records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    bool_and,
    col,
    count,
    explode,
    from_json,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    schema_of_variant,
    size,
    try_parse_json,
    when,
)

from orderlake.schema import NUMERIC_TYPES, ORDER_FIELDS, TEXT_FIELDS

_LARGEST_BIGINT = float(2**63)


def _fields(payload_col: str) -> Column:
    return try_parse_json(payload_col).try_cast("map<string, variant>")


def _to_json_type(variant_type: Column) -> Column:
    """Map a Spark variant type to its JSON type name."""
    return (
        when(variant_type.isNull(), "missing")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each top-level field in ``payload``.

    Types and counts are computed in one pass. Unlike the JSON reader's schema inference, this treats
    field names as case-sensitive and never treats an empty string as null.
    """
    field_values = records.select(
        "payload", explode(_fields("payload")).alias("field_name", "value")
    )
    typed_values = field_values.withColumn("type", schema_of_variant("value"))
    json_type = col("kind")

    # Beyond 64 bits, the parsed type no longer identifies integer literals, so check the raw text.
    exceeds_bigint = (json_type == "number") & (
        F.abs(col("value").try_cast("double")) >= _LARGEST_BIGINT
    )
    raw_value = from_json("payload", "map<string, string>")[col("field_name")]
    is_integer = (col("type") == "BIGINT") | when(
        exceeds_bigint, raw_value.rlike(r"^-?\d+\z")
    ).otherwise(False)

    type_counts = (
        typed_values.withColumn("kind", _to_json_type(col("type")))
        .groupBy("field_name", "kind", is_integer.alias("whole"))
        .count()
    )

    def all_non_null_match(condition: Column) -> Column:
        return bool_and(when(json_type != "null", condition))

    data_type = (
        when(all_non_null_match(col("whole")), "bigint")
        .when(all_non_null_match(json_type == "number"), "double")
        .when(all_non_null_match(json_type == "boolean"), "boolean")
        .when(all_non_null_match(json_type == "object"), "struct")
        .when(all_non_null_match(json_type == "array"), "array")
        .otherwise("string")
    )
    non_null_count = F.sum(when(json_type != "null", col("count")).otherwise(0))
    return type_counts.groupBy("field_name").agg(
        data_type.alias("data_type"), non_null_count.alias("filled")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report when each field of well-formed records was first and last seen with each JSON type.

    An order field that is absent from a payload is reported as ``missing``.
    """
    missing_fields = array_except(lit(list(ORDER_FIELDS)), map_keys("fields"))
    null_values = array_repeat(lit(None).cast("variant"), size("absent"))
    all_fields = map_concat("fields", map_from_arrays("absent", null_values))
    field_name = col("field_name")
    json_type = col("json_kind")
    is_expected = (field_name.isin(*NUMERIC_TYPES) & (json_type == "number")) | (
        field_name.isin(*TEXT_FIELDS) & (json_type == "string")
    )
    return (
        records.withColumn("fields", _fields("payload"))
        .withColumn("absent", missing_fields)
        .select("arrived_at", explode(all_fields).alias("field_name", "value"))
        .withColumn("type", schema_of_variant("value"))
        .groupBy("field_name", _to_json_type(col("type")).alias("json_kind"))
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )
