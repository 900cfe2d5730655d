"""Audits of the data that curation silently casts, drops or leaves unvalidated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from orderlake.functions.numbers import parse_number, round_money
from orderlake.functions.times import parse_instant, utc_date
from orderlake.operators.joins import find_hot_keys, salted_join, prefilter_by_keys
from orderlake.operators.shaping import (
    curate,
    filter_valid_keys,
    normalize_category,
    parse_event_time,
)
from orderlake.quality.profiling import pad_missing_column_counts
from orderlake.schema import NUMERIC_TYPES, ORDER_FIELDS
from orderlake.sources.scratch import materialize


def count_cast_losses(events: DataFrame) -> DataFrame:
    """Count the values that casting nulls or truncates, per typed field of an all-string feed.

    Only unparseable strings are shuffled as distinct keys; the rest aggregate into a few counters.
    """

    def classify_cast(name: str) -> Column:
        raw_value = col(name)
        parsed = (
            parse_instant(raw_value)
            if name == "event_time"
            else parse_number(raw_value)
        )
        converted = parsed.try_cast(NUMERIC_TYPES.get(name, "timestamp"))
        outcome = when(raw_value.isNull(), "missing").when(
            converted.isNull(), "unreadable"
        )
        if NUMERIC_TYPES.get(name) == "int":
            outcome = outcome.when(parsed % 1 != 0, "truncated")
        return struct(
            outcome.otherwise("exact").alias("fate"), raw_value.alias("text")
        ).alias(name)

    def count_outcomes(*outcomes: str) -> Column:
        return F.sum(when(col("fate").isin(*outcomes), col("count")).otherwise(0))

    column_names = ["event_time", *NUMERIC_TYPES]
    invalid_value = when(col("value.fate") == "unreadable", col("value.text"))
    outcome_counts = (
        events.select(*map(classify_cast, column_names))
        .unpivot([], column_names, "column_name", "value")
        .groupBy(
            "column_name",
            col("value.fate").alias("fate"),
            invalid_value.alias("offender"),
        )
        .count()
    )
    frequency_sort_key = struct(-col("count"), "offender")
    top_invalid_value = F.min(when(col("offender").isNotNull(), frequency_sort_key))[
        "offender"
    ]
    return (
        pad_missing_column_counts(outcome_counts, column_names)
        .groupBy("column_name")
        .agg(
            count_outcomes("missing").alias("missing"),
            count_outcomes("unreadable").alias("unreadable"),
            count_outcomes("exact", "truncated").alias("converted"),
            count_outcomes("truncated").alias("truncated"),
            top_invalid_value.alias("top_unreadable"),
        )
    )


def find_inconsistent_amounts(orders: DataFrame) -> DataFrame:
    """Return rows whose amount is not quantity times unit price to the cent, or is unverifiable."""
    difference = col("difference")
    finding = when(difference > 0, "overcharged").when(difference < 0, "undercharged")
    return (
        orders.select("order_id", "event_time", "quantity", "unit_price", "amount")
        .withColumn("expected_amount", round_money(col("quantity") * col("unit_price")))
        .withColumn("difference", round_money(col("amount") - col("expected_amount")))
        .filter(~difference.eqNullSafe(0))
        .withColumn("finding", finding.otherwise("uncheckable"))
    )


def curation_funnel(events: DataFrame) -> DataFrame:
    """Count the raw rows received, dropped (by reason) and kept per arrival date."""
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    drop_reason = (
        when(col("order_id").isNull(), "no_order_id")
        .when(~col("has_time"), "no_event_time")
        .when(col("event_time").isNull(), "bad_event_time")
    )
    invalid_key_reasons = ("no_order_id", "no_event_time", "bad_event_time")
    received_counts = (
        parse_event_time(events.withColumn("has_time", col("event_time").isNotNull()))
        .select(arrival_date, drop_reason.alias("fate"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("received"),
            *(
                count_if(col("fate") == reason).alias(reason)
                for reason in invalid_key_reasons
            ),
        )
    )
    curated_counts = curate(events).groupBy(arrival_date).agg(count("*").alias("kept"))
    duplicates = col("received") - sum(map(col, (*invalid_key_reasons, "kept")))
    return (
        received_counts.join(curated_counts, "arrival_date", "left")
        .fillna(0, ["kept"])
        .select(
            "arrival_date",
            "received",
            *invalid_key_reasons,
            duplicates.alias("duplicates"),
            "kept",
        )
    )


def find_duplicate_conflicts(events: DataFrame) -> DataFrame:
    """Report orders with conflicting duplicates, the differing fields and any tie for earliest.

    Most orders occur once and are filtered out by a count over the ID column alone. The rest go
    through two aggregations with fixed-size results, so duplicates are never collected into a list.
    """
    key = ["order_id"]
    duplicate_ids = materialize(
        events.groupBy(key).count().filter("count > 1"), "repeated-ids"
    )
    duplicates = salted_join(
        prefilter_by_keys(events, duplicate_ids, key),
        duplicate_ids,
        key,
        "semi",
        find_hot_keys(events, key),
    )
    versions = (
        normalize_category(filter_valid_keys(duplicates)).groupBy(*ORDER_FIELDS).count()
    )
    compared_fields = sorted(set(ORDER_FIELDS) - {"order_id"})

    def name_if_conflicting(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return when(partly_null | (F.min(name) != F.max(name)), name)

    # Find the lowest and highest version IDs at the earliest event time; they differ on a tie.
    micros = unix_micros("event_time")
    min_version = F.min(struct(micros, "version"))
    max_version = F.max(struct(-micros, "version"))
    versions_with_id = versions.withColumn("version", monotonically_increasing_id())
    orders = versions_with_id.groupBy("order_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        concat_ws(",", *map(name_if_conflicting, compared_fields)).alias(
            "differing_fields"
        ),
        (min_version["version"] != max_version["version"]).alias("tied"),
    )
    return orders.filter(col("versions") > 1)


def reconcile(events: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile the orders derived from raw events against the curated table, by order ID.

    Both sides are reduced to one row per ID before the join, which reuses those shuffles.
    """
    detail_fields = (
        name for name in ORDER_FIELDS if name not in ("order_id", "event_time")
    )
    order_struct = struct("event_time", *detail_fields)
    expected = curate(events).select("order_id", order_struct.alias("raw"))
    actual = published.groupBy("order_id").agg(
        F.min(order_struct).alias("stored"), count("*").alias("stored_rows")
    )
    status = (
        when(col("stored").isNull(), "raw_only")
        .when(col("raw").isNull(), "curated_only")
        .when(col("stored_rows") > 1, "repeated")
        .when(col("raw") == col("stored"), "matched")
        .otherwise("differs")
    )
    comparison = expected.join(actual, "order_id", "full").select(
        "order_id",
        status.alias("status"),
        col("raw.event_time").alias("raw_time"),
        col("stored.event_time").alias("stored_time"),
        "stored_rows",
    )
    return comparison.fillna(0, ["stored_rows"])
