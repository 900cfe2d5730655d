"""Audit and profiling plans for issues that the quality gate cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.resubmissions import find_resubmission_groups
from orderlake.plans import sql
from orderlake.quality import audits, profiling
from orderlake.schema import NUMERIC_TYPES, ORDER_FIELDS
from orderlake.sources.tables import load_table


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that casting would null or truncate, with the most common unparseable value."""
    return audits.count_cast_losses(load_table(spark, data_dir, "order_batches"))


def _cast_losses_sql(
    name: str, cast_expr: str, truncation_condition: str = "false"
) -> str:
    return f"""
        SELECT '{name}' AS column_name, count(*) - count({name}) AS missing,
               count({name}) - count({cast_expr}) AS unreadable, count({cast_expr}) AS converted,
               count({cast_expr}) FILTER ({truncation_condition}) AS truncated,
               (SELECT {name} FROM order_batches WHERE {name} IS NOT NULL AND {cast_expr} IS NULL
                GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1) AS top_unreadable
        FROM order_batches"""


_QUANTITY = sql.number("quantity")

CAST_LOSS_AUDIT_SQL = " UNION ALL ".join(
    [
        _cast_losses_sql("event_time", sql.parse_timestamp("event_time")),
        _cast_losses_sql(
            "quantity",
            f"try_cast(trunc({_QUANTITY}) AS INTEGER)",
            f"{_QUANTITY} % 1 != 0",
        ),
        _cast_losses_sql("unit_price", sql.number("unit_price")),
        _cast_losses_sql("amount", sql.number("amount")),
    ]
)


def amount_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published orders whose amount does not equal quantity times unit price."""
    return audits.find_inconsistent_amounts(
        load_table(spark, data_dir, "curated_orders")
    )


AMOUNT_CONSISTENCY_AUDIT_SQL = f"""
    SELECT order_id, event_time, quantity, unit_price, amount,
           {sql.round_to_cents("expected")} AS expected_amount,
           {sql.round_to_cents(sql.exact("amount") + " - expected")} AS difference,
           CASE WHEN difference > 0 THEN 'overcharged' WHEN difference < 0 THEN 'undercharged'
                ELSE 'uncheckable' END AS finding
    FROM (SELECT *, round(quantity * {sql.exact("unit_price")}, 2) AS expected FROM curated_orders)
    WHERE difference IS DISTINCT FROM 0"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order field of the raw events: nulls, distinct values, range and top value."""
    return profiling.profile_columns(
        load_table(spark, data_dir, "order_events"), ORDER_FIELDS
    )


def _profile_sql(name: str) -> str:
    measure_expr = (
        f"{name}::DOUBLE" if name in NUMERIC_TYPES else f"length({name})::DOUBLE"
    )
    return f"""
        FROM (SELECT '{name}' AS column_name, count(*) - count({name}) AS nulls,
                     count(DISTINCT {name}) AS distinct_values,
                     min({measure_expr}) AS minimum, max({measure_expr}) AS maximum, avg({measure_expr}) AS mean
              FROM order_events)
        LEFT JOIN (SELECT {name}::VARCHAR AS top_value, count(*) AS top_count FROM order_events
                   WHERE {name} IS NOT NULL GROUP BY ALL ORDER BY top_count DESC, top_value LIMIT 1)
        ON {name not in NUMERIC_TYPES}"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, sql.FIELD_NAMES))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per arrival date by outcome: missing or invalid key, duplicate, or kept."""
    return audits.curation_funnel(load_table(spark, data_dir, "order_events"))


CURATION_FUNNEL_SQL = f"""
    WITH marked AS (SELECT *, event_time IS NULL AS no_time FROM order_events),
    classed AS (
        SELECT {sql.day_of("arrived_at")} AS arrival_date, CASE
            WHEN order_id IS NULL THEN 'no id'
            WHEN no_time THEN 'no time'
            WHEN event_time IS NULL THEN 'bad time'
            WHEN row_number() OVER (PARTITION BY order_id ORDER BY {sql.DEDUP_SORT_ORDER}, arrived_at) > 1
                THEN 'copy'
            ELSE 'kept' END AS class
        FROM {sql.with_clean_values(sql.with_parsed_event_time("marked"))})
    SELECT arrival_date, count(*) AS received, count(*) FILTER (class = 'no id') AS no_order_id,
           count(*) FILTER (class = 'no time') AS no_event_time,
           count(*) FILTER (class = 'bad time') AS bad_event_time,
           count(*) FILTER (class = 'copy') AS duplicates, count(*) FILTER (class = 'kept') AS kept
    FROM classed GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with conflicting duplicates, where deduplication discards information."""
    return audits.find_duplicate_conflicts(load_table(spark, data_dir, "order_events"))


_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(sql.FIELD_NAMES)
)

DUPLICATE_CONFLICTS_SQL = f"""
    SELECT order_id, count(*) AS copies, count(DISTINCT ({sql.FIELDS})) AS versions,
           min(event_time) AS first_time, max(event_time) AS last_time,
           concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
           count(DISTINCT ({sql.FIELDS})) FILTER (is_earliest) > 1 AS tied
    FROM (SELECT *, event_time = min(event_time) OVER (PARTITION BY order_id) AS is_earliest
          FROM {sql.with_normalized_category(sql.keyed("order_events"))})
    GROUP BY order_id HAVING versions > 1"""


def weekly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift in category, country and payment method."""
    orders_df = load_table(spark, data_dir, "curated_orders")
    return profiling.compute_weekly_drift(
        orders_df, ["category", "country", "payment_method"]
    )


WEEKLY_VALUE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT date_trunc('week', {sql.day_of("event_time")})::DATE AS week_start,
               unnest(['category', 'country', 'payment_method']) AS column_name,
               [unnest([category, country, payment_method])] AS value
        FROM curated_orders),
    shares AS (
        SELECT column_name, week_start, value, count(*) AS rows,
               count(*) / sum(count(*)) OVER (PARTITION BY column_name, week_start) AS share
        FROM cells GROUP BY column_name, week_start, value)
    SELECT column_name, week_start, sum(rows)::BIGINT AS row_count,
           sum(abs(coalesce(share, 0) - coalesce(earlier, 0))) / 2 AS distance,
           count(*) - count(earlier) AS new_values, count(*) - count(share) AS lost_values
    FROM shares
    FULL JOIN (SELECT column_name, week_start + 7 AS week_start, value, share AS earlier
               FROM shares)
        USING (column_name, week_start, value)
    GROUP BY ALL HAVING count(share) > 0 AND count(earlier) > 0"""


def reconcile_raw_with_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders derived from the raw zone with the curated table, by order ID."""
    events_df = load_table(spark, data_dir, "order_events")
    return audits.reconcile(events_df, load_table(spark, data_dir, "curated_orders"))


RECONCILE_RAW_WITH_CURATED_SQL = f"""
    SELECT order_id,
           CASE WHEN stored IS NULL THEN 'raw_only' WHEN implied IS NULL THEN 'curated_only'
                WHEN len(stored) > 1 THEN 'repeated'
                WHEN implied IS NOT DISTINCT FROM stored[1] THEN 'matched'
                ELSE 'differs' END AS status,
           raw_time, stored_time, coalesce(len(stored), 0) AS stored_rows
    FROM (SELECT order_id, event_time AS raw_time, ({sql.FIELDS}) AS implied
          FROM {sql.curated("order_events")})
    FULL JOIN (SELECT order_id, min(event_time) AS stored_time, list(({sql.FIELDS})) AS stored
               FROM curated_orders GROUP BY order_id) USING (order_id)"""


def link_resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order IDs that are transitively linked by resubmitted baskets."""
    return find_resubmission_groups(load_table(spark, data_dir, "order_events"))


LINK_RESUBMITTED_ORDERS_SQL = f"""
    WITH RECURSIVE copies AS {sql.keyed("order_events")},
    links AS (
        SELECT DISTINCT one.order_id, other.order_id AS linked
        FROM copies one JOIN copies other USING (customer_id, quantity, unit_price)
        WHERE one.order_id != other.order_id
          AND abs(epoch_us(one.event_time) - epoch_us(other.event_time)) <= 600e6),
    reached AS (
        SELECT order_id, order_id AS origin FROM links
        UNION
        SELECT linked, origin FROM reached JOIN links USING (order_id) WHERE origin < linked)
    SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY order_id"""
