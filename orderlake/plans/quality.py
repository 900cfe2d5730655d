"""Data quality checks by rule type and ruleset, and gates at feed, batch and row level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.jobs import screening
from orderlake.lake import Lake
from orderlake.operators.shaping import curate
from orderlake.plans import sql
from orderlake.quality import rules
from orderlake.quality.gate import QualityGateError, enforce_quality_gate
from orderlake.quality.rulesets import evaluate_definitions, read_definitions
from orderlake.quality.suggestions import suggest_rules
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.tables import load_table, create_inline_table

FEEDS_BY_CONTEXT = {"curated_etl": "order_events", "batch_feed": "order_batches"}


def dq_evaluate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all seven rules on the uncleaned raw events, where any rule can fail."""
    return _evaluate_raw_events(spark, data_dir, rules.Rule)


DQ_EVALUATE_RAW_SQL = f"FROM {sql.rule_outcomes('order_events')}"


def _evaluate_raw_events(
    spark: SparkSession, data_dir: str, rule_type: type[rules.Rule]
) -> DataFrame:
    selected_rules = [rule for rule in rules.ORDER_RULES if isinstance(rule, rule_type)]
    events = load_table(spark, data_dir, "order_events")
    return rules.evaluate(events, selected_rules).drop("failure_reason")


def dq_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw event has a non-null order id and event time."""
    return _evaluate_raw_events(spark, data_dir, rules.Complete)


DQ_COMPLETE_SQL = f"FROM {sql.rule_outcomes('order_events', 'order_id_complete', 'event_time_complete')}"


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order ids are unique across the raw events."""
    return _evaluate_raw_events(spark, data_dir, rules.Unique)


DQ_UNIQUE_SQL = f"FROM {sql.rule_outcomes('order_events', 'order_id_unique')}"


def dq_value_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no raw amount is negative and every raw quantity is positive."""
    return _evaluate_raw_events(spark, data_dir, rules.Bound)


DQ_VALUE_BOUND_SQL = f"""
    FROM {sql.rule_outcomes("order_events", "amount_not_negative", "quantity_positive")}"""


def dq_value_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw category is one of the five allowed values."""
    return _evaluate_raw_events(spark, data_dir, rules.InSet)


DQ_VALUE_IN_SET_SQL = f"FROM {sql.rule_outcomes('order_events', 'category_known')}"


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw events table is not empty."""
    return _evaluate_raw_events(spark, data_dir, rules.RowCount)


DQ_ROW_COUNT_SQL = f"FROM {sql.rule_outcomes('order_events', 'has_rows')}"


def _evaluate_curated_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return rules.evaluate(
        curate(load_table(spark, data_dir, feed).select(*ORDER_FIELDS))
    )


def _curated_outcomes_sql(feed: str) -> str:
    outcomes = sql.rule_outcomes(sql.curated(feed))
    return f"SELECT *, {sql.FAILURE_REASON} AS failure_reason FROM {outcomes}"


def dq_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate's seven rules on the cleaned orders, without publishing."""
    return _evaluate_curated_feed(spark, data_dir, "order_events")


DQ_EVALUATE_SQL = _curated_outcomes_sql("order_events")


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on an invalid feed and return the failed rules from its exception."""
    outcomes = _evaluate_curated_feed(spark, data_dir, "order_batches")
    try:
        enforce_quality_gate(outcomes)
    except QualityGateError as error:
        return create_inline_table(
            spark, (rule.asDict() for rule in error.failed), outcomes.schema.toDDL()
        )
    return outcomes.limit(0)


DQ_GATE_SQL = (
    f"FROM ({_curated_outcomes_sql('order_batches')}) WHERE outcome = 'Failed'"
)


def dq_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the outcomes of both feeds as two runs in one results table, and read it back."""
    log = Lake.scratch(spark).quality_log("feed_check")
    for feed in ("order_events", "order_batches"):
        log.record(_evaluate_curated_feed(spark, data_dir, feed), run_id=feed)
    return log.read()


DQ_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT 'feed_check' AS context, '{feed}' AS run_id, * FROM ({_curated_outcomes_sql(feed)})"
    for feed in ("order_events", "order_batches")
)


def dq_gate_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each producer batch independently and publish only the batches that pass."""
    feed = load_table(spark, data_dir, "order_batches").select(
        "batch_id", *ORDER_FIELDS
    )
    return screening.validate_and_publish_batches(Lake.scratch(spark), feed)


DQ_GATE_PER_BATCH_SQL = f"""
    SELECT batch_id, rows_in, coalesce(rows_kept, 0) AS rows_kept,
           coalesce(broken, 'has_rows') AS failed_rules, failed_rules = '' AS published
    FROM (SELECT batch_id, count(*) AS rows_in FROM order_batches GROUP BY ALL)
    LEFT JOIN (
        SELECT batch_id, count(*) AS rows_kept, {sql.failed_rule_names("bool_or")} AS broken
        FROM {sql.curated("order_batches", "batch_id, order_id")} GROUP BY ALL) USING (batch_id)"""


def dq_quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch feed's valid orders and quarantine the rest with their failed rules."""
    lake = Lake.scratch(spark)
    feed = load_table(spark, data_dir, "order_batches").select(*ORDER_FIELDS)
    screening.publish_or_quarantine(lake, feed)
    quarantined_df = lake.quarantine.read().select(
        *ORDER_FIELDS, "failed_rules", lit("quarantine").alias("destination")
    )
    return quarantined_df.union(
        lake.curated.read().select(*ORDER_FIELDS, lit(""), lit("curated"))
    )


DQ_QUARANTINE_ORDERS_SQL = f"""
    SELECT {sql.FIELDS}, {sql.failed_rule_names()} AS failed_rules,
           if(failed_rules = '', 'curated', 'quarantine') AS destination
    FROM {sql.curated("order_batches")}"""


def dq_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each value rule's consecutive failures and last passing date by arrival date."""
    lake = Lake.scratch(spark)
    screening.run_daily_checks(lake, load_table(spark, data_dir, "order_batches"))
    return screening.get_daily_check_history(lake)


_DAILY_RUNS = " UNION ALL ".join(
    f"""SELECT {sql.day_of("arrived_at")} AS run_date, '{rule}' AS rule, count(*) AS rows_checked,
               {sql.VIOLATION_COUNTS[rule]} AS violations
        FROM {sql.with_clean_values("order_batches")} GROUP BY run_date"""
    for rule in sql.VIOLATION_CONDITIONS
)

DQ_DAILY_HISTORY_SQL = f"""
    WITH runs AS (
        SELECT *, max(run_date) FILTER (violations = 0) OVER (PARTITION BY rule ORDER BY run_date)
                      AS last_passed
        FROM ({_DAILY_RUNS}))
    SELECT run_date, rule, rows_checked, violations,
           count(*) FILTER (violations > 0) OVER (PARTITION BY rule, last_passed ORDER BY run_date)
               AS failing_runs,
           last_passed
    FROM runs"""


def dq_results_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one run per feed and arrival date, and summarize the results by feed and rule."""
    lake = Lake.scratch(spark)
    for context, feed in FEEDS_BY_CONTEXT.items():
        screening.dry_run_daily_gate(lake, load_table(spark, data_dir, feed), context)
    date_columns = {
        name: col(name).cast("date") for name in ("latest_run", "last_failed")
    }
    return lake.quality_results.scorecard().withColumns(date_columns)


def _scorecard_sql(context: str, feed: str) -> str:
    events_sql = f"(SELECT {sql.FIELDS}, {sql.day_of('arrived_at')} AS run FROM {feed})"
    rule_counts_sql = " UNION ALL ".join(
        f"""SELECT run, '{rule}' AS rule, coalesce(kept, 0) AS checked,
                   coalesce(broken, {int(rule == "has_rows")}) AS broken
            FROM (SELECT DISTINCT run FROM {events_sql}) LEFT JOIN (
                SELECT run, count(*) AS kept, {violations_sql} AS broken FROM orders GROUP BY run)
            USING (run)""" for rule, violations_sql in sql.VIOLATION_COUNTS.items()
    )
    return f"""(
        WITH orders AS {sql.curated(events_sql, "run, order_id")}
        SELECT '{context}' AS context, rule, count(*) AS runs,
               count(*) FILTER (broken > 0) AS failed_runs, sum(checked)::BIGINT AS rows_checked,
               sum(broken)::BIGINT AS violations, max(run) AS latest_run,
               if(arg_max(broken, run) > 0, 'Failed', 'Passed') AS latest_outcome,
               max(run) FILTER (broken > 0) AS last_failed
        FROM ({rule_counts_sql}) GROUP BY rule)"""


DQ_RESULTS_SCORECARD_SQL = " UNION ALL ".join(
    _scorecard_sql(context, feed) for context, feed in FEEDS_BY_CONTEXT.items()
)


def dq_custom_rulesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a table of user-defined rules on the curated orders, continuing on failure."""
    definitions = read_definitions(load_table(spark, data_dir, "quality_rules"))
    return evaluate_definitions(
        load_table(spark, data_dir, "curated_orders"), definitions
    )


def _comparison_sql(value: str) -> str:
    return f"""CASE comparison WHEN '<' THEN {value} < threshold WHEN '<=' THEN {value} <= threshold
        WHEN '=' THEN {value} = threshold WHEN '>=' THEN {value} >= threshold
        WHEN '>' THEN {value} > threshold END"""


DQ_CUSTOM_RULESETS_SQL = f"""
    WITH cells AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT * REPLACE (if(amount = 0, 0, amount) AS amount,
                              if(unit_price = 0, 0, unit_price) AS unit_price)
            FROM curated_orders))
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))),
    tallied AS (
        SELECT rule_id, ruleset, CASE
            WHEN rule_kind = 'row_count'
                THEN (NOT {_comparison_sql("(SELECT count(*) FROM curated_orders)")})::BIGINT
            WHEN column_type IS NULL THEN NULL
            WHEN rule_kind = 'complete' THEN count(name) - count(cell)
            WHEN rule_kind = 'unique' THEN count(cell) - count(DISTINCT cell)
            WHEN rule_kind = 'bound' AND column_type IN ('INTEGER', 'DOUBLE')
                 AND {_comparison_sql("0")} IS NOT NULL
                THEN count(name) - count(*) FILTER ({_comparison_sql("try_cast(cell AS DOUBLE)")})
            WHEN rule_kind = 'in_set' AND column_type = 'VARCHAR' AND allowed_values IS NOT NULL
                THEN count(name) - count(*) FILTER (list_contains(allowed_values, cell))
            END AS violations
        FROM quality_rules
        LEFT JOIN (DESCRIBE curated_orders) USING (column_name)
        LEFT JOIN cells ON name = column_name
        GROUP BY rule_id, ruleset, rule_kind, column_type, comparison, threshold, allowed_values)
    SELECT rule_id, ruleset,
           CASE WHEN violations = 0 THEN 'Passed' WHEN violations > 0 THEN 'Failed' ELSE 'Error' END
               AS outcome,
           violations
    FROM tallied"""


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest completeness, range and allowed-value rules for columns the quality gate skips."""
    existing_rules = read_definitions(load_table(spark, data_dir, "quality_rules"))
    return suggest_rules(load_table(spark, data_dir, "curated_orders"), existing_rules)
