"""Data quality checks at batch, row and daily granularity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, when

from orderlake.functions.times import utc_date
from orderlake.jobs.curation import append_unpublished, filter_unpublished
from orderlake.lake import Lake
from orderlake.operators.joins import find_hot_keys, salted_join
from orderlake.operators.shaping import clean_values, curate
from orderlake.quality.rules import (
    FAILED,
    ORDER_RULES,
    PASSED,
    VALUE_RULES,
    RowRule,
    Rule,
    failed_rule_names,
    evaluate,
    count_violations,
    to_outcomes,
)
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.scratch import cached, materialize

BATCH_GATE = "batch_gate"
DAILY_CHECK = "daily_check"


def validate_and_publish_batches(
    lake: Lake, events: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Validate each ``batch_id`` as a separate run and publish only batches that pass all rules.

    All batches are curated and validated in a single pass. Returns one result row per batch.
    """
    keys = ("batch_id", "order_id")
    input_counts = events.groupBy("batch_id").agg(count("*").alias("rows_in"))
    with cached(curate(events, keys)) as orders:
        metrics = input_counts.join(
            count_violations(orders, rules, by=["batch_id"]), "batch_id", "left"
        )
        outcomes = to_outcomes(materialize(metrics, "batch-measures"), rules)
        lake.quality_log(BATCH_GATE).record(outcomes, col("batch_id"))
        batch_results = _summarize_batch_outcomes(outcomes, rules)
        valid_batches = batch_results.filter("published").select("batch_id")
        valid_orders = salted_join(
            orders, valid_batches, ["batch_id"], hot=find_hot_keys(orders, ["batch_id"])
        )
        append_unpublished(lake.curated, valid_orders, keys)
    return batch_results


def _summarize_batch_outcomes(outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    failures = [
        when(bool_or((col("rule") == name) & (col("outcome") == FAILED)), name)
        for name in sorted(rule.name for rule in rules)
    ]
    batches = outcomes.groupBy(
        "batch_id", "rows_in", col("rows_checked").alias("rows_kept")
    )
    batch_results = batches.agg(concat_ws(",", *failures).alias("failed_rules"))
    return batch_results.withColumn("published", col("failed_rules") == "")


def publish_or_quarantine(
    lake: Lake, events: DataFrame, rules: Sequence[RowRule] = VALUE_RULES
) -> None:
    """Publish orders that pass all rules and quarantine the rest with their ``failed_rules``.

    Orders are deduplicated first, so a valid later duplicate never replaces an invalid earliest
    record. Orders already published or quarantined by an earlier run are left unchanged.
    """
    with cached(
        curate(events).withColumn("failed_rules", failed_rule_names(rules))
    ) as orders:
        is_valid = col("failed_rules") == ""
        invalid_orders = orders.filter(~is_valid)
        valid_orders = orders.filter(is_valid).drop("failed_rules")
        append_unpublished(
            lake.quarantine, filter_unpublished(lake.curated, invalid_orders)
        )
        append_unpublished(
            lake.curated, filter_unpublished(lake.quarantine, valid_orders)
        )


def run_daily_checks(
    lake: Lake, events: DataFrame, rules: Sequence[Rule] = VALUE_RULES
) -> None:
    """Record rule outcomes over all rows of each arrival date, using the date as the run ID."""
    dated_events = clean_values(events).withColumn("run_date", utc_date("arrived_at"))
    lake.quality_log(DAILY_CHECK).record(
        evaluate(dated_events, rules, ["run_date"]), col("run_date")
    )


def dry_run_daily_gate(
    lake: Lake, events: DataFrame, context: str, rules: Sequence[Rule] = ORDER_RULES
) -> None:
    """Record quality gate outcomes, treating each arrival date as a separate run.

    Nothing is published. A date is recorded even if curation drops all of its rows.
    """
    dated_events = events.withColumn("run_date", utc_date("arrived_at")).select(
        "run_date", *ORDER_FIELDS
    )
    metrics = count_violations(
        curate(dated_events, ("run_date", "order_id")), rules, by=["run_date"]
    )
    runs = dated_events.select("run_date").distinct().join(metrics, "run_date", "left")
    lake.quality_log(context).record(to_outcomes(runs, rules), col("run_date"))


def get_daily_check_history(lake: Lake) -> DataFrame:
    """Return all daily outcomes with each rule's consecutive failures and last passing date."""
    runs = (
        lake.quality_log(DAILY_CHECK)
        .read()
        .withColumn("run_date", col("run_id").cast("date"))
    )
    history_window = Window.partitionBy("rule").orderBy("run_date")
    passed = col("outcome") == PASSED
    last_passing_run = F.max(when(passed, col("run_number")).otherwise(0)).over(
        history_window
    )
    return runs.withColumn("run_number", count("*").over(history_window)).select(
        "run_date",
        "rule",
        "rows_checked",
        "violations",
        (col("run_number") - last_passing_run).alias("failing_runs"),
        F.max(when(passed, col("run_date"))).over(history_window).alias("last_passed"),
    )
