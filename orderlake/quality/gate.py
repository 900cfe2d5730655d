"""The all-or-nothing quality gate and the table that stores its outcomes."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderlake.quality.rules import FAILED, ORDER_RULES, Rule, evaluate
from orderlake.sources import files
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.writing import append_rows

OUTCOME_COLUMNS = ("rule", "outcome", "rows_checked", "violations", "failure_reason")

_RESULT_SCHEMA = """
    context string, run_id string, recorded_at timestamp, rule string, outcome string,
    rows_checked bigint, violations bigint, failure_reason string
"""


class QualityGateError(RuntimeError):
    """Raised when failed rules block publishing. ``failed`` holds their outcomes."""

    def __init__(self, failures: Sequence[Row]):
        self.failed = list(failures)
        reasons = "; ".join(
            f"{outcome.rule}: {outcome.failure_reason}" for outcome in failures
        )
        super().__init__(f"The quality gate held the rows back. {reasons}")


@dataclass(frozen=True)
class QualityResults:
    """Catalog table of the rule outcomes recorded across all jobs and attempts."""

    entry: CatalogEntry
    path: str

    def open(self) -> DataFrame:
        """Read the table, first registering it if missing or refreshing it to pick up new runs."""
        if self.entry.exists():
            self.entry.refresh()
        else:
            files.make_folder(self.entry.spark, self.path)
            self.entry.create(StructType.fromDDL(_RESULT_SCHEMA), "parquet", self.path)
        return self.entry.read()

    def read(self, context: str | None = None, run_id: str | None = None) -> DataFrame:
        """Return one row per run and rule, using the latest attempt for retried runs."""
        outcomes = self.open()
        for name, value in {"context": context, "run_id": run_id}.items():
            outcomes = (
                outcomes if value is None else outcomes.filter(col(name) == value)
            )
        latest = max_by(struct(*OUTCOME_COLUMNS), "recorded_at").alias("latest")
        runs = outcomes.groupBy("context", "run_id", "rule").agg(latest)
        return runs.select("context", "run_id", "latest.*")

    def scorecard(self) -> DataFrame:
        """Summarize outcomes per context and rule. Assumes that run IDs sort chronologically."""
        is_failed = col("outcome") == FAILED
        return (
            self.read()
            .groupBy("context", "rule")
            .agg(
                count("*").alias("runs"),
                count_if(is_failed).alias("failed_runs"),
                F.sum("rows_checked").alias("rows_checked"),
                F.sum("violations").alias("violations"),
                F.max("run_id").alias("latest_run"),
                max_by("outcome", "run_id").alias("latest_outcome"),
                F.max(when(is_failed, col("run_id"))).alias("last_failed"),
            )
        )


@dataclass(frozen=True)
class QualityLog:
    """Records and reads the rule outcomes of one job, identified by ``context``."""

    results: QualityResults
    context: str

    def record(self, outcomes: DataFrame, run_id: str | Column) -> None:
        """Append outcomes. Pass a column as ``run_id`` if they span multiple runs."""
        outcomes_with_metadata = outcomes.select(
            lit(self.context).alias("context"),
            lit(run_id).cast("string").alias("run_id"),
            current_timestamp().alias("recorded_at"),
            *OUTCOME_COLUMNS,
        )
        append_rows(outcomes_with_metadata.hint("rebalance"), self.results.path)
        self.results.open()

    def read(self) -> DataFrame:
        """Return this job's outcomes, one row per run and rule."""
        return self.results.read(self.context)


def enforce_quality_gate(outcomes: DataFrame) -> None:
    """Raise ``QualityGateError`` if a run's outcomes include any failure."""
    failures = outcomes.filter(col("outcome") == FAILED).collect()
    if failures:
        raise QualityGateError(failures)


def pass_gate(
    df: DataFrame,
    log: QualityLog,
    run_id: str | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
) -> None:
    """Evaluate the rules once, record all outcomes, and raise if any rule failed."""
    outcomes_arrow = evaluate(df, rules).toArrow()
    outcomes = df.sparkSession.createDataFrame(outcomes_arrow)
    log.record(outcomes, run_id or uuid.uuid4().hex)
    enforce_quality_gate(outcomes)
