"""Storage layout and catalog entries for a data lake."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.quality.gate import QualityLog, QualityResults
from orderlake.schema import CURATED_SCHEMA, DATE_PARTS, MONTH_PARTS
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Storage paths and catalog database for raw events and curated orders.

    All other job data, such as quality results, streaming checkpoints and query results, is
    stored under ``work_path``, which defaults to the curated path with a ``_work`` suffix.
    """

    spark: SparkSession
    raw_path: str
    curated_path: str
    database: str
    work_path: str | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str, database: str) -> "Lake":
        """Create a lake with ``raw``, ``curated`` and ``work`` zones under ``root``."""
        return cls(spark, f"{root}/raw", f"{root}/curated", database, f"{root}/work")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the cluster's shared scratch folder."""
        return cls.under(
            spark, new_scratch_path(spark, "lake"), f"scratch_{uuid.uuid4().hex}"
        )

    @property
    def raw(self) -> RawZone:
        """The raw events, partitioned by arrival date."""
        return RawZone(self.spark, self.raw_path.rstrip("/"))

    @property
    def raw_table(self) -> CatalogEntry:
        """The catalog entry under which the crawler registers the raw zone."""
        return self.entry("raw")

    @property
    def curated(self) -> PartitionedTable:
        """The table of published orders, partitioned by event date."""
        return PartitionedTable(self.entry("curated"), self.curated_path.rstrip("/"))

    def orders(self) -> DataFrame:
        """Read published orders through the catalog. Empty if nothing has been published yet."""
        return self.curated.open(CURATED_SCHEMA)

    @property
    def analyst_view(self) -> CatalogEntry:
        """The catalog entry for the analyst view of published orders."""
        return self.entry("analyst_orders")

    @property
    def quarantine(self) -> PartitionedTable:
        """The table of orders that failed a quality rule."""
        return self.table("quarantine", MONTH_PARTS)

    @property
    def quality_results(self) -> QualityResults:
        """The table of rule outcomes for all jobs."""
        return QualityResults(
            self.entry("quality_results"), self.folder("quality_results")
        )

    def quality_log(self, context: str) -> QualityLog:
        """Return the log of rule outcomes scoped to the job named ``context``."""
        return QualityLog(self.quality_results, context)

    def table(
        self, name: str, partition_by: Sequence[str] = DATE_PARTS
    ) -> PartitionedTable:
        """Return a derived table stored under the work path."""
        return PartitionedTable(self.entry(name), self.folder(name), partition_by)

    def entry(self, name: str) -> CatalogEntry:
        """Return the catalog entry for ``name`` in the lake's database."""
        return CatalogEntry(self.spark, self.database, name, self.folder("database"))

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return self.folder(f"checkpoints/{query_name}")

    def result_folder(self, role: str) -> str:
        """Return a unique output path for a query run by ``role``."""
        return self.folder(f"results/{role}/{uuid.uuid4().hex}")

    def folder(self, name: str) -> str:
        """Return the path of a folder under the work path."""
        work_path = self.work_path or f"{self.curated_path.rstrip('/')}_work"
        return f"{work_path.rstrip('/')}/{name}"
