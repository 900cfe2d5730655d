"""A date-partitioned Parquet catalog table that supports appends and partition replacement."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, lit, regexp_extract
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.functions.columns import column
from orderlake.schema import DATE_PARTS
from orderlake.sources import files
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.rewrites import REWRITES_DIR, RewriteNote
from orderlake.sources.writing import rebalance_partitions, write_settings


class SchemaChangeError(ValueError):
    """Raised when a write would drop an existing column or change its type."""


@dataclass(frozen=True)
class PartitionedTable:
    """An external table at ``path`` with integer partition columns. Assumes a single writer.

    Files are never deleted or overwritten. Replacing a partition writes its rows to a new folder
    and updates its location in the catalog, so read the table by name, not by path.
    """

    entry: CatalogEntry
    path: str
    partition_by: Sequence[str] = DATE_PARTS

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the table."""
        return self.entry.spark

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog or has partition folders."""
        return self.entry.exists() or bool(self.folders())

    def partition_name(self) -> Column:
        """Each row's partition, such as ``year=2026/month=6/day=5``. A filter on it prunes."""
        segments = (concat(lit(f"{key}="), col(key)) for key in self.partition_by)
        return concat_ws("/", *segments)

    def partition_of(self, day: date) -> str:
        """Return the partition name for a date."""
        return "/".join(f"{key}={getattr(day, key)}" for key in self.partition_by)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition names in ``rows``. The date range bounds their number."""
        names_df = (
            rows.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return {name for (name,) in names_df.collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the latest committed rewrite.

        Catalog updates are not atomic across partitions. Once the table has been rewritten, only
        the schema comes from the catalog; partition locations come from the rewrite manifest.
        """
        df = self.entry.read()
        manifest = RewriteNote.newest(self.spark, self.path)
        if not manifest.number and partitions is None:
            return df
        if not manifest.number:
            return df.filter(self.partition_name().isin(*partitions))
        folders = self._folders(manifest)
        paths = [
            folders[name]
            for name in folders
            if partitions is None or name in partitions
        ]
        reader = self.spark.read.schema(df.schema)
        return reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).parquet(*paths)

    def open(self, schema: StructType | None = None) -> DataFrame:
        """Refresh or register the table, then read it. SQL queries by name see the same rows."""
        if self.entry.exists() and not RewriteNote.newest(self.spark, self.path).number:
            self.entry.refresh()
        else:
            self.register(schema)
        return self.read()

    def register(self, schema: StructType | None = None) -> None:
        """Sync the catalog with the partitions in storage. This operation is idempotent.

        An unregistered table infers its schema from its files, or uses ``schema`` if it has no
        files. Writers call this first to complete any catalog updates left by an interrupted run.
        """
        manifest = RewriteNote.newest(self.spark, self.path)
        folders = self._folders(manifest)
        location = files.qualify_path(self.spark, self.path)
        target_location = f"{location}/{manifest.home}".rstrip("/")
        if self.entry.exists():
            location = self.entry.require_location(self.path, or_under=REWRITES_DIR)
        else:
            schema = self._stored_schema(folders.values()) if folders else schema
            if schema is None:
                raise FileNotFoundError(f"No partitions under {self.path}.")
            files.make_folder(self.spark, self.path)
            self.entry.create(schema, "parquet", self.path, self.partition_by)

        if location != target_location:
            self.entry.relocate(target_location)
        # Before the first rewrite, each partition has only one possible location.
        catalog_folders = self.entry.partition_folders() if manifest.number else {}
        registered = (
            catalog_folders.keys() if manifest.number else self.entry.partitions()
        )
        stale = folders.keys() & {
            name for name, _ in catalog_folders.items() - folders.items()
        }
        self.entry.add_partitions(
            {name: folders[name] for name in folders.keys() - registered}
        )
        self.entry.drop_partitions(registered - folders.keys())
        if manifest.number:
            self.entry.move_partitions({name: folders[name] for name in stale})
        self.entry.refresh()

    def widen(self, schema: StructType) -> None:
        """Add new columns from ``schema``, rejecting dropped columns and type changes."""
        existing = dict(self.entry.read().dtypes)
        target = {field.name: field.dataType.simpleString() for field in schema}
        breaking_changes = [
            f"{name} {data_type} would "
            + (f"be {target[name]}" if name in target else "be lost")
            for name, data_type in existing.items()
            if target.get(name) != data_type
        ]
        if breaking_changes:
            reasons = "; ".join(breaking_changes)
            raise SchemaChangeError(
                f"{self.entry.name} may only gain columns: {reasons}"
            )
        new_fields = [field for field in schema if field.name not in existing]
        if new_fields:
            self.entry.add_columns(new_fields)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files, register their partitions, and return the row count."""
        rows = self._prepare(rows)
        observation = Observation()
        rebalanced_df = rebalance_partitions(rows, self.partition_by)
        observed_df = rebalanced_df.observe(observation, count("*").alias("rows"))
        with write_settings(rows.sparkSession):
            rows.sparkSession.catalog.refreshTable(self.entry.name)
            observed_df.write.insertInto(self.entry.name)
        self.entry.refresh()
        return observation.get["rows"]

    def replace(
        self, rows: DataFrame, partitions: Collection[str], keep_layout: bool = False
    ) -> None:
        """Replace the given partitions with ``rows``, dropping any that receive no rows.

        ``rows`` may be derived from the partitions being replaced. Set ``keep_layout`` to skip
        rebalancing and preserve the DataFrame's existing partitioning.
        """
        if not partitions:
            return
        rows = self._prepare(rows)
        manifest = RewriteNote.newest(self.spark, self.path)
        folder = manifest.next_folder()
        output_df = (
            rows if keep_layout else rebalance_partitions(rows, self.partition_by)
        )
        with write_settings(rows.sparkSession):
            output_df.write.partitionBy(*self.partition_by).parquet(
                f"{self.path}/{folder}"
            )
        written = self._partition_folders(f"{self.path}/{folder}").keys()
        if unexpected := written - set(partitions):
            raise ValueError(
                f"Rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        current = (
            self._partition_folders(f"{self.path}/{manifest.home}")
            if manifest.number
            else {}
        )
        carried_over = {name: f"{manifest.home}/{name}" for name in current}
        replaced = dict.fromkeys(
            written | (self._folders(manifest).keys() & set(partitions))
        )
        location_overrides = manifest.moved | carried_over | replaced
        RewriteNote(manifest.number + 1, folder, location_overrides).save(
            self.spark, self.path
        )
        self.register()

    def folders(self) -> dict[str, str]:
        """Map each partition name to its current folder."""
        return self._folders(RewriteNote.newest(self.spark, self.path))

    def data_files(self, partitions: Collection[str]) -> DataFrame:
        """List ``partition_name``, ``path`` and ``size_bytes`` for each file in ``partitions``."""
        folders = [
            folder for name, folder in self.folders().items() if name in partitions
        ]
        files_df = self.spark.read.format("binaryFile").load(
            folders, recursiveFileLookup=True
        )
        path_regex = (
            "/".join(rf"{key}=(-?\d+)" for key in self.partition_by) + "/[^/]+$"
        )
        partition_columns = {
            key: regexp_extract("path", path_regex, group).try_cast("int")
            for group, key in enumerate(self.partition_by, start=1)
        }
        return files_df.withColumns(partition_columns).select(
            self.partition_name().alias("partition_name"),
            "path",
            col("length").alias("size_bytes"),
        )

    def superseded_folders(self) -> list[str]:
        """Return unreferenced partition folders for the storage lifecycle policy to remove."""
        manifest = RewriteNote.newest(self.spark, self.path)
        roots = [self.path, *manifest.finished_attempts(self.spark, self.path)]
        stored = {
            folder
            for root in roots
            for folder in self._partition_folders(root).values()
        }
        return sorted(stored - set(self._folders(manifest).values()))

    def _prepare(self, rows: DataFrame) -> DataFrame:
        """Sync the catalog, evolve the schema, and align ``rows`` with the table's column order."""
        self.register(rows.schema)
        self.widen(rows.schema)
        return rows.select(*map(column, self.entry.read().columns))

    def _folders(self, manifest: RewriteNote) -> dict[str, str]:
        root = files.qualify_path(self.spark, self.path)
        folders = self._partition_folders(root)
        if manifest.number:
            folders |= {
                name: path and f"{root}/{path}" for name, path in manifest.moved.items()
            }
            folders |= self._partition_folders(f"{root}/{manifest.home}")
        return {name: folder for name, folder in folders.items() if folder}

    def _partition_folders(self, root: str) -> dict[str, str]:
        """Map partition names to their folders under ``root``.

        Invalid folders such as ``year=null`` are skipped. If both ``month=6`` and ``month=06``
        exist, ``month=6`` takes precedence.
        """
        root = files.qualify_path(self.spark, root)
        partition_regex = re.compile(
            "/".join(rf"{key}=-?\d+" for key in self.partition_by)
        )
        glob_pattern = "/".join(f"{key}=*" for key in self.partition_by)
        candidates = files.glob_paths(self.spark, root, glob_pattern)
        return {
            re.sub(r"=0+(?=\d)", "=", folder): f"{root}/{folder}"
            for folder in candidates
            if partition_regex.fullmatch(folder)
        }

    def _stored_schema(self, folders: Collection[str]) -> StructType:
        data_schema = (
            self.spark.read.option("mergeSchema", True).parquet(*folders).schema
        )
        partition_fields = (
            StructField(key, IntegerType()) for key in self.partition_by
        )
        return StructType([*data_schema, *partition_fields])
