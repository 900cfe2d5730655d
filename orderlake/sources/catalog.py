"""Catalog operations for external tables. These are metadata-only and never move or delete files.

Partition names use the ``SHOW PARTITIONS`` format, such as ``year=2026/month=6/day=5``.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderlake.functions.columns import quoted
from orderlake.sources import files

_CONCURRENT_STATEMENTS = 8

# Table property that maps each restricted view to its excluded columns.
_VIEWS_KEY = "orderlake.views"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partition: str) -> str:
    return f"PARTITION ({partition.replace('/', ', ')})"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_sql_literal(location)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry for a single table.

    ``database_location`` is used only if the database has to be created.
    """

    spark: SparkSession
    database: str
    table: str
    database_location: str

    @property
    def name(self) -> str:
        """The qualified table name, quoted for SQL."""
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table's registered partitions."""
        return self.spark.table(self.name)

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name)

    def create(
        self,
        schema: StructType,
        file_format: str,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an external table at ``path``, creating the database if it is missing."""
        create_database(self.spark, self.database, self.database_location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING {file_format} "
            f"{partition_clause} LOCATION {_sql_literal(files.qualify_path(self.spark, path))}"
        )

    def relocate(self, path: str) -> None:
        """Set the table location to ``path``."""
        location = _sql_literal(files.qualify_path(self.spark, path))
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")

    def require_location(self, path: str, or_under: str | None = None) -> str:
        """Validate and return the table location.

        The table must be external and located at ``path`` or below its ``or_under`` subdirectory.
        """
        details = self._details()
        expected = files.qualify_path(self.spark, path)
        if details["type"] == "EXTERNAL":
            location = files.qualify_path(self.spark, details["location"])
            if location == expected or (
                or_under and location.startswith(f"{expected}/{or_under}/")
            ):
                return location
        raise ValueError(
            f"{self.name} exists, but not as an external table at {expected}."
        )

    def forget(self, path: str) -> None:
        """Drop the external table at ``path`` without deleting its files."""
        self.require_location(path)
        self.spark.sql(f"DROP TABLE {self.name}")

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns, which are read as null from existing files."""
        columns_ddl = StructType(list(fields)).toNullable().toDDL()
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
        self._build_views()

    def publish_view(self, name: str, excluded: Collection[str]) -> None:
        """Create a view without the ``excluded`` columns. It is rebuilt when columns are added."""
        views = _sql_literal(
            json.dumps(self._views() | {name: [col.lower() for col in excluded]})
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_VIEWS_KEY}' = {views})"
        )
        self._build_views()

    def partition_columns(self) -> list[str]:
        """Return the partition column names."""
        return self._details().get("partition_columns", [])

    def show_partitions(self) -> DataFrame:
        """Return the registered partitions in a single ``partition_name`` column."""
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").toDF("partition_name")

    def partitions(self) -> set[str]:
        """Return the names of the registered partitions."""
        return {row.partition_name for row in self.show_partitions().collect()}

    def partition_folders(self) -> dict[str, str]:
        """Return the location of each registered partition, keyed by partition name."""
        jvm = self.spark._jvm
        jvm_partitions = self._catalog().listPartitions(
            self._identifier(), jvm.scala.Option.empty()
        )
        path_cls = jvm.org.apache.hadoop.fs.Path
        partition_cols = self.partition_columns()
        locations = {}
        for partition in jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            jvm_partitions
        ):
            get_value = partition.spec().apply
            name = "/".join(f"{col}={get_value(col)}" for col in partition_cols)
            locations[name] = path_cls(partition.location()).toString()
        return locations

    def recover_partitions(self) -> None:
        """Register every partition directory under the table location."""
        self.spark.catalog.recoverPartitions(self.name)

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Register partitions at the given locations."""
        if locations:
            clauses = (
                f"{_partition_spec(name)} LOCATION {_sql_literal(locations[name])}"
                for name in locations
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def move_partitions(self, locations: Mapping[str, str]) -> None:
        """Update partition locations in place, so readers never see a missing partition."""
        statements = [
            f"ALTER TABLE {self.name} {_partition_spec(name)} SET LOCATION {_sql_literal(location)}"
            for name, location in locations.items()
        ]
        with ThreadPoolExecutor(_CONCURRENT_STATEMENTS) as pool:
            list(pool.map(self.spark.sql, statements))

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if partitions:
            specs = ", ".join(map(_partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def _views(self) -> dict[str, list[str]]:
        # DESCRIBE would redact the property if it contained a column name such as "password".
        prop = (
            self._catalog()
            .getTableMetadata(self._identifier())
            .properties()
            .get(_VIEWS_KEY)
        )
        return json.loads(prop.get()) if prop.isDefined() else {}

    def _build_views(self) -> None:
        for name, excluded in self._views().items():
            allowed = (
                column
                for column in self.read().columns
                if column.lower() not in excluded
            )
            projection = ", ".join(map(quoted, allowed))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS SELECT {projection} FROM {self.name}"
            )

    def _catalog(self):
        return self.spark._jsparkSession.sessionState().catalog()

    def _identifier(self):
        return (
            self.spark._jsparkSession.sessionState()
            .sqlParser()
            .parseTableIdentifier(self.name)
        )

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
