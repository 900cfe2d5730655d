"""Discover the raw zone's schema and partitions and register them as a table.

Crawls are incremental: each one checkpoints the processed files and the inferred schema in a
hidden directory of the zone, so the next one reads only new files.
"""

import json
import logging
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, schema_of_variant_agg, try_parse_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from orderlake.functions.json_text import build_string_schema
from orderlake.schema import DATE_PARTS, ORDER_FIELDS
from orderlake.sources import files
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.raw_zone import RawZone, scan_lines

_CRAWLS_DIR = "_crawls"

_log = logging.getLogger(__name__)


def crawl(zone: RawZone, entry: CatalogEntry) -> None:
    """Register the zone's event files as a table partitioned by arrival date.

    The schema covers all files, so crawling again picks up new fields, type changes and new
    partitions. The error directory is not part of the table.
    """
    partition_columns = [StructField(part, IntegerType()) for part in DATE_PARTS]
    schema = StructType(
        [*(infer_schema(zone) or build_string_schema(ORDER_FIELDS)), *partition_columns]
    )

    if entry.exists():
        entry.require_location(zone.events_path)
        if entry.read().schema != schema:
            entry.forget(zone.events_path)
    if not entry.exists():
        files.make_folder(zone.spark, zone.events_path)
        entry.create(schema, "json", zone.events_path, DATE_PARTS)
    entry.recover_partitions()


def infer_schema(zone: RawZone) -> StructType:
    """Infer the schema of all event files, widening each field's type to fit all its values.

    Fields with incompatible types become strings. The catalog is case-insensitive, so fields that
    collide by case or with a date partition column are dropped and logged in a warning.
    """
    if not zone.has_events():
        return StructType()
    spark = zone.spark
    state_dir = f"{zone.path}/{_CRAWLS_DIR}"
    checkpoints = files.glob_paths(spark, state_dir, "[0-9]*.json")
    files_df = spark.read.format("binaryFile").load(
        zone.events_path, recursiveFileLookup=True
    )
    new_files_df, known_schema, file_lists = files_df.select("path"), StructType(), []
    if checkpoints:
        checkpoint = json.loads(
            files.read_text(spark, f"{state_dir}/{checkpoints[-1]}")
        )
        known_schema, file_lists = (
            StructType.fromJson(checkpoint["fields"]),
            checkpoint["lists"],
        )
        processed_df = spark.read.schema(new_files_df.schema).parquet(
            *(f"{state_dir}/{name}" for name in file_lists)
        )
        new_files_df = new_files_df.join(processed_df, "path", "left_anti")
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
            for (path,) in new_files_df.collect()
        ]
        if not paths:
            return _to_catalog_schema(known_schema, taken=DATE_PARTS)
        lines = spark.read.schema("payload string").text(paths)
    else:
        lines = scan_lines(spark, zone.events_path)

    merged_schema = _merge_types(known_schema, _infer_observed_type(lines))
    name = uuid.uuid4().hex
    new_files_df.write.parquet(f"{state_dir}/{name}")
    checkpoint = {"fields": merged_schema.jsonValue(), "lists": [*file_lists, name]}
    files.create_text_file(
        spark, f"{state_dir}/{len(checkpoints):010d}.json", json.dumps(checkpoint)
    )
    return _to_catalog_schema(merged_schema, taken=DATE_PARTS)


def _infer_observed_type(lines: DataFrame) -> DataType:
    """Infer the type of the JSON objects in ``lines``, using variant for incompatible field types.

    The JSON reader's schema inference is unsuitable because it ignores empty strings and objects.
    """
    objects_df = lines.filter(col("payload").rlike(r"^\s*\{"))
    [ddl] = objects_df.agg(schema_of_variant_agg(try_parse_json("payload"))).first()
    return DataType.fromDDL(
        re.sub("(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", ddl)
    )


def _merge_types(left: DataType, right: DataType) -> DataType:
    match left, right:
        case (NullType(), known_type) | (known_type, NullType()):
            return known_type
        case ArrayType(), ArrayType():
            return ArrayType(_merge_types(left.elementType, right.elementType))
        case StructType(), StructType():
            types = {field.name: field.dataType for field in left}
            for field in right:
                types[field.name] = _merge_types(
                    types.get(field.name, NullType()), field.dataType
                )
            return StructType([StructField(*field) for field in types.items()])
        case NumericType(), NumericType() if left != right:
            return DoubleType()
    return left if left == right else VariantType()


def _to_catalog_schema(schema: StructType, taken: tuple[str, ...] = ()) -> StructType:
    """Convert to a catalog-compatible schema, dropping the reserved names in ``taken``.

    Field names are deduplicated case-insensitively, preferring ``channel`` over ``Channel``.
    """
    canonical_names = {name.lower(): name for name in sorted(schema.names)}
    valid_names = [
        name for key, name in sorted(canonical_names.items()) if key not in taken
    ]
    if conflicts := sorted(set(schema.names) - set(valid_names)):
        _log.warning(
            "These fields clash with other columns and are left out: %s", conflicts
        )
    return StructType(
        [
            StructField(name, _to_catalog_type(schema[name].dataType))
            for name in valid_names
        ]
    )


def _to_catalog_type(data_type: DataType) -> DataType:
    match data_type:
        case LongType() | BooleanType():
            return data_type
        case NumericType():
            return DoubleType()
        case ArrayType():
            return ArrayType(_to_catalog_type(data_type.elementType))
        case StructType() if data_type.fields:
            return _to_catalog_schema(data_type)
    return StringType()
