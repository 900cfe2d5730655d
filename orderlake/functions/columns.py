"""Column helpers for quoting identifiers, avoiding recomputation and building sort keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return F.col(quoted(name))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown inlines a column's expression into each filter on it, but Spark cannot push
    such a filter through a generator. The generator used here emits exactly one row per input row.
    """
    return explode(array(expr))


def to_comparable(df: DataFrame, name: str) -> Column:
    """Return a sortable, hashable form of the column by serializing nested types to JSON."""
    is_nested = isinstance(
        df.schema[name].dataType, (ArrayType, MapType, StructType, VariantType)
    )
    return to_json(column(name)) if is_nested else column(name)


def nulls_last_key(cols: Iterable[Column]) -> Column:
    """Build a composite sort key that orders by each column ascending, with nulls last."""
    parts = [part for col in cols for part in (col.isNull(), col)]
    return struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
