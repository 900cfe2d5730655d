"""Zero-padded date partition paths, as used in the raw zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad

from orderlake.functions.times import date_parts


def padded_date_parts(date: Column | str) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` as strings, padding month and day to two digits."""
    parts = {name: part.cast("string") for name, part in date_parts(date).items()}
    return parts | {name: lpad(parts[name], 2, "0") for name in ("month", "day")}


def partition_path(prefix: str, date: Column | str) -> Column:
    """A date's folder under a prefix, such as ``curated/year=2026/month=06/day=05``."""
    segments = [
        concat(lit(f"/{name}="), part) for name, part in padded_date_parts(date).items()
    ]
    return concat(lit(prefix.rstrip("/")), *segments)
