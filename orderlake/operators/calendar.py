"""Fill missing dates in daily time series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

from orderlake.operators.joins import salted_join


def explode_date_range(start_date: date | None, end_date: date | None) -> Column:
    """Generate one ``event_date`` row per day in the range, or no rows if either bound is None."""
    bounds = (lit(bound).cast("date") for bound in (start_date, end_date))
    return explode(sequence(*bounds)).alias("event_date")


def fill_dates(
    daily_df: DataFrame,
    series_col: str,
    measure_col: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return one row per series and ``event_date`` in the range, zero-filling missing measures."""
    date_spine = (
        daily_df.select(series_col)
        .distinct()
        .select(series_col, explode_date_range(start_date, end_date))
    )
    return salted_join(date_spine, daily_df, [series_col, "event_date"], "left").fillna(
        0, [measure_col]
    )
