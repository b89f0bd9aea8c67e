"""As-of join against a daily series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelmart.operators.series import latest_period
from barrelmart.workspace import broadcast_if_small


def asof_join(
    events: DataFrame, event_date: Column, daily_df: DataFrame, date_col: str
) -> DataFrame:
    """Join each event to the latest ``daily_df`` row dated strictly before its ``event_date``.

    ``daily_df`` must have one row per ``date_col``. It is forward-filled to one row per calendar
    day, which turns the range join into an equi-join, so the events are neither sorted nor
    shuffled. Events with no earlier row get nulls.
    """
    next_day = F.date_add(date_col, 1)
    valid_through = F.coalesce(
        F.lead(date_col).over(Window.orderBy(date_col)), next_day
    )
    calendar = broadcast_if_small(
        daily_df.withColumn("_last_answered", valid_through)
        .withColumn("_day", F.explode(F.sequence(next_day, "_last_answered")))
        .drop("_last_answered")
    )
    # All dates after the series ends match its last row, so clamp them to the last calendar day.
    clamped_date = F.when(
        event_date.isNotNull(), F.least(event_date, latest_period(calendar, "_day"))
    )
    return (
        events.withColumn("_day", clamped_date)
        .join(calendar, "_day", "left")
        .drop("_day")
    )
