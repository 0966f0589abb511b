"""Late-data filtering and event-time watermarks that let Spark evict finalized state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from footfall.functions.clock import span, to_instant
from footfall.functions.events import has_user_id

# Maximum delay between event time and arrival for a row to be included in the live metrics.
ALLOWED_DELAY = timedelta(hours=24)


def exclusion_reason(allowed_delay: timedelta) -> Column:
    """Return the reason a row is excluded, or null if it is valid. Depends only on the row, never on its batch."""
    delay = col("received_at") - col("time")
    return (
        when(~has_user_id(), "null_user")
        .when(col("time").isNull(), "null_time")
        .when(delay < span(seconds=0), "future_time")
        .when(delay > span(seconds=allowed_delay.total_seconds()), "late")
    )


def filter_on_time_rows(
    stream: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Filter a log stream to valid, on-time rows and add a watermarked ``event_time`` column.

    Future-dated rows caused by clock skew are dropped before they can advance the watermark. As long as the
    log arrives in ``received_at`` order, a valid row therefore never falls behind the watermark.
    """
    # Spark drops rows exactly at the watermark, hence the extra second.
    return (
        stream.filter(exclusion_reason(allowed_delay).isNull())
        .withColumn("event_time", to_instant(col("time")))
        .withWatermark(
            "event_time", f"{int(allowed_delay.total_seconds()) + 1} seconds"
        )
    )
