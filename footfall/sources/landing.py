"""Parse the collector's raw JSON lines into typed log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct, when

from footfall.functions.events import SERVICES, is_feed_event, is_message_event
from footfall.functions.json_fields import parse_json_object, cast_json_value
from footfall.sources.tables import EVENT_FIELDS, EVENT_KEY

STATUS_LOADED = "loaded"


def is_loaded() -> Column:
    """Return a predicate for parsed lines that passed validation."""
    return col("status") == STATUS_LOADED


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed event fields to each line. Malformed content never raises an error.

    The status is the first match among ``bad_service``, ``bad_json``, ``bad_user``, ``bad_time`` and
    ``loaded``. Any other field is null if it is missing, has the wrong JSON type or is out of range. All
    event fields of a rejected line are null. Supports batch and streaming DataFrames, without a shuffle.
    """
    # Each step uses a single-row generator as an optimization barrier. With a plain projection, Spark would
    # inline the parsing into every downstream filter on the status.
    parsed_df = lines.withColumn(
        "fields", explode(array(parse_json_object(col("payload"), EVENT_FIELDS.names)))
    )
    typed_columns = [
        cast_json_value(col("fields")[field.name], field.dataType).alias(field.name)
        for field in EVENT_FIELDS
    ]
    typed_df = parsed_df.select("*", inline(array(struct(*typed_columns))))
    status = (
        when(col("service").isNull() | ~col("service").isin(*SERVICES), "bad_service")
        .when(col("fields").isNull(), "bad_json")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("time").isNull(), "bad_time")
        .otherwise(STATUS_LOADED)
    )
    return typed_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        *[when(is_loaded(), col(name)).alias(name) for name in EVENT_FIELDS.names]
    )


def extract_loaded_events(parsed_df: DataFrame) -> DataFrame:
    """Return one event per loaded line, setting fields specific to the other service to null."""
    service_columns = {
        "post_id": when(is_feed_event(), col("post_id")),
        "action": when(is_feed_event(), col("action")),
        "receiver_id": when(is_message_event(), col("receiver_id")),
    }
    return parsed_df.filter(is_loaded()).withColumns(service_columns).select(*EVENT_KEY)
