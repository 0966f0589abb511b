"""Tests for reading source tables and parsing landing lines from the collector."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from footfall.plans.warehouse.jobs import load_landing_lines, merge_landed_events
from footfall.sinks.files import Location
from footfall.sources.activity import combine_activity
from footfall.sources.columns import SMALL_SCAN_MAX_FILES, MissingColumnsError
from footfall.sources.landing import extract_loaded_events, parse_lines
from footfall.sources.tables import (
    EVENT_FIELDS,
    FEED_ACTIONS,
    LANDING_LINES,
    MESSAGE_ACTIONS,
)
from footfall.streaming.jobs import stream_load_landing_lines
from footfall.streaming.replay import read_inbox_streams
from footfall.streaming.report import LiveWeeklyNewUsers
from tests.comparing import assert_same_rows, rows
from tests.made_up import landing_line, view, write_rows, write_tables

# Synthetic payloads, most of them intentionally malformed.
TIME_FIELD_JSON = '"time":"2024-01-31 13:05:09"'
VALID_FIELDS_JSON = f'"user_id":7,{TIME_FIELD_JSON}'
DEEP = "[" * 50_000 + "]" * 50_000
DIGITS = "1" * 1100
NAME = '"' + '\\"é:{' * 60_000 + '"'
OVERSIZED_PAYLOAD_STATUSES = {
    "{" + VALID_FIELDS_JSON + ',"extra":' + DEEP + "}": "loaded",
    '{"city" : ' + DEEP + "," + VALID_FIELDS_JSON + "}": "loaded",
    "{" + VALID_FIELDS_JSON + ',"age":' + DIGITS + "}": "loaded",
    "{" + NAME + ":{" + NAME + " :" + NAME + "}," + VALID_FIELDS_JSON + "}": "loaded",
    '{"user_id":' + DIGITS + "," + TIME_FIELD_JSON + "}": "bad_user",
    "{" + VALID_FIELDS_JSON + ',"extra":' + DEEP[:-1] + "}": "bad_json",
    "{" + VALID_FIELDS_JSON + "," + NAME[:-1] + '\\x":1}': "bad_json",
}
EXPECTED_STATUSES = {
    **OVERSIZED_PAYLOAD_STATUSES,
    "{" + VALID_FIELDS_JSON + "}": "loaded",
    ' \n{ "time" : "2024-02-29 00:00:00" ,\t"user_id" : -9223372036854775808 }\r\n': "loaded",
    '{"\\u0075ser_id":0,' + TIME_FIELD_JSON + "}": "loaded",
    "{" + VALID_FIELDS_JSON + ',"user_id":7,"x":1,"x":2}': "loaded",
    "{"
    + VALID_FIELDS_JSON
    + ',"device":{"time":"local","user_id":"x"},"trace":"'
    + "a > " * 20_000
    + '"}': "loaded",
    "{" + VALID_FIELDS_JSON + ',"malformed":"no","_seal":{"a":1},"items":[]}': "loaded",
    "{" + VALID_FIELDS_JSON + ',"city":{"code":1,"code":2}}': "loaded",
    None: "bad_json",
    "": "bad_json",
    "   ": "bad_json",
    "null": "bad_json",
    "42": "bad_json",
    '""': "bad_json",
    '"text"': "bad_json",
    "[]": "bad_json",
    "[{" + VALID_FIELDS_JSON + "}]": "bad_json",
    "<html>busy</html>": "bad_json",
    "{" + VALID_FIELDS_JSON: "bad_json",
    "{" + VALID_FIELDS_JSON + ",}": "bad_json",
    "{" + VALID_FIELDS_JSON + "} x": "bad_json",
    "{" + VALID_FIELDS_JSON + "}}": "bad_json",
    "{" + VALID_FIELDS_JSON + "}]}": "bad_json",
    "{" + VALID_FIELDS_JSON + "}{}": "bad_json",
    "{" + VALID_FIELDS_JSON + "},{}": "bad_json",
    "{" + VALID_FIELDS_JSON + '},{"_seal":"x"}]}': "bad_json",
    "{" + VALID_FIELDS_JSON + ",'os':'iOS'}": "bad_json",
    "{" + VALID_FIELDS_JSON + ',"age":NaN}': "bad_json",
    "{" + VALID_FIELDS_JSON + ',"age":027}': "bad_json",
    "{" + VALID_FIELDS_JSON + ',"other":"raw\ttab"}': "bad_json",
    "{" + VALID_FIELDS_JSON + ',"city":"\\u04"}': "bad_json",
    "{}": "bad_user",
    '{"User_id":7,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":null,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":"7",' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":7.0,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":7e0,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":true,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":9223372036854775808,' + TIME_FIELD_JSON + "}": "bad_user",
    '{"user_id":7}': "bad_time",
    '{"user_id":7,"time":1706706000}': "bad_time",
    '{"user_id":7,"time":"2023-02-29 00:00:00"}': "bad_time",
    '{"user_id":7,"time":"2024-01-31 24:00:00"}': "bad_time",
    '{"user_id":7,"time":"2024-01-31 23:59:60"}': "bad_time",
    '{"user_id":7,"time":"0000-01-01 00:00:00"}': "bad_time",
    '{"user_id":7,"time":"2024-1-31 13:05:09"}': "bad_time",
    '{"user_id":7,"time":"2024-01-31T13:05:09"}': "bad_time",
    '{"user_id":7,"time":"2024-01-31 13:05:09\\n"}': "bad_time",
}


@pytest.fixture
def parse(spark, tmp_path):
    return lambda lines: parse_lines(
        LANDING_LINES.read_in(spark, write_tables(tmp_path, lines=lines))
    )


@pytest.mark.parametrize("load", [load_landing_lines, stream_load_landing_lines])
def test_assigns_expected_status_to_each_payload(spark, tmp_path, load):
    payloads = list(EXPECTED_STATUSES)
    stored_rows = load(
        spark,
        write_tables(
            tmp_path, lines=[landing_line(*entry) for entry in enumerate(payloads)]
        ),
    ).collect()
    assert {
        payloads[row.line_id]: row.status for row in stored_rows
    } == EXPECTED_STATUSES
    assert all(
        value is None
        for row in stored_rows
        if row.status != "loaded"
        for value in row[3:]
    )


def test_merge_handles_oversized_payloads(spark, tmp_path):
    payloads = [
        *OVERSIZED_PAYLOAD_STATUSES,
        "{"
        + VALID_FIELDS_JSON
        + ',"city":"'
        + "x" * 5000
        + '","trace":"'
        + "x" * 21_000_000
        + '"}',
    ]
    merge_stats_df = merge_landed_events(
        spark,
        write_tables(
            tmp_path, lines=[landing_line(*entry) for entry in enumerate(payloads)]
        ),
    )
    assert rows(merge_stats_df.select("inserted", "skipped")) == [(2, 3)]


def test_bad_service_status_takes_precedence(parse):
    parsed_df = parse(
        [
            landing_line(1, None, service=None),
            landing_line(2, "{" + VALID_FIELDS_JSON + "}", service="Feed"),
        ]
    )
    assert rows(parsed_df.select("status", "user_id")) == [("bad_service", None)] * 2


def test_mistyped_or_out_of_range_fields_parse_as_null(parse):
    payload = (
        "{"
        + VALID_FIELDS_JSON
        + ',"source":" \\u0416\\n\\ud83d\\ude00","gender":true,"age":3000000000,"os":"","country":["A"],'
        '"city":404,"post_id":3000000000,"action":null,"receiver_id":27.0}'
    )
    expected = (
        7,
        datetime(2024, 1, 31, 13, 5, 9),
        " Ж\n😀",
        None,
        None,
        "",
        None,
        None,
        3000000000,
        None,
        None,
    )
    assert rows(parse([landing_line(1, payload)]).select(*EVENT_FIELDS.names)) == [
        expected
    ]


def test_fields_from_other_services_are_null(parse):
    payload = "{" + VALID_FIELDS_JSON + ',"post_id":1,"action":"view","receiver_id":2}'
    events_df = extract_loaded_events(
        parse([landing_line(1, payload, "feed"), landing_line(2, payload, "messages")])
    )
    service_fields_df = events_df.select("service", "post_id", "action", "receiver_id")
    assert rows(service_fields_df) == [
        ("feed", 1, "view", None),
        ("messages", None, None, 2),
    ]


def test_filtering_does_not_duplicate_json_parsing_in_plan(parse):
    plan = (
        extract_loaded_events(parse([landing_line(1, "{}")]))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    assert plan.count("JsonToStructs") == 1


def test_reads_reordered_and_partition_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed=[view(1, "2024-01-10"), view(2, "2024-01-11", source="organic")]
    )
    feed_df = FEED_ACTIONS.read_in(spark, data_dir)
    partitioned_path = str(tmp_path / "by source")
    feed_df.select(*reversed(feed_df.columns)).selectExpr(
        "*", "1 AS extra"
    ).write.partitionBy("source").parquet(partitioned_path)
    assert_same_rows(rows(FEED_ACTIONS.read(spark, partitioned_path)), rows(feed_df))


def test_read_raises_on_missing_columns(spark, tmp_path):
    path = FEED_ACTIONS.path_in(write_tables(tmp_path, feed=[view(1, "2024-01-10")]))
    pq.write_table(pq.read_table(path).drop_columns(["age", "city"]), path)
    with pytest.raises(MissingColumnsError, match="age, city"):
        FEED_ACTIONS.read(spark, path)


def write_feed_files(directory, num_files, invalid_file_index, missing_column):
    for index in range(num_files):
        write_rows(
            path := directory / f"part {index:02}.parquet",
            FEED_ACTIONS,
            [view(index, "2024-01-10", os=None)],
        )
        if index == invalid_file_index:
            pq.write_table(pq.read_table(path).drop_columns([missing_column]), path)


@pytest.mark.parametrize(
    ("count", "lacking"), [(2, 0), (2, 1), (SMALL_SCAN_MAX_FILES + 1, 40)]
)
def test_read_raises_when_any_file_is_missing_required_column(
    spark, tmp_path, count, lacking
):
    write_feed_files(tmp_path, count, lacking, "source")
    with pytest.raises(
        MissingColumnsError,
        match=f"{lacking:02}.parquet lacks required columns: source",
    ):
        FEED_ACTIONS.read(spark, str(tmp_path))
    assert (
        FEED_ACTIONS.narrowed("user_id", "os").read(spark, str(tmp_path)).count()
        == count
    )


@pytest.mark.parametrize("column", ["source", "time", "user_id"])
def test_missing_column_fails_stream_before_batch_is_written(spark, tmp_path, column):
    write_feed_files(tmp_path / "inbox" / FEED_ACTIONS.name, 2, 1, column)
    table = LiveWeeklyNewUsers(Location(spark, str(tmp_path / "table")))
    with pytest.raises(Exception, match=f"01.parquet lacks required columns: {column}"):
        table.catch_up(
            *read_inbox_streams(table, Location(spark, str(tmp_path / "inbox"))),
            state_partitions=1,
        )
    assert not rows(table.read())


@pytest.mark.parametrize("column", ["source", "received_at"])
def test_combine_activity_raises_when_one_log_is_missing_shared_column(
    spark, tmp_path, column
):
    feed_df, messages_df = (
        log.read_in(spark, write_tables(tmp_path))
        for log in (FEED_ACTIONS, MESSAGE_ACTIONS)
    )
    with pytest.raises(
        MissingColumnsError, match=f"message log lacks required columns: {column}"
    ):
        combine_activity(feed_df, messages_df.drop(column))
