"""Tests for CSV field casting and message parsing. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaylake.functions.csv_text import split_fields, cast_field, unquote
from delaylake.functions.messages import (
    encode_flight,
    parse_flights,
    parse_and_validate_flights,
)
from delaylake.plans.topic_health import field_drift
from delaylake.schema import FLIGHT_COLUMNS
from delaylake.sources.extracts import read_extract
from tests.builders import body, flight, make_df, values
from tests.compare import assert_same_rows

NULL_FLIGHT = dict.fromkeys(FLIGHT_COLUMNS)


def cast_field_values(spark, col_name, raw_values):
    df = make_df(spark, [(value,) for value in raw_values], f"{col_name} string")
    return dict(df.select(col_name, cast_field(col_name)).collect())


def make_messages_df(spark, payloads):
    return make_df(spark, [(payload,) for payload in payloads], "msg_value binary")


def test_date_cast_accepts_only_source_format(spark):
    expected = {
        "1/5/2018 12:00:00 AM": date(2018, 1, 5),
        "01/15/2018 1:2:3 pm": date(2018, 1, 15),
        "12/31/2018 11:59:59 PM": date(2018, 12, 31),
        "2/29/2024 12:00:00 AM": date(2024, 2, 29),
        "1/5/18 12:00:00 AM": date(18, 1, 5),
        "2/29/2023 12:00:00 AM": None,
        "13/5/2018 12:00:00 AM": None,
        "1/5/2018 0:00:00 AM": None,
        "1/5/2018 13:00:00 PM": None,
        "1/5/2018 1:60:00 PM": None,
        "1/5/2018 12:00:00 AM\n": None,
        "1/5/999999999 12:00:00 AM": None,
        "2018-01-05": None,
        "1/5/2018": None,
        "": None,
        None: None,
    }
    assert cast_field_values(spark, "fl_date", expected) == expected


def test_numeric_cast_accepts_padding_signs_and_exponents(spark):
    expected = {"-4.00": -4, " 7 ": 7, "+7.0": 7, "1E3": 1000, "-infinity": -math.inf}
    expected |= dict.fromkeys(["N/A", "7,00", "7 min", "\xa07", "", None])
    assert cast_field_values(spark, "dep_delay", expected) == expected
    assert math.isnan(cast_field_values(spark, "cancelled", ["nan"])["nan"])


def test_code_cast_preserves_values_unless_empty(spark):
    expected = {"aa": "aa", " AA ": " AA ", " ": " ", "": None, None: None}
    assert cast_field_values(spark, "origin", expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(alphabet='a,"\\ é', max_size=6), min_size=2), min_size=1)
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    fields_df = lines_df.select(F.transform(split_fields(F.col("line")), unquote))
    assert [row[0] for row in fields_df.collect()] == records


def test_split_fields_keeps_very_long_quoted_field_intact(spark):
    line = 'a,"' + 'x, ""y"" ' * 50_000 + '",b'
    fields = (
        make_df(spark, [(line,)], "line string")
        .select(split_fields(F.col("line")))
        .first()[0]
    )
    assert fields == ["a", line[2:-2], "b"]


def test_invalid_field_parses_to_null_and_malformed_message_to_all_nulls(spark):
    expected = {
        body(): flight(),
        body(dep_delay="1.0"): flight(dep_delay=None),
        body(cancelled=False, gate={"ORIGIN": "x"}): flight(cancelled=None),
        body(fl_date="2024-5-6T23:59:00", origin=""): flight(origin=""),
        body(fl_date="2024-02-30"): flight(fl_date=None),
        body().lower(): NULL_FLIGHT,
        body()[:-1]: NULL_FLIGHT,
        body() + body(): NULL_FLIGHT,
        b"[" + body() + b"]": NULL_FLIGHT,
        body().replace(b"AAA", b"\xff"): NULL_FLIGHT,
        b"": NULL_FLIGHT,
        None: NULL_FLIGHT,
    }
    parsed_df = parse_flights(make_messages_df(spark, expected)).select(*FLIGHT_COLUMNS)
    assert [row.asDict() for row in parsed_df.collect()] == list(expected.values())


def test_json_fragments_that_complete_the_envelope_are_malformed(spark):
    # Synthetic malformed messages.
    messages_df = make_messages_df(
        spark,
        [
            b'{"ORIGIN":"A"},"DEST":"B"',
            b'7,"body":{"ORIGIN":"A"}',
            b'{"ORIGIN":"A"},{"ORIGIN":"B"}',
            b'{"ORIGIN":"A"},{"ORIGIN":"B"}]}',
            b'{"ORIGIN":"A"}],"more":[1',
            b'1],"body":[{"ORIGIN":"A"}',
        ],
    )
    assert set(values(parse_flights(messages_df), *FLIGHT_COLUMNS)) == {(None,) * 7}
    assert set(values(parse_and_validate_flights(messages_df), "outcome")) == {
        "malformed"
    }
    assert (
        field_drift(messages_df.withColumn("msg_ts", F.current_timestamp())).collect()
        == []
    )


def test_validation_reports_first_matching_outcome(spark):
    expected = {
        body(): "stored",
        b'{"DEST": ""}': "stored",
        body(arr_delay=None, gate=3): "stored",
        body(arr_delay=[1]): "bad_field",
        b'{"DEP_DELAY": ""}': "bad_field",
        b'{"FL_DATE": "pending"}': "bad_field",
        b"{}": "no_data",
        b'{"DEST": null, "dest": "BBB"}': "no_data",
        b"null": "malformed",
        b"{}}": "malformed",
        None: "malformed",
    }
    outcomes = (
        parse_and_validate_flights(make_messages_df(spark, expected))
        .select("outcome")
        .collect()
    )
    assert [row.outcome for row in outcomes] == list(expected.values())


def test_encode_and_parse_round_trip(spark, odd_dir):
    flights_df = read_extract(spark, odd_dir, "history_flights")
    parsed_df = parse_flights(flights_df.select(encode_flight().alias("msg_value")))
    assert_same_rows(parsed_df.select(*FLIGHT_COLUMNS), flights_df)
