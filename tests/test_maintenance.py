"""Tests for live table compaction and rollover, with a simulated crash at each step."""

from datetime import date

import pytest
from delaylake.plans.maintenance import roll_over
from delaylake.session import session_setting
from delaylake.tables import catalog, files, history, segments
from tests.builders import flight, flights, values

# Crash before writing the merged rows, before committing the rewrite, and before cleanup.
CRASH_POINTS = [(segments, "write"), (segments, "_enter"), (segments, "drop")]
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def table(db):
    return f"{db}.live"


def collect_days_of_month(df):
    return [fl_date and fl_date.day for fl_date in values(df, "fl_date")]


def test_task_writes_all_rows_when_year_partitions_exceed_open_writers(spark, db):
    dates = [None, *(date(year, 1, 1) for year in range(1987, 2026))]
    df = flights(spark, *(flight(fl_date=day) for day in dates * 2)).coalesce(1)
    with session_setting(spark, MAX_WRITERS_CONF, "0"):
        history.replace_all(df, f"{db}.history")
    assert values(history.read(spark, f"{db}.history")) == values(df)
