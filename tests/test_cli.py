"""End-to-end CLI tests, from input files to printed output."""

import uuid
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from delaylake.cli import dashboard, main
from delaylake.sources.extracts import extract_path, read_extract
from delaylake.sources.topics import FolderTopic
from delaylake.tables import catalog
from tests.builders import (
    HEADER,
    make_csv_line,
    flight,
    flights,
    message,
    messages,
    write_tree,
)
from tests.compare import fetch_sql_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that simulates a new process by starting with no tables registered."""

    def run_command(*args, exit_code=0):
        global_args = [
            "--warehouse",
            str(tmp_path / "lake"),
            "--database",
            f"cli_{uuid.uuid4().hex}",
        ]
        assert main([*global_args, *map(str, args)], spark) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_layer_end_to_end(run, tmp_path):
    csv_dir = write_tree(
        tmp_path / "csv", {"2024/a.csv": [HEADER, *[make_csv_line()] * 60]}
    )
    assert "Norankingsyet" in run("panel", "--once")
    run("build-gold", exit_code=1)
    run("reload-history", tmp_path / "nowhere", exit_code=1)

    run("load-years", csv_dir)
    run("load-years", csv_dir, "--years", 2024, "--mode", "append", "--mixed-layouts")
    run("build-gold")
    assert "|1|AAA|BBB|120|" in run("panel", "--once")
    run("run-batch", csv_dir)
    assert "|1|AAA|BBB|60|" in run("panel", "--once")
    assert "|AA|60|" in run(
        "report", "airline-performance", "--days", "2024-05-06", "2024-05-06"
    )

    write_tree(tmp_path / "csv", {"2023/a.csv": ["NO,HEADER"]})
    run("load-years", csv_dir, exit_code=1)
    assert "|2023/a.csv|2|fl_date," in run("check-upload", csv_dir, "headers")


def test_discovers_all_year_directories(run, tmp_path):
    paths = ["2009/a.csv", "2026/a.csv", "unsorted/a.csv"]
    csv_dir = write_tree(
        tmp_path / "csv", dict.fromkeys(paths, [HEADER, make_csv_line()])
    )
    run("load-years", csv_dir)
    assert "|AA|2|" in run("report", "airline-performance")
    assert "|2026|AA|1|0|0|" in run("diff-redelivery", csv_dir, csv_dir)
    run("load-years", f"{csv_dir}/unsorted", exit_code=1)


def test_diffs_and_merges_corrections(run, tmp_path):
    def write_delivery(name, *delays):
        lines = [
            f"{HEADER},OP_CARRIER_FL_NUM",
            *(f"{make_csv_line(delay=d)},7" for d in delays),
        ]
        return write_tree(tmp_path / name, {"2024/a.csv": lines})

    old_dir = write_delivery("old", "1", "2")
    new_dir = write_delivery("new", "9")
    assert "|2024|AA|0|2|1|" in run("diff-redelivery", old_dir, new_dir)
    run("load-upload", old_dir, "--keep", "last-per-flight")
    run("merge-corrections", new_dir)
    assert "|AA|1|9.0|" in run("report", "airline-performance")


def test_route_refresh_uses_history_from_latest_gold_build(spark, run, tmp_path):
    flights(spark, flight()).write.parquet(str(tmp_path / "monday"))
    for history_count in (60, 70):
        run(
            "run-batch",
            write_tree(
                tmp_path / "csv",
                {"a.csv": [HEADER, *[make_csv_line()] * history_count]},
            ),
        )
        for _ in range(2):
            run("refresh-routes", "monday", tmp_path / "monday")
        assert f"|1|AAA|BBB|{history_count + 1}|" in run("panel", "--once")


def test_show_stream_prints_persisted_output(spark, run, tmp_path):
    FolderTopic(str(tmp_path / "topic")).publish(
        messages(spark, message(0), message(1))
    )
    source_args = [
        "--topic-folder",
        tmp_path / "topic",
        "--start",
        "earliest",
        "--catch-up",
    ]
    run("show-stream", "airline_hours", exit_code=1)
    run("stream", "airline_hours", *source_args, "--progress", tmp_path / "a")
    assert "|AA|2|0|1.0|" in run("show-stream", "airline_hours")


def test_validates_loads_and_aggregates_upload(run, tmp_path):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(carrier="aa", delay="N/A"),
        "too,short",
    ]
    csv_dir = write_tree(tmp_path / "csv", {"2024/a.csv": lines, "notes.txt": []})
    assert "|notes.txt|NULL|false|0|" in run("check-upload", csv_dir, "files")
    assert "|dep_delay|3|1|1|N/A|" in run("check-upload", csv_dir, "losses")
    run("load-upload", csv_dir)
    run("split-history")
    run("build-airports")
    run("report", "code-variants", "--save-as", "variants")
    assert "|AA|2024|1|1|" in run("sketch-routes")
    tables = [
        "quarantined_lines",
        "sound_flights",
        "unsound_flights",
        "airport_stats",
        "variants",
    ]
    assert [pq.read_table(tmp_path / "lake" / name).num_rows for name in tables] == [
        1,
        1,
        1,
        2,
        1,
    ]


def test_streaming_commands_use_ingested_export_as_baseline(spark, run, tmp_path):
    flights(spark, *[flight()] * 51).write.parquet(str(tmp_path / "export"))
    run("ingest-export", tmp_path / "export")
    run("train-arrival-model", tmp_path / "model")
    assert "|AA|2025-01-01|0|NULL|1.0|" in run("try-model", "monthly-forecast", 2025)

    messages_df = messages(
        spark, message(0, dep_delay=40.0), message(1, dep_delay="late")
    )
    FolderTopic(str(tmp_path / "topic")).publish(messages_df)
    source_args = [
        "--topic-folder",
        tmp_path / "topic",
        "--start",
        "earliest",
        "--catch-up",
    ]

    def run_and_show(table, *command):
        run(*command, *source_args, "--progress", tmp_path / table)
        return run("show-stream", table)

    assert "|AA|AAA|BBB|40.0|1.0|" in run_and_show(
        "route_alerts", "stream", "route_alerts"
    )
    scoring_command = ["stream", "predicted_arrivals", "--model", tmp_path / "model"]
    assert "|40.0|2.0|41.0|" in run_and_show("predicted_arrivals", *scoring_command)
    assert "|bad_field|" in run_and_show(
        "quarantine", "ingest-live", "--keep", "readable"
    )
    assert "|2|2|0|" in run_and_show("lag", "ingest-live", "--monitor")


def test_speed_layer_end_to_end(spark, run, tmp_path, odd_dir):
    topic_args = ["--topic-folder", tmp_path / "topic"]
    ingest_command = [
        "ingest-live",
        *topic_args,
        "--progress",
        tmp_path / "progress",
        "--catch-up",
    ]
    realtime_df = read_extract(spark, odd_dir, "realtime_flights")

    run(*ingest_command)
    for _ in range(2):
        run("replay", extract_path(odd_dir, "realtime_flights"), *topic_args)
        run(*ingest_command)
    run("compact")
    assert f"Flightsprocessed:{2 * realtime_df.count()}\n" in run("panel", "--once")
    run("roll-over", "2025-12-21", "2025-12-31")
    null_date_count = realtime_df.filter("fl_date IS NULL").count()
    assert f"Flightsprocessed:{2 * null_date_count}\n" in run("panel", "--once")
    assert "|DEP_DELAY|number|" in run("check-topic", "fields", *topic_args)


def test_importing_flights_without_timestamps_is_idempotent(spark, run, tmp_path):
    flights(spark, flight(), flight()).write.parquet(str(tmp_path / "old"))
    for _ in range(2):
        run("import-live", "old system: 100%", tmp_path / "old")
        run("compact")
    assert "Flightsprocessed:2\n" in run("panel", "--once")
    assert len(list(tmp_path.glob("lake/realtime_flights/segment=*/*.parquet"))) == 1


def test_dashboard_refresh_syncs_only_live_table_and_shows_all_airlines(
    spark, run, tmp_path
):
    rows = [flight(op_unique_carrier=f"C{index}") for index in range(150)]
    flights(spark, *rows).write.parquet(str(tmp_path / "old"))
    run("ingest-export", tmp_path / "old")
    run("import-live", "old", tmp_path / "old")
    # Simulate Ctrl+C to stop the dashboard after its third refresh.
    mock_time = mock.Mock(sleep=mock.Mock(side_effect=[None, None, KeyboardInterrupt]))
    with (
        mock.patch.object(dashboard, "time", mock_time),
        mock.patch.object(
            catalog, "sync_partitions", wraps=catalog.sync_partitions
        ) as sync_spy,
    ):
        output = run("panel", exit_code=130)
    sync_counts = Counter(
        call.args[1].partition(".")[2] for call in sync_spy.call_args_list
    )
    assert sync_counts == {"history_flights": 1, "realtime_flights": 4}
    assert output.count("|1.0|150|") == 3


def test_dashboard_tolerates_transient_failures_but_raises_on_persistent_failure(run):
    # Simulate a missing file caused by concurrent compaction, then the user pressing Ctrl+C.
    missing_file_error = PySparkException("a file is gone")
    side_effects = [
        missing_file_error,
        missing_file_error,
        None,
        missing_file_error,
        KeyboardInterrupt,
    ]
    with mock.patch.object(dashboard, "_print_live_figures", side_effect=side_effects):
        run("panel", "--every", 0, exit_code=130)
    with mock.patch.object(
        dashboard, "_print_live_figures", side_effect=missing_file_error
    ):
        with pytest.raises(PySparkException):
            run("panel", "--every", 0)


def test_runs_named_query(run, odd_dir):
    [(expected_count,)] = fetch_sql_rows(
        "SELECT count(*) FROM realtime_flights", odd_dir
    )
    assert f"|{expected_count}|" in run("query", "live_total_flights", odd_dir)
