"""Tests for loading the history table from on-disk CSV directories and Parquet exports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from delaylake.errors import (
    FailedYearsError,
    HiddenFilesError,
    NoCsvFilesError,
    SchemaMismatchError,
)
from delaylake.plans import gold, loads, yearly
from delaylake.plans.yearly import LoadMode, LoadStatus
from delaylake.schema import FLIGHT_COLUMNS
from delaylake.session import session_setting
from delaylake.sources.csv_tree import read_csv_tree
from delaylake.tables import history
from tests.builders import HEADER, make_csv_line, flight, flights, values, write_tree

REORDERED_HEADER = "FL_DATE,OP_UNIQUE_CARRIER,DEST,ORIGIN,DEP_DELAY,ARR_DELAY,CANCELLED"


@pytest.fixture
def table(db):
    return f"{db}.history"


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def years(spark, table):
    return values(history.read_with_years(spark, table), "load_year", "fl_year")


def test_reload_parses_nested_csv_files_and_skips_non_csv_files(spark, table, tmp_path):
    csv_dir = write_tree(
        tmp_path / "csv",
        {
            "a.csv": [f"REMARKS,{HEADER}", f'"said ""go, now""",{make_csv_line()}'],
            "x/y/b.csv": [
                f"remarks,{HEADER.lower()}",
                "," + make_csv_line("2/30/2024", " a", "N/A"),
            ],
            "x/c.csv": [f"REMARKS,{HEADER}", ",,,,,,,"],
            "x/readme.txt": ["not a flight", "nor this"],
        },
    )
    assert [loads.reload_from_csv(spark, csv_dir, table) for _ in range(2)] == [3, 3]
    assert values(history.read(spark, table)) == [
        (None,) * 7,
        (None, " a", "AAA", "BBB", None, 2.0, 0.0),
        tuple(flight().values()),
    ]


def test_multi_line_option_reads_fields_with_line_breaks(spark, table, tmp_path):
    csv_dir = write_tree(
        tmp_path / "csv", {"a.csv": [HEADER, make_csv_line(carrier='"A\nA"')]}
    )
    loads.reload_from_csv(spark, csv_dir, table, multi_line=True)
    assert values(history.read(spark, table), "op_unique_carrier") == ["A\nA"]


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({}, NoCsvFilesError, "no .csv file"),
        ({"a.csv.bak": [HEADER]}, NoCsvFilesError, "no .csv file"),
        (
            dict.fromkeys(
                ["2018/a.csv", "2018/_late.csv", "_resent/b.csv", ".c.csv"], [HEADER]
            ),
            HiddenFilesError,
            ": .c.csv, 2018/_late.csv, _resent/b.csv",
        ),
        (
            {"a.csv": [HEADER.removesuffix(",CANCELLED")]},
            SchemaMismatchError,
            "cancelled",
        ),
        (
            {
                "a.csv": [HEADER, make_csv_line()],
                "b.csv": [REORDERED_HEADER, make_csv_line()],
            },
            Exception,
            ".csv",
        ),
    ],
)
def test_failed_batch_run_leaves_tables_unchanged(
    spark, db, tmp_path, files, error, message
):
    tables = [f"{db}.history", f"{db}.airlines", f"{db}.routes"]
    valid_dir = write_tree(
        tmp_path / "good", {"a.csv": [HEADER, *[make_csv_line()] * 51]}
    )
    loads.run_batch_layer(spark, valid_dir, *tables)
    with pytest.raises(error, match=message):
        loads.run_batch_layer(spark, write_tree(tmp_path / "bad", files), *tables)
    assert [spark.table(name).count() for name in tables] == [51, 1, 1]


def test_ingest_export_selects_columns_by_name_and_rejects_missing_column(
    spark, table, tmp_path
):
    export_df = flights(spark, flight()).withColumn("dep_delay", F.lit(1))
    export_df = export_df.select(
        F.lit("x"), *(F.col(c).alias(c.upper()) for c in FLIGHT_COLUMNS[::-1])
    )
    export_df.write.parquet(str(tmp_path / "whole"))
    export_df.drop("cancelled").write.parquet(str(tmp_path / "lacking"))

    assert loads.ingest_export(spark, str(tmp_path / "whole"), table) == 1
    with pytest.raises(SchemaMismatchError, match="cancelled"):
        loads.ingest_export(spark, str(tmp_path / "lacking"), table)
    assert history.read(spark, table).first().asDict() == flight()


def test_prepare_table_adds_missing_column_without_rewriting_files(
    spark, db, table, tmp_path
):
    flights(spark, flight()).write.parquet(str(tmp_path / "export"))
    loads.ingest_export(spark, str(tmp_path / "export"), table, FLIGHT_COLUMNS[:6])
    files_before = spark.table(table).inputFiles()
    with pytest.raises(SchemaMismatchError, match="cancelled"):
        gold.build_gold_tables(spark, table, f"{db}.airlines", f"{db}.routes")

    assert [history.prepare_table(spark, table) for _ in range(2)] == [
        ["cancelled"],
        [],
    ]
    assert history.read(spark, table).first().asDict() == flight(cancelled=None)
    assert spark.table(table).inputFiles() == files_before


def test_yearly_load_appends_to_existing_unpartitioned_table(spark, table, tmp_path):
    flights(spark, flight()).drop("cancelled").write.saveAsTable(table)
    csv_dir = write_tree(tmp_path / "csv", {"2024/a.csv": [HEADER, make_csv_line()]})
    yearly.load_year_folders(spark, csv_dir, table, [2024], LoadMode.APPEND)
    assert years(spark, table) == [(None, 2024), (2024, 2024)]


@pytest.mark.parametrize("mode", [LoadMode.REPLACE, LoadMode.RESUME])
def test_yearly_load_after_full_reload_creates_no_duplicates(
    spark, table, tmp_path, mode
):
    paths = ["2023/a.csv", "2026/q/a.csv", "unsorted/a.csv"]
    csv_dir = write_tree(
        tmp_path / "csv", dict.fromkeys(paths, [HEADER, make_csv_line()])
    )
    loads.reload_from_csv(spark, csv_dir, table)
    assert (
        get_statuses(yearly.load_year_folders(spark, csv_dir, table, mode=mode))
        == [LoadStatus.LOADED] * 2
    )
    assert years(spark, table) == [(None, 2024), (2023, 2024), (2026, 2024)]


@pytest.mark.parametrize("source", ["export", "flat tree"])
def test_replace_fails_for_year_loaded_without_year_folder(
    spark, table, tmp_path, source
):
    files = {
        "2024/a.csv": [HEADER, make_csv_line()],
        "2025/a.csv": [HEADER, make_csv_line("1/1/2025")],
    }
    csv_dir = write_tree(tmp_path / "csv", files)
    if source == "export":
        history.replace_all(flights(spark, flight()), table)
    else:
        loads.reload_from_csv(spark, f"{csv_dir}/2024", table)
    for _ in range(2):
        outcomes = yearly.load_year_folders(spark, csv_dir, table)
        assert get_statuses(outcomes) == [LoadStatus.FAILED, LoadStatus.LOADED]
        assert "without a year folder" in outcomes[0].cause
    assert years(spark, table) == [(None, 2024), (2025, 2025)]


@pytest.mark.parametrize("from_files", [True, False])
def test_resume_after_interrupted_redelivery_reloads_stale_years(
    spark, table, tmp_path, from_files
):
    def write_source_files(delay):
        lines = [HEADER, make_csv_line(delay=delay)]
        return write_tree(tmp_path / "csv", {"2018/a.csv": lines, "2019/a.csv": lines})

    def load(csv_dir, *args):
        if from_files:
            return get_statuses(yearly.load_year_folders(spark, csv_dir, table, *args))
        year_reader = yearly.make_year_reader(read_csv_tree(spark, csv_dir))
        return get_statuses(yearly.load_years(spark, year_reader, table, *args))

    load(write_source_files("1.00"), [2018, 2019])
    updated_dir = write_source_files("9.00")
    load(updated_dir, [2018])
    assert load(updated_dir, [2018, 2019], LoadMode.RESUME) == [
        LoadStatus.ALREADY_LOADED,
        LoadStatus.LOADED,
    ]
    assert values(history.read(spark, table), "dep_delay") == [9.0, 9.0]


def test_failed_year_keeps_existing_rows_and_does_not_block_other_years(
    spark, table, tmp_path
):
    valid_lines = [HEADER, make_csv_line()]
    csv_dir = write_tree(tmp_path / "csv", {"2019/a.csv": valid_lines})
    yearly.load_year_folders(spark, csv_dir, table, [2019])
    write_tree(
        tmp_path / "csv",
        {
            "2019/b.csv": [REORDERED_HEADER, make_csv_line()],
            "2021/q/a.csv": valid_lines,
        },
    )

    outcomes = yearly.load_year_folders(spark, csv_dir, table, [2019, 2020, 2021])
    assert get_statuses(outcomes) == [
        LoadStatus.FAILED,
        LoadStatus.MISSING,
        LoadStatus.LOADED,
    ]
    assert years(spark, table) == [(2019, 2024), (2021, 2024)]
    with pytest.raises(FailedYearsError, match="2019"):
        yearly.require_no_failures(outcomes)


def test_replace_overwrites_by_load_year_and_append_adds_rows(spark, table, tmp_path):
    mixed_year_lines = [
        HEADER,
        make_csv_line("1/1/2023"),
        make_csv_line("1/1/2024"),
        make_csv_line("never"),
    ]
    csv_dir = write_tree(
        tmp_path / "csv",
        {"2023/a.csv": mixed_year_lines, "2024/a.csv": mixed_year_lines},
    )
    yearly.load_year_folders(spark, csv_dir, table, [2023, 2024])
    expected_2023 = [(2023, None), (2023, 2023), (2023, 2024)]

    write_tree(tmp_path / "csv", {"2024/a.csv": [HEADER, make_csv_line("1/1/2024")]})
    yearly.load_year_folders(spark, csv_dir, table, [2024])
    assert years(spark, table) == [*expected_2023, (2024, 2024)]

    yearly.load_year_folders(spark, csv_dir, table, [2024], LoadMode.APPEND)
    assert years(spark, table) == [*expected_2023, (2024, 2024), (2024, 2024)]

    write_tree(tmp_path / "csv", {"2024/a.csv": [HEADER]})
    yearly.load_year_folders(spark, csv_dir, table, [2024])
    assert years(spark, table) == expected_2023


def test_resume_skips_completed_years_and_reloads_partial_year(spark, table, tmp_path):
    lines = [HEADER, make_csv_line(), make_csv_line()]
    csv_dir = write_tree(tmp_path / "csv", {"2023/a.csv": lines, "2024/a.csv": lines})

    def resume():
        return get_statuses(
            yearly.load_year_folders(
                spark, csv_dir, table, [2023, 2024], LoadMode.RESUME
            )
        )

    yearly.load_year_folders(spark, csv_dir, table, [2023])
    history.append_to_unit(
        flights(spark, flight(), flight(fl_date=None)), table, "2024"
    )
    assert resume() == [LoadStatus.ALREADY_LOADED, LoadStatus.LOADED]
    files_before = set(spark.table(table).inputFiles())
    assert resume() == [LoadStatus.ALREADY_LOADED] * 2
    assert set(spark.table(table).inputFiles()) == files_before
    assert years(spark, table) == [(2023, 2024)] * 2 + [(2024, 2024)] * 2


def test_read_date_range_prunes_year_partitions(spark, table, tmp_path):
    dates = [
        date(2022, 6, 1),
        date(2023, 11, 14),
        date(2023, 11, 15),
        date(2024, 5, 14),
        None,
    ]
    history.replace_all(flights(spark, *(flight(fl_date=day) for day in dates)), table)
    (out_of_range_file,) = (tmp_path / "tables").glob(
        "history/*/fl_year=2022/*.parquet"
    )
    # Corrupt the file so that the query fails unless its partition is pruned.
    out_of_range_file.write_bytes(b"not parquet")
    in_range_df = history.read_date_range(
        spark, table, date(2023, 11, 15), date(2024, 5, 14)
    )
    assert values(in_range_df, "fl_date") == dates[2:4]


@pytest.mark.parametrize("load", [loads.reload_from_csv, yearly.load_year_folders])
def test_late_records_are_compacted_into_one_file(
    spark, table, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(history, "_TINY_FILE_BYTES", 4000)
    bulk_lines = [make_csv_line(delay=str(n**0.5)) for n in range(1000)]
    lines = [HEADER, *bulk_lines, make_csv_line("12/31/2023"), make_csv_line("undated")]
    csv_dir = write_tree(tmp_path / "csv", {f"2024/{n}.csv": lines for n in range(20)})
    with session_setting(spark, "spark.sql.files.minPartitionNum", "40"):
        load(spark, csv_dir, table)
    by_year = history.read_partitioned(spark, table).groupBy("fl_year")
    counts_df = by_year.agg(F.count("*"), F.count_distinct("_metadata.file_path"))
    assert values(counts_df.toDF("year", "rows", "files")) == [
        (None, 20, 1),
        (2023, 20, 1),
        (2024, 20_000, 20),
    ]
