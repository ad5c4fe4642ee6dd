"""Tests for reading untrusted directory trees, loading CSVs by header and merging corrections."""

import pytest

from delaylake.errors import (
    HiddenFilesError,
    NoCsvFilesError,
    SchemaMismatchError,
    UnusableHeaderError,
)
from delaylake.plans import corrections
from delaylake.plans.uploads import Upload, build_file_inventory
from delaylake.session import session_setting
from delaylake.sources.extracts import read_extract
from delaylake.sources.text_tree import list_files, read_lines
from delaylake.tables import history
from tests.builders import (
    HEADER,
    make_csv_line,
    flight,
    flights,
    stored_in_scratch,
    values,
    write_tree,
)
from tests.compare import assert_same_table


@pytest.fixture
def upload_of(spark, tmp_path):
    return lambda files: Upload.from_tree(spark, write_tree(tmp_path / "upload", files))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "2024/a b+c%é.csv": [f"line {n}" * (n % 4) for n in range(900)],
        "top.txt": ["only"],
    }
    root = write_tree(tmp_path / "my upload", files)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines_df = read_lines(spark, root)
    expected = [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert values(lines_df) == expected


def test_inventory_includes_non_csv_and_empty_files(spark, tmp_path):
    root = write_tree(
        tmp_path, {"2024/a.csv": ["é", "", "x"], "2024/b.csv": [], "c.txt": ["c"]}
    )
    assert values(
        build_file_inventory(read_lines(spark, root), list_files(spark, root))
    ) == [
        ("2024/a.csv", "2024", True, 3, 1, 3),
        ("2024/b.csv", "2024", True, 0, 0, 0),
        ("c.txt", None, False, 1, 0, 1),
    ]
    with pytest.raises(NoCsvFilesError):
        build_file_inventory(read_lines(spark, root).filter("file_path = 'c.txt'"))


def test_hidden_files_are_listed_and_fail_the_load(spark, tmp_path):
    root = write_tree(
        tmp_path, dict.fromkeys(["2018/_late.csv", "_resent/b.csv", "a.csv"], ["x"])
    )
    assert values(
        build_file_inventory(read_lines(spark, root), list_files(spark, root))
    ) == [
        ("2018/_late.csv", "2018", True, None, None, None),
        ("_resent/b.csv", "_resent", True, None, None, None),
        ("a.csv", None, True, 1, 0, 1),
    ]
    with pytest.raises(HiddenFilesError, match="2018/_late.csv, _resent/b.csv"):
        Upload.from_tree(spark, root)


def test_strict_load_does_not_snapshot_data_lines(spark, db, upload_of):
    with stored_in_scratch() as snapshots:
        upload = upload_of({"2024/a.csv": [HEADER, *[make_csv_line()] * 500]})
        upload.load_strictly(f"{db}.history", f"{db}.quarantine", f"{db}.refused")
    assert max(df.count() for df in snapshots) == 1
    assert (
        values(history.read_with_years(spark, f"{db}.history"), "load_year")
        == [2024] * 500
    )


def test_strict_load_accounts_for_every_file_and_line(spark, db, upload_of):
    reordered_csv = [
        ",".join(line.split(",")[::-1]) for line in (HEADER, make_csv_line())
    ]
    files = {
        "a.csv": [HEADER, make_csv_line(), "too,short", "", HEADER],
        "b.csv": reordered_csv,
    }
    upload = upload_of(
        files | {"c.csv": [HEADER.replace("DEST", "ORIGIN"), make_csv_line()]}
    )
    upload.load_strictly(f"{db}.history", f"{db}.quarantine", f"{db}.refused")

    expected_flight = tuple(flight().values())
    history_df = history.read(spark, f"{db}.history")
    assert values(history_df) == [
        ("a.csv", 2, *expected_flight),
        ("b.csv", 2, *expected_flight),
    ]
    assert values(spark.table(f"{db}.quarantine")) == [
        ("a.csv", 3, "field_count", "too,short"),
        ("a.csv", 5, "repeated_header", HEADER),
    ]
    assert values(spark.table(f"{db}.refused")) == [("c.csv", "dest", "origin")]
    with pytest.raises(UnusableHeaderError, match="c.csv"):
        upload.records()


def test_year_with_invalid_header_is_reported_with_failure_cause(spark, db, upload_of):
    loadable_csv = [HEADER, make_csv_line(), "too,short"]
    upload = upload_of(
        {
            "2023/a.csv": loadable_csv,
            "2023/b.csv": [HEADER[8:]],
            "2024/a.csv": loadable_csv,
        }
    )
    table = f"{db}.history"
    report_df = upload.year_report(upload.load_years(table, [2022, 2023, 2024]), table)
    assert values(report_df.drop("cause")) == [
        (2022, "missing", 0, 0),
        (2023, "failed", 2, 0),
        (2024, "loaded", 1, 2),
    ]
    assert (
        "2023/b.csv lacks [fl_date]"
        in report_df.filter("load_year = 2023").first().cause
    )


def test_merge_is_idempotent_and_does_not_rewrite_unchanged_years(spark, db, odd_dir):
    table = f"{db}.history"
    changes_df = read_extract(spark, odd_dir, "csv_redelivery")
    corrections.load_initial_delivery(
        read_extract(spark, odd_dir, "csv_flights"), table
    )
    undated_files = {
        path for path in spark.table(table).inputFiles() if "DEFAULT_PARTITION" in path
    }

    def merge_and_read():
        corrections.merge_corrections(changes_df, table, f"{db}.unkeyed")
        return history.read(spark, table).drop("merge_action").toArrow()

    assert_same_table(merge_and_read(), merge_and_read())
    assert undated_files and undated_files < set(spark.table(table).inputFiles())
    incomplete_keys = (
        spark.table(f"{db}.unkeyed").select(*corrections.FLIGHT_KEY).collect()
    )
    assert incomplete_keys and all(None in tuple(key) for key in incomplete_keys)


def test_merge_preserves_previously_quarantined_rows(spark, db, odd_dir):
    table = f"{db}.history"
    changes_df = read_extract(spark, odd_dir, "csv_redelivery")
    corrections.load_initial_delivery(changes_df, table)
    counts = []
    for batch_df in (changes_df, changes_df.filter("false"), changes_df):
        corrections.merge_corrections(batch_df, table, f"{db}.unkeyed")
        counts.append(spark.table(f"{db}.unkeyed").count())
    assert counts[0] and counts == [counts[0]] * 3


def test_merge_rejects_history_without_flight_number_column(spark, db, odd_dir):
    history.replace_all(flights(spark, flight()), f"{db}.history")
    changes_df = read_extract(spark, odd_dir, "csv_redelivery")
    with pytest.raises(SchemaMismatchError, match="op_carrier_fl_num"):
        corrections.merge_corrections(changes_df, f"{db}.history", f"{db}.unkeyed")
