"""Tests for replacing, appending to, upserting and reopening tables, including write failures."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from delaylake.errors import DelayLakeError, MissingTableError, SchemaMismatchError
from delaylake.tables import catalog, history, keyed, scratch, segments
from delaylake.tables.files import AtomicJsonStore, SharedPath
from tests.builders import Stop, flight, flights, make_df, values


def test_replace_table_overwrites_rows_and_schema_while_reading_target(spark, db):
    table = f"{db}.numbers"
    catalog.replace_table(spark.range(3), table)
    catalog.replace_table(
        spark.table(table).select((F.col("id") * 2).alias("twice")), table
    )
    assert values(spark.table(table), "twice") == [0, 2, 4]


def test_failed_replace_preserves_table_and_leaves_no_staging_tables(spark, db):
    table = f"{db}.numbers"
    catalog.replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="no good"):
        catalog.replace_table(
            spark.range(9).filter("id < 8 OR raise_error('no good')"), table
        )
    assert values(spark.table(table), "id") == [0, 1, 2]
    tables_df = spark.sql(f"SHOW TABLES IN {db}").filter("NOT isTemporary")
    assert values(tables_df, "tableName") == ["numbers"]


@pytest.mark.parametrize("is_reopened", [False, True])
@pytest.mark.parametrize(
    ("fatal", "delay"),
    [
        ("RENAME TO .*_outgoing_", 1.0),
        ("_incoming_.* RENAME", 2.0),
        ("DROP TABLE", 2.0),
    ],
)
def test_interrupted_table_swap_recovers_old_or_new_rows(
    spark, db, tmp_path, fatal, delay, is_reopened
):
    def run_sql_or_fail(statement, original_sql=spark.sql):
        if re.search(fatal, statement):
            raise Stop
        return original_sql(statement)

    history.replace_all(flights(spark, flight(dep_delay=1.0)), f"{db}.history")
    with mock.patch.object(spark, "sql", run_sql_or_fail), pytest.raises(Stop):
        history.replace_all(flights(spark, flight(dep_delay=2.0)), f"{db}.history")
    if is_reopened:
        catalog.open_database(spark, db := f"{db}_again", str(tmp_path / "tables"))
    history.prepare_table(spark, f"{db}.history")
    assert values(history.read(spark, f"{db}.history"), "dep_delay") == [delay]
    assert history.replace_all(flights(spark, flight(), flight()), f"{db}.history") == 2


def test_json_store_returns_previous_value_after_partial_write(spark, tmp_path):
    store = AtomicJsonStore(SharedPath(spark, str(tmp_path)))
    assert store.read() is None
    for value in ("first", "second", "third"):
        store.write(value)
    # Simulate the truncated file left by a crash during the third write.
    (tmp_path / "odd.json").write_text('[3, "th')
    assert store.read() == "second"


def test_append_matches_columns_by_name_and_rejects_type_mismatches(spark, db):
    table = f"{db}.pairs"
    catalog.replace_table(make_df(spark, [(1, 2)], "a int, b int"), table)
    catalog.append_rows(make_df(spark, [(4, 3)], "B int, A int"), table)
    with pytest.raises(SchemaMismatchError, match="b string"):
        catalog.append_rows(make_df(spark, [(5, "6")], "a int, b string"), table)
    assert values(spark.table(table)) == [(1, 2), (3, 4)]


def test_missing_table_error_explains_how_to_build_table(spark, db):
    with pytest.raises(MissingTableError, match="run a history load first"):
        history.read(spark, f"{db}.history")


def test_catalog_without_metastore_discovers_tables_in_its_directory(
    spark, db, tmp_path
):
    history.replace_all(flights(spark, flight(), flight(fl_date=None)), f"{db}.history")
    spark.range(1).write.parquet(str(tmp_path / "tables" / "foreign"))

    reopened_db = f"{db}_again"
    catalog.open_database(spark, reopened_db, str(tmp_path / "tables"))
    assert history.read(spark, f"{reopened_db}.history").count() == 2
    assert not spark.catalog.tableExists(f"{reopened_db}.foreign")

    history.append_to_unit(flights(spark, flight()), f"{db}.history", "2024")
    catalog.open_database(spark, reopened_db, str(tmp_path / "tables"))
    assert history.read(spark, f"{reopened_db}.history").count() == 3
    assert history.replace_all(flights(spark, flight()), f"{reopened_db}.history") == 1


def test_database_path_supports_special_characters(spark, db, tmp_path):
    catalog.open_database(spark, f"{db}_odd", str(tmp_path / "it's 100% é"))
    for _ in range(2):
        df = spark.range(2).withColumn("part", F.lit(1))
        catalog.replace_table(df, f"{db}_odd.numbers", ["part"])
        assert spark.table(f"{db}_odd.numbers").count() == 2
    catalog.open_database(spark, f"{db}_again", str(tmp_path / "it's 100% é"))
    assert spark.table(f"{db}_again.numbers").count() == 2


def test_segment_write_is_idempotent_even_after_compaction(spark, db):
    table = f"{db}.numbers"
    df = spark.range(4, numPartitions=2)
    segments.create(spark, table, df.schema)
    for name in ("first", "second", "second"):
        segments.write(df, table, name)
    assert segments.read(spark, table).count() == 8
    segments.compact(spark, table)
    segments.write(df, table, "second")
    assert segments.read(spark, table).count() == 8


def test_upsert_matches_null_keys_and_rewrites_only_affected_shards(spark, db):
    table = f"{db}.board"
    schema = "day int, code string, total int"

    def upsert(*rows):
        keyed.upsert(
            make_df(spark, list(rows), schema), table, ["day", "code"], F.col("day")
        )

    keyed.create(spark, table, make_df(spark, [], schema).schema)
    upsert((1, "a", 1), (2, "a", 1), (2, None, 1), (None, "a", 1))
    untouched_files = {
        path for path in keyed.read(spark, table).inputFiles() if "shard=1" in path
    }
    for _ in range(2):
        upsert((2, None, 5), (2, "b", 6), (None, "a", 7))
    upsert()
    expected = [(None, "a", 7), (1, "a", 1), (2, None, 5), (2, "a", 1), (2, "b", 6)]
    assert values(keyed.read(spark, table)) == expected
    assert untouched_files and untouched_files < set(
        keyed.read(spark, table).inputFiles()
    )


def test_snapshots_are_stored_in_shared_checkpoint_directory(spark):
    snapshot_df, metrics = scratch.snapshot_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in snapshot_df.inputFiles()
    )


def test_claim_until_exit_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).claim_until_exit()


def test_claim_for_block_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), SharedPath(
        spark, str(tmp_path)
    ).claim_for_block():
        pass
    assert tmp_path.exists()


def test_interim_cleans_up_only_its_own_snapshots(spark):
    earlier_df = scratch.snapshot(spark.range(5))
    with pytest.raises(Stop), scratch.interim(
        spark, lambda: scratch.snapshot(earlier_df)
    ) as df:
        later_df = scratch.snapshot(df)
        interim_files = df.inputFiles()
        raise Stop
    assert interim_files and not any(
        SharedPath(spark, path).exists() for path in interim_files
    )
    assert values(earlier_df, "id") == values(later_df, "id") == [0, 1, 2, 3, 4]


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DelayLakeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(sparkContext=context, conf={}))
