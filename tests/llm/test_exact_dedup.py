"""Tests for exact deduplication, including duplicate groups that span range partitions."""

from collections import Counter
from unittest import mock

from pyspark.sql import functions as F

from delaylake.llm import exact_dedup
from delaylake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from delaylake.session import session_setting
from tests.builders import values
from tests.llm.corpora import CLASHING_COLUMNS, documents, generate_text, collect_sorted


def test_normalises_only_whitespace_runs(spark):
    texts = ["a b", "a \t\n b", "a b ", "A b", "a b", None, "", " ", "\r\n"]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert [keep_id for _, keep_id in values(result_df, "doc_id", "keep_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        7,
        7,
    ]


def test_hot_key_spans_partitions_but_forms_one_group(spark):
    docs = documents(
        spark, [(n, "hot" if n % 2 else generate_text(n % 400, 3)) for n in range(2000)]
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "10"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        assert (
            max(
                Counter(values(exact_dedup._sort_by_content(docs), "range_no")).values()
            )
            < 400
        )
        actual = values(
            find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
        )
    assert actual == [
        (n, 1, 1000, n == 1) if n % 2 else (n, n % 400, 5, n < 400) for n in range(2000)
    ]


def test_distinguishes_texts_with_shared_prefix_and_hash_collision(spark):
    docs = documents(spark, [(n, "x" * 100 + str(n % 2)) for n in range(40)])
    with mock.patch.object(F, "sha2", return_value=F.lit("00")):
        assert set(values(find_exact_duplicates(docs), "keep_id", "group_size")) == {
            (0, 20),
            (1, 20),
        }


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(odd_docs, no_docs):
    deduped_rows = collect_sorted(drop_exact_duplicates(odd_docs))
    assert [row[0] for row in deduped_rows] == [
        None,
        -5,
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        12,
        13,
        14,
        2**63 - 1,
    ]
    assert (
        set(deduped_rows) < set(collect_sorted(odd_docs))
        and deduped_rows[0][5:] == CLASHING_COLUMNS
    )
    assert drop_exact_duplicates(no_docs).collect() == []
