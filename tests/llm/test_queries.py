"""Tests for the predefined queries on sample, edge-case and empty inputs."""

import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from delaylake.llm import queries
from delaylake.llm.licenses import scan_licenses
from tests.builders import stored_in_scratch, values
from tests.compare import assert_matches_sql, connect
from tests.llm.corpora import sort_null_safe, plan_of, collect_sorted

QUERIES_WITH_SQL = [
    (queries.repetition_quality, queries.BASE_QUALITY_MEASURES_SQL),
    (queries.exact_copies, queries.EXACT_COPIES_SQL),
    (queries.source_mix, queries.MIX_TARGETS_SQL),
]
NATIVE_QUERIES = [queries.source_mix, queries.template_line_dedup, queries.ring_shards]
PYTHON_WORKER_QUERIES = [
    queries.repetition_quality,
    queries.exact_copies,
    queries.near_copy_components,
    queries.language_model_scores,
    queries.bpe_round_trip,
]


def write_extract(docs_df, output_dir):
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, small_dir, odd_docs, tmp_path):
    return small_dir if request.param == "sample" else write_extract(odd_docs, tmp_path)


@pytest.fixture
def texts(spark, data_dir):
    rows = values(queries.read_documents(spark, data_dir), "doc_id", "text")
    return [(doc_id, text or "") for doc_id, text in rows]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql_on_shared_columns(spark, data_dir, query, sql):
    with connect(data_dir) as connection:
        sql_columns = connection.sql(sql).columns
    assert_matches_sql(query(spark, data_dir).select(sql_columns), sql, data_dir)


def test_digests_match_reference_token_ids_and_text(spark, data_dir, texts, tokenizer):
    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    expected = sort_null_safe(
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    )
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected


def test_shard_manifest_covers_every_document(spark, data_dir, texts):
    manifest = collect_sorted(queries.ring_shards(spark, data_dir))
    encoded_texts = [(doc_id, text.encode()) for doc_id, text in texts]
    expected = sort_null_safe(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts
    )
    assert [row[:4] for row in manifest] == expected
    expected_assignments = {
        (n % queries.SHARDS, n // queries.SHARDS, None) for n in range(len(texts))
    }
    assert {row[4:] for row in manifest} == expected_assignments


def test_language_model_outperforms_baseline_on_held_out_data(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in scores if row.held_out]
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_WORKER_QUERIES)
def test_empty_input_returns_no_rows(spark, no_docs, tmp_path, query):
    assert query(spark, write_extract(no_docs, tmp_path)).collect() == []


def scan_as_files(spark, data_dir):
    docs_df = queries.read_documents(spark, data_dir)
    return scan_licenses(
        docs_df.withColumns({"repo": F.col("source"), "path": F.col("lang")})
    )


def test_license_scan_returns_no_rows_for_empty_input(spark, no_docs, tmp_path):
    assert scan_as_files(spark, write_extract(no_docs, tmp_path)).collect() == []


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, scan_as_files])
def test_native_queries_avoid_python_workers_and_cross_joins(spark, small_dir, query):
    with stored_in_scratch() as step_dfs:
        step_dfs.append(query(spark, small_dir))
    plans = "".join(map(plan_of, step_dfs))
    assert not re.findall("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
