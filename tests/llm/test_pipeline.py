"""Tests for the corpus pipeline: per stage with injected data quality issues, and end to end."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

import corpus_pipeline
from delaylake.tables.scratch import snapshot
from tests.builders import values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    collect_sorted,
)

FOOTER = "Share this page with your friends"


def test_each_stage_transforms_previous_stage_output(spark, tokenizer):
    clean_texts = {n: generate_text(n, 200) for n in range(60)}
    bad_texts = {
        60: "too short",
        61: "again and " * 90,
        62: clean_texts[20],
        63: replace_words(clean_texts[21], 0, 1),
    }
    texts = (
        clean_texts | {n: f"{clean_texts[n]}\n{FOOTER}" for n in range(10)} | bad_texts
    )
    docs = documents(spark, [(n, text, "abc"[n % 3]) for n, text in texts.items()])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(snapshot(stage(spark, results[-1] if results else docs, "")))
    filtered_df, cleaned_df, deduped_df, mixed_df, encoded_df = results

    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    assert values(filtered_df, "doc_id") == [*clean_texts, 62, 63]
    assert values(cleaned_df.filter(f"contains(text, '{FOOTER}')"), "doc_id") == []
    expected = [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    assert values(deduped_df, "doc_id", "text", "n_chars") == expected
    assert Counter(values(mixed_df, "source")) == {"a": 10, "b": 20, "c": 30}
    assert values(encoded_df, "doc_id", "token_ids") == [
        (doc_id, tokenizer.encode(clean_texts[doc_id]).ids)
        for doc_id in values(mixed_df, "doc_id")
    ]


def test_line_dedup_keeps_near_duplicates_detectable_and_one_cluster_member_intact(
    spark,
):
    notice = generate_text(100, 40)
    body = generate_text(0, 100)
    shared_passage = generate_text(101, 100)
    bodies = [
        body,
        replace_words(body, 0, 1),
        *(generate_text(n, 100) for n in range(2, 5)),
    ]
    texts = [f"{text}\n{notice}" for text in bodies]
    texts += [f"{shared_passage}\n{generate_text(200 + n, 5)}" for n in range(5)]
    texts += [f"{shared_passage}\n{generate_text(300)}"]
    cleaned_df = corpus_pipeline.drop_recurring_lines(
        spark, documents(spark, enumerate(texts)), ""
    )
    deduped_df = corpus_pipeline.drop_near_copies(spark, snapshot(cleaned_df), "")
    expected = [(n, bodies[n]) for n in (0, 2, 3, 4)]
    assert values(deduped_df, "doc_id", "text") == [
        *expected,
        (5, texts[5]),
        (10, generate_text(300)),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, "")
    if stage is corpus_pipeline.encode:
        assert values(result_df, "doc_id") == values(odd_docs, "doc_id")
    else:
        assert result_df.dtypes == odd_docs.dtypes
        assert {row[5:] for row in collect_sorted(result_df)} == {CLASHING_COLUMNS}
    assert stage(spark, no_docs, "").collect() == []


@pytest.mark.parametrize("name", ["line_dedup", "jaccard_join"])
def test_stage_cleans_up_unreferenced_scratch_files(spark, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs = documents(
        spark, [(n, f"{generate_text(n % 6)}\n{FOOTER}") for n in range(8)]
    )
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    remaining_files = {
        path.name for path in set(checkpoint_dir.rglob("*.parquet")) - files_before
    }
    assert remaining_files == {Path(path).name for path in result_df.inputFiles()}
    assert values(result_df, "doc_id") == list(range(8 if name == "line_dedup" else 6))


def test_end_to_end_run_has_one_doc_id_per_encoded_text(spark, small_dir):
    encoded_rows = values(
        corpus_pipeline.run(spark, small_dir), "doc_id", "decoded_sha256"
    )
    assert 1 < max(Counter(encoded_rows).values()) <= 3
    assert len(set(encoded_rows)) == len({digest for _, digest in encoded_rows})
    input_rows = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    input_digests = {
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in input_rows
    }
    assert len(input_digests & set(encoded_rows)) > len(set(encoded_rows)) / 2
