"""Tests comparing tree-merged BPE chunks with whole-text encoding by the tokenizers library."""

import os
from itertools import pairwise
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake.llm.bpe import LEAF_BYTES, merge_encoded_parts, decoded, encode_documents
from delaylake.llm.vocabulary import Vocabulary
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_text,
    collect_sorted,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'",
    "'ll",
    "s",
    "a",
    "aaaa",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "0",
    "00",
    "!",
    "é",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(EDGE_CASE_FRAGMENTS), st.integers(1, 12)), max_size=40
    ),
    st.data(),
)
def test_merged_parts_match_whole_text_encoding_for_any_split(
    vocabulary, tokenizer, runs, data
):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=7)))
    parts = [
        vocabulary.encode(text[start:end])
        for start, end in pairwise([0, *offsets, len(text)])
    ]
    assert merge_encoded_parts(parts, vocabulary).tolist() == tokenizer.encode(text).ids


def test_merging_prose_reencodes_only_a_small_window(vocabulary):
    text = generate_text(0, 20_000)
    halves = [vocabulary.encode(text[:70_003]), vocabulary.encode(text[70_003:])]
    with mock.patch.object(
        Vocabulary, "encode", side_effect=vocabulary.encode
    ) as mock_encode:
        merge_encoded_parts(halves, vocabulary)
    assert 0 < sum(len(call.args[0]) for call in mock_encode.call_args_list) < 200


@pytest.mark.parametrize("leaf_bytes", [LEAF_BYTES, 200])
def test_edge_case_rows_match_reference_token_ids_and_round_trip(
    odd_docs, vocabulary, tokenizer, leaf_bytes
):
    result_df = encode_documents(odd_docs, vocabulary, leaf_bytes)
    result_df = result_df.select(
        "doc_id", decoded("token_ids", vocabulary), "token_ids"
    )
    expected = [
        (doc_id, text or "", tokenizer.encode(text or "").ids)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted(result_df) == sort_null_safe(expected)


def test_leaf_boundaries_do_not_split_multibyte_characters(
    spark, vocabulary, tokenizer
):
    texts = ["a" * offset + "😀漢é <|endoftext|>" * 9 for offset in range(8)]
    result_df = encode_documents(
        documents(spark, enumerate(texts)), vocabulary, leaf_bytes=8
    )
    assert collect_sorted(result_df) == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in enumerate(texts)
    ]


def test_encodes_very_long_whitespace_run(vocabulary, tokenizer):
    text = "\n" * 1_100_001 + "a"
    assert vocabulary.encode(text).tolist() == tokenizer.encode(text).ids


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    id_lists = [
        None,
        [],
        [50256, 0],
        tokenizer.encode("😀漢").ids[1:-1],
        list(range(0, 50257, 7)),
    ]
    ids_df = make_df(spark, list(enumerate(id_lists)), "key int, ids array<int>")
    assert values(ids_df.select("key", decoded("ids", vocabulary).alias("text"))) == [
        (key, tokenizer.decode(ids or [], skip_special_tokens=False))
        for key, ids in enumerate(id_lists)
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
