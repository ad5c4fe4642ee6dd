"""Distributed BPE encoding with a tree merge, and BPE decoding.

A long text is split into 2**k short chunks (leaves) without regard to token boundaries. The leaves
are distributed across the cluster and encoded in parallel. Adjacent halves are then merged
bottom-up: a token window around each boundary is re-encoded, and doubled until it matches both
halves. Short texts fit in a single leaf and are encoded without a shuffle.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import to_list_array, flatten_list_array, lengths_to_offsets
from delaylake.llm.documents import text_or_empty
from delaylake.llm.tasks import sliced_udf
from delaylake.llm.vocabulary import Vocabulary

LEAF_BYTES = 2**15

_INITIAL_WINDOW_SIZE = 8
_MAX_UTF8_CHAR_BYTES = 4
# Tokens never span the end of a word, so the text on each side is tokenised independently.
_WORD_END = re.compile(r"\S[\x20\x09-\x0D]")


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, identical to encoding the text unsplit.

    Null or empty text yields an empty array. Duplicate rows and null ids are encoded normally.
    ``leaf_bytes`` only controls the parallelism for long texts. ``round_trip`` adds a ``decoded``
    column without the second Python worker that calling ``decoded()`` would require.
    """
    if leaf_bytes < 2 * _MAX_UTF8_CHAR_BYTES:
        raise ValueError(f"leaf_bytes must be at least {2 * _MAX_UTF8_CHAR_BYTES}")

    def build_result_column(
        to_ids: Callable[[Vocabulary, pa.Array], pa.Array], column: str
    ) -> Column:
        def encode_batch(values: pa.Array) -> pa.Array:
            ids = to_ids(vocabulary, values)
            decoded_field = {"decoded": _decode(vocabulary, ids)} if round_trip else {}
            return pa.record_batch({"token_ids": ids} | decoded_field).to_struct_array()

        schema = (
            "token_ids array<int>, decoded string"
            if round_trip
            else "token_ids array<int>"
        )
        return sliced_udf(encode_batch, schema)(column).alias("result")

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    is_long = F.length("text") > leaf_bytes
    short_docs = texts.filter(~is_long).select(
        "doc_id", build_result_column(_encode, "text")
    )

    doc_key = ("doc_id", "digest")
    leaves = (
        _split_into_leaves(texts.filter(is_long), leaf_bytes)
        .groupBy(*doc_key, "leaf_no", "leaf")
        .agg(F.count("*").alias("repeats"))
        .withColumn(
            "leaf", F.struct("leaf_no", encode_text("leaf", vocabulary).alias("ids"))
        )
    )
    long_docs = (
        leaves.groupBy(*doc_key, "repeats")
        .agg(F.sort_array(F.collect_list("leaf"))["ids"].alias("leaves"))
        .select("doc_id", "repeats", build_result_column(_merge_leaves, "leaves"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    )
    return short_docs.union(long_docs.select(short_docs.columns)).select(
        "doc_id", "result.*"
    )


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text that is short enough for a single task. Null yields an empty array."""
    return sliced_udf(partial(_encode, vocabulary), "array<int>")(text)


def decoded(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids, including special tokens. A null or empty array yields an empty string.

    Invalid UTF-8, such as from ids truncated mid-character, is replaced with U+FFFD.
    """
    return sliced_udf(partial(_decode, vocabulary), "string")(token_ids)


def merge_encoded_parts(
    parts: Sequence[np.ndarray], vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the token ids of consecutive parts into the encoding of the full text."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    left = merge_encoded_parts(parts[:mid], vocabulary)
    right = merge_encoded_parts(parts[mid:], vocabulary)
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        start = _find_char_boundary(
            left, max(len(left) - window_size, 0), -1, vocabulary
        )
        end = _find_char_boundary(right, min(window_size, len(right)), 1, vocabulary)
        left_tail, right_head = left[start:], right[:end]
        window = vocabulary.encode(
            _decode_complete_chars(np.concatenate([left_tail, right_head]), vocabulary)
        )
        common_prefix = left_tail[: _common_prefix_length(left_tail, window)]
        common_suffix = right_head[
            len(right_head) - _common_prefix_length(right_head[::-1], window[::-1]) :
        ]
        # A few tokens can match by chance. A match spanning a word end guarantees a correct merge.
        if (
            start == 0
            or _WORD_END.search(_decode_complete_chars(common_prefix, vocabulary))
        ) and (
            end == len(right)
            or _WORD_END.search(_decode_complete_chars(common_suffix, vocabulary))
        ):
            return np.concatenate([left[:start], window, right[end:]])
        window_size *= 2


def _split_into_leaves(texts: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split each text into 2**k leaves of similar size, aligned to UTF-8 character boundaries."""
    size = F.length("text").cast("long")

    def get_leaf_offset(leaf_no: Column) -> Column:
        offset = F.floor(size * leaf_no / F.col("n_leaves")).cast("int")
        lookahead_hex = F.hex(F.substring("text", offset + 1, _MAX_UTF8_CHAR_BYTES - 1))
        continuation_hex = F.regexp_extract(lookahead_hex, "^(?:[89AB].)*", 0)
        return F.when(offset == 0, 0).otherwise(
            offset + F.shiftright(F.length(continuation_hex), 1)
        )

    exploded = texts.withColumns(
        {
            "digest": F.xxhash64("text"),
            "n_leaves": F.pow(F.lit(2), F.ceil(F.log2(size / leaf_bytes))).cast("int"),
        }
    ).withColumn("leaf_no", F.explode(F.sequence(F.lit(0), F.col("n_leaves") - 1)))
    start = get_leaf_offset(F.col("leaf_no"))
    end = get_leaf_offset(F.col("leaf_no") + 1)
    leaf = F.substring("text", start + 1, end - start).alias("leaf")
    return exploded.select("doc_id", "digest", "leaf_no", leaf)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.large_binary())
    return _to_token_id_array(
        [vocabulary.encode(_decode_utf8(text.as_py() or b"")) for text in raw]
    )


def _merge_leaves(vocabulary: Vocabulary, documents: pa.Array) -> pa.Array:
    parts_per_doc = (
        [leaf.values.to_numpy() for leaf in document.values] for document in documents
    )
    return _to_token_id_array(
        [merge_encoded_parts(parts, vocabulary) for parts in parts_per_doc]
    )


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(lists)
    raw = pc.binary_join(to_list_array(vocabulary.spell(ids), offsets), b"")
    return pa.array(map(_decode_utf8, raw.to_pylist()), pa.string())


def _find_char_boundary(
    ids: np.ndarray, index: int, step: int, vocabulary: Vocabulary
) -> int:
    """Return the nearest token index on a character boundary, in the direction of ``step``."""
    while (
        0 < index < len(ids)
        and vocabulary.spell(ids[index : index + 1])[0].as_py()[0] & 0xC0 == 0x80
    ):
        index += step
    return index


def _common_prefix_length(ids: np.ndarray, other_ids: np.ndarray) -> int:
    """Return the length of the common prefix of two id arrays."""
    length = min(len(ids), len(other_ids))
    return int(np.argmin(np.append(ids[:length] == other_ids[:length], False)))


def _decode_complete_chars(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """Decode token ids, dropping incomplete UTF-8 characters."""
    return b"".join(vocabulary.spell(ids).to_pylist()).decode(errors="ignore")


def _decode_utf8(raw: bytes) -> str:
    return raw.decode(errors="replace")


def _to_token_id_array(lists: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(lists), lengths_to_offsets([len(ids) for ids in lists])
    )
