"""Predefined queries that run the corpus operators on the ``documents`` extract in a directory.

Each query takes ``(spark, data_dir)``. Where the result, or some of its columns, can be expressed
in SQL, a DuckDB reference query is defined next to it, and the tests check that the two match.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language_model,
    line_templates,
    mixing,
    quality,
    sharding,
)
from delaylake.llm.documents import WORD_PATTERN, text_or_empty
from delaylake.llm.vocabulary import Vocabulary
from delaylake.sources.extracts import read_extract

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ``documents`` extract."""
    return read_extract(spark, data_dir, "documents")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return quality.assess_quality(read_documents(spark, data_dir))


BASE_QUALITY_MEASURES_SQL = f"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words
        FROM documents
    ), positions AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
    ), windows AS (
        SELECT row_no, position,
            word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS gram
        FROM positions WINDOW along AS (PARTITION BY row_no ORDER BY position)
    ), repeats AS (
        SELECT row_no, count(DISTINCT position + step) AS n_repeat_words
        FROM (
            FROM windows WHERE gram IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY row_no, gram) > 1
        ), range(3) AS steps(step)
        GROUP BY row_no
    ), lines AS (
        SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '{WORD_PATTERN}') GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(text, '{quality.SYMBOL_PATTERN}')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed
    FROM texts LEFT JOIN repeats USING (row_no) LEFT JOIN lines USING (row_no)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


EXACT_COPIES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal_texts AS keep_id, count(*) OVER equal_texts AS group_size,
        row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
        sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
        FROM documents
    )
    WINDOW equal_texts AS (PARTITION BY content)
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity of 3-word shingles."""
    return jaccard.find_near_duplicates(
        read_documents(spark, data_dir), width=3, percent=90
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a language model trained with a seventh of them held out."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train_language_model(docs.filter(~held_out))
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document, and report which were removed."""
    return line_templates.dedup_lines(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return encode_with_round_trip(read_documents(spark, data_dir)).drop("token_ids")


def encode_with_round_trip(docs: DataFrame) -> DataFrame:
    """Encode each document with the default vocabulary and add checksums to verify the round trip."""
    vocabulary = Vocabulary.load(docs.sparkSession)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for source weights 1, 2, 3, 1, 2, 3, ..."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, round_robin_weights(docs))


def round_robin_weights(docs: DataFrame) -> mixing.Weights:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name."""
    return dict(zip(mixing.list_sources(docs), cycle(SOURCE_WEIGHTS)))


MIX_TARGETS_SQL = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source
    ), levels AS (
        SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS words_per_weight
        FROM sources WINDOW capped AS (
            ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT doc_id, size, source_size,
        least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    Identical texts are co-located unless their shard reaches capacity.
    """
    content = text_or_empty().cast("binary")
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(
        manifest, SHARDS, key=F.struct("size", "text_crc32")
    ).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
