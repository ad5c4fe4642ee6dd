"""Corpus pipeline from raw documents to training tokens: filter, clean, deduplicate, mix, encode.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns,
including any extra ones, and all return an empty DataFrame for empty input. The first and last
stages run Python code lazily, when their result is written, so they leave the session configured
for small Arrow batches; ``run`` restores the setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import jaccard, line_templates, mixing, quality, queries
from delaylake.llm.documents import WORD_PATTERN
from delaylake.llm.frames import SMALL_ARROW_BATCHES, stepwise
from delaylake.tables.scratch import snapshot


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including those with null or empty text."""
    spark.conf.set(*SMALL_ARROW_BATCHES)
    return quality.filter_by_quality(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines, drop documents with no words left and recompute ``n_chars``.

    Boilerplate is removed from both a document and its near-duplicates. The first document with a
    line keeps it only if most of its text would otherwise be removed, so that a document with many
    near-duplicates is not lost along with them. In that case the near-duplicates keep the line too,
    and the next stage chooses which document to retain.

    Long lines use the same document frequency threshold as other lines. Those shared by only a few
    documents are usually the body of near-duplicates, which the next stage needs intact to match.
    """
    rules = line_templates.TemplateRules(
        min_documents_long=5, spare_first=True, spare_over_percent=50
    )
    cleaned = line_templates.drop_template_lines(docs, rules)
    n_chars = F.length("text").cast("long")
    return cleaned.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", n_chars
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the lowest-id row."""
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, weighting the sources (including null) 1, 2, 3, 1, ..."""
    return mixing.mix_sources(docs, queries.round_robin_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    spark.conf.set(*SMALL_ARROW_BATCHES)
    return queries.encode_with_round_trip(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_recurring_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` extract, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    with stepwise(spark):
        for _, stage in STAGES:
            docs = snapshot(stage(spark, docs, sf_dir))
    return docs
