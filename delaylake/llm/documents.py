"""Column expressions for documents, and helpers to join per-document results back to source rows.

Operators work on narrow rows to avoid shuffling the text. Because ``doc_id`` may be null or
duplicated, those rows identify a document by a composite key of its id and a content hash.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators.lookup import Lookup, estimated_size_bytes
from delaylake.tables.scratch import snapshot_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("id_key", "content_key")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. Single spaces are skipped by the pattern."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def key_columns(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the two ``DOCUMENT_KEY`` columns. Neither is ever null."""
    null_flags = [F.isnull(name) for name in ("doc_id", *content_cols)]
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(*content_cols, *null_flags).alias("content_key"),
    ]


def with_document_key(
    docs: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Add ``DOCUMENT_KEY``, nesting input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(content_cols), F.struct("*").alias("row"))


def replicate_rows(
    docs: DataFrame,
    copy_counts: DataFrame,
    content_cols: Sequence[str] = ("text",),
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Emit each document ``copies`` times, or once if it is absent from ``copy_counts``.

    Rows with the same ``DOCUMENT_KEY`` count as one document. ``copy_counts`` holds the key and
    ``copies`` for each of those rows, and ``combine`` aggregates them into a single count. Only
    keys that are duplicated or have a count other than 1 are joined to the documents.
    """
    overrides = (
        copy_counts.groupBy(*DOCUMENT_KEY)
        .agg(combine("copies").alias("copies"), (F.count("*") > 1).alias("is_repeated"))
        .filter("copies != 1 OR is_repeated")
    )
    overrides, metrics = snapshot_with_metrics(
        overrides,
        size=estimated_size_bytes(overrides),
        repeated=F.count_if("is_repeated"),
    )
    joined = (
        Lookup(overrides, metrics["size"])
        .joined_to(with_document_key(docs, content_cols), DOCUMENT_KEY, "left")
        .fillna({"copies": 1, "is_repeated": False})
        .filter("copies > 0")
    )
    unique_docs = joined.filter("NOT is_repeated").select("row", "copies")
    if metrics["repeated"]:
        deterministic_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = (
            joined.filter("is_repeated")
            .groupBy(*DOCUMENT_KEY, "copies")
            .agg(deterministic_row)
        )
        unique_docs = unique_docs.union(deduplicated.select("row", "copies"))
    return unique_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
