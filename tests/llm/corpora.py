"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "id_key",
        "content_key",
        "copies",
        "size",
        "kept",
        "found",
        "rate",
        "point",
        "rows",
    ),
    *(
        "lines",
        "line_nos",
        "cleaned",
        "node",
        "count",
        "token_ids",
        "digest",
        "range_no",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate one line of random words. Different seeds almost never share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z only."""
    raw = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (raw.lower() if lower else raw).decode())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    records = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in padded_rows
    ]
    return make_df(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return rows.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_sorted(rows: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with ``sort_null_safe``."""
    return sort_null_safe(tuple(row) for row in rows.collect())


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, "One", "books"),
    (5, "one\n", "books"),
    (6, "one two   É é 😀 \x00 \x1c <|endoftext|> #$%", "Écoles"),
    (7, generate_text(7), "web"),
    (7, generate_text(7), "web"),
    (7, generate_text(8), "books"),
    (None, generate_text(7), None),
    (None, generate_text(9), "web"),
    (None, None, None),
    (0, generate_text(10), "web"),
    (-5, generate_text(10).replace(" ", "\t", 5), ""),
    (2**63 - 1, generate_text(11, 30_000), "books"),
    (12, "la " * 5000, "web"),
    (13, "x" * 70_000, "web"),
    (
        14,
        "\n".join([generate_text(12), "same line", "", "same line", "", "same line "]),
        "web",
    ),
]
