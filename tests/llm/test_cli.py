"""Tests for the corpus operator CLI, with Parquet input and output."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylake.llm.cli import main
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("filter-quality --min-words 90", 1),
        ("dedup-lines --min-documents 2 --spare-first", 3),
        ("dedup-exact", 2),
        ("dedup-near --width 2 --percent 70", 1),
        ("scan-licenses", 3),
        ("score --rounds 1 --train-on SOURCE", 3),
        ('mix --weights {"books":1}', 0),
        ("encode", 3),
        ("format-preferences --rejected SOURCE", 1),
        ("shard --shards 2", 3),
    ],
)
def test_command_writes_expected_row_count(spark, tmp_path, command, rows):
    input_path = str(tmp_path / "source")
    output_path = str(tmp_path / "target")
    docs = documents(
        spark, enumerate([generate_text(0), generate_text(0), generate_text(0, 100)])
    )
    # Reuse the same synthetic rows as repository files and as chat turns.
    file_columns = {"repo": F.lit("repo"), "path": F.lit("a.txt")}
    chat_columns = {"conv_id": F.lit(1), "turn": F.col("doc_id"), "role": F.lit("user")}
    docs.withColumns(file_columns | chat_columns).write.parquet(input_path)

    subcommand, *options = command.replace("SOURCE", input_path).split()
    assert main([subcommand, input_path, output_path, *options], spark) == 0
    assert pq.read_table(output_path).num_rows == rows
