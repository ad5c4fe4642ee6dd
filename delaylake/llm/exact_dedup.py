"""Sort-based exact deduplication.

Spark samples range bounds, range-partitions the normalised bytes and sorts each partition
externally, making duplicates adjacent. One streaming pass then compares adjacent texts in full, so
hash collisions cannot cause false matches. The id is part of the sort key to limit skew: a heavily
duplicated text is spread over many partitions, and runs that span partitions are merged afterwards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.documents import (
    DOCUMENT_KEY,
    normalize_whitespace,
    key_columns,
    replicate_rows,
    text_or_empty,
)
from delaylake.llm.frames import stepwise
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import snapshot

# Range bounds hold only a prefix and a digest of the text, so their size is independent of its length.
_SORT_PREFIX_BYTES = 16
_RUNS_SCHEMA = """
    doc_id long, id_key long, content_key long, digest binary, range_no int,
    run_no long, run_id long, run_size long, leads_run boolean, edge_content binary
"""


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per input row, identifying which row of its duplicate group is kept.

    Texts are duplicates if they are identical after collapsing whitespace; null is treated as an
    empty string. The columns are ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Exactly one row per
    group is kept, even if the smallest id is duplicated. Null ids sort last.
    """
    columns = ("doc_id", "keep_id", "group_size", "kept")
    return _find_duplicate_groups(docs).select(
        *columns, F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    copy_counts = _find_duplicate_groups(docs).select(
        *DOCUMENT_KEY, F.col("kept").cast("int").alias("copies")
    )
    return replicate_rows(docs, copy_counts)


def _find_duplicate_groups(docs: DataFrame) -> DataFrame:
    with stepwise(docs.sparkSession):
        runs = snapshot(_sort_by_content(docs).mapInArrow(_find_runs, _RUNS_SCHEMA))
        boundary_runs = Lookup.store(_merge_boundary_runs(runs))
    return runs.join(boundary_runs.for_join, ["range_no", "run_no"], "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        "digest",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("leads_run") & F.coalesce("leads_group", F.lit(True))).alias("kept"),
    )


def _sort_by_content(docs: DataFrame) -> DataFrame:
    content = normalize_whitespace(text_or_empty()).cast("binary")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        *key_columns(),
        content.alias("content"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    prefix = F.substring("content", 1, _SORT_PREFIX_BYTES)
    id_order = F.asc_nulls_last("doc_id")
    return (
        # The source partition id lets a group be split even when its ids are duplicated too.
        keyed_docs.repartitionByRange(prefix, "digest", id_order, "origin")
        .sortWithinPartitions(prefix, "digest", "content", id_order)
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            "digest",
            F.spark_partition_id().alias("range_no"),
            "content",
        )
    )


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in a sorted partition, holding one batch of texts at a time.

    The first and last runs may continue in other partitions, so their first rows retain the text.
    """
    key_batches = []
    change_flags = []
    first_text = None
    last_text = None
    for batch in batches:
        content = batch["content"]
        change_flags.append([content[0].as_py() != last_text])
        change_flags.append(
            pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        first_text = content[0].as_py() if first_text is None else first_text
        last_text = content[-1].as_py()
        # take() copies the columns, which would otherwise keep the whole batch in memory.
        key_batches.append(batch.drop_columns("content").take(np.arange(len(batch))))
    if not key_batches:
        return
    table = pa.Table.from_batches(key_batches)
    is_run_start = np.concatenate(change_flags)
    run_starts = np.flatnonzero(is_run_start)
    run_no = np.cumsum(is_run_start) - 1
    starts_boundary_run = is_run_start & ((run_no == 0) | (run_no == run_no[-1]))
    boundary_indices = pa.array(np.minimum(run_no, 1), mask=~starts_boundary_run)
    run_columns = {
        "run_no": run_no,
        "run_id": table["doc_id"].take(run_starts[run_no]),
        "run_size": np.diff(run_starts, append=len(table))[run_no],
        "leads_run": is_run_start,
        "edge_content": pa.array([first_text, last_text], content.type).take(
            boundary_indices
        ),
    }
    yield from pa.table(
        {name: table[name] for name in table.column_names} | run_columns
    ).to_batches()


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Resolve the full duplicate group of each boundary run (at most two runs per partition)."""
    content_window = Window.partitionBy("edge_content")

    def over_group(aggregate: Column) -> Column:
        return aggregate.over(content_window)

    return runs.filter("edge_content IS NOT NULL").select(
        "range_no",
        "run_no",
        over_group(F.min("run_id")).alias("group_id"),
        over_group(F.sum("run_size")).alias("group_size"),
        (F.col("range_no") == over_group(F.min("range_no"))).alias("leads_group"),
    )
