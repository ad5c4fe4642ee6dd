"""Read a directory tree of text files as numbered lines, for uploads with an unreliable layout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.operators.frames import create_df_from_records
from delaylake.operators.lookup import Lookup
from delaylake.sources.csv_tree import relative_path
from delaylake.tables.files import SharedPath

_LISTING_SCHEMA = StructType().add("file_path", "string").add("is_hidden", "boolean")


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all lines under a directory as file_path (relative), line_no (1-based) and line_text.

    Large files are read in parallel blocks. A first scan counts the lines per block. The line
    number is the position within the block plus the line count of the file's preceding blocks, so
    no task needs a whole file and no data is copied. Hidden files are skipped; see ``list_files``.
    """
    lines = _pin_scan_partitions(
        spark.read.text(directory, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").cast("binary"),
        )
    )
    block_stats = lines.groupBy("uri", "block").agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("uri").orderBy("block"))
    block_offsets = block_stats.select(
        "uri",
        "block",
        relative_path(F.col("uri"), SharedPath(spark, directory)).alias("file_path"),
        (last_line_no - F.col("last_id")).alias("shift"),
    )
    return lines.join(Lookup.store(block_offsets).for_join, ["uri", "block"]).select(
        "file_path",
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        F.col("value").cast("string").alias("line_text"),
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List every file_path under a directory, with is_hidden marking files that Spark skips."""
    files = SharedPath(spark, directory).walk()
    records = [{"file_path": file.path, "is_hidden": file.is_hidden} for file in files]
    return create_df_from_records(spark, records, _LISTING_SCHEMA)


def _pin_scan_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's file splits and partitions so that row IDs are stable across queries.

    Otherwise Spark replans the splits for each query, based on the current settings and cores.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
