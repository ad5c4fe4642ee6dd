"""Read directory trees of CSV files that share one schema, using Spark's CSV reader."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.errors import HiddenFilesError, NoCsvFilesError
from delaylake.schema import FLIGHT_COLUMNS, require_columns
from delaylake.tables.files import FileInfo, SharedPath

CSV_SUFFIX = ".csv"


def csv_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List ``.csv`` files recursively, raising if there are none or if any are hidden.

    Spark silently skips files and directories whose names start with ``_`` or ``.`` and cannot be
    configured to read such files, so the error lists the paths that a load would miss.
    """
    files = sorted(
        f for f in SharedPath(spark, folder).walk() if f.path.endswith(CSV_SUFFIX)
    )
    if hidden_paths := [file.path for file in files if file.is_hidden]:
        raise HiddenFilesError(
            f"Spark reads no path with a part that starts with _ or a dot; rename or remove these "
            f"under {folder}: {', '.join(hidden_paths)}"
        )
    if not files:
        raise NoCsvFilesError(f"no {CSV_SUFFIX} file under {folder}")
    return files


def relative_path(uri: Column, root: SharedPath) -> Column:
    """Convert a file URI from a Spark reader to a path relative to ``root``."""
    encoded_path = F.regexp_replace(
        uri, rf"^[^/]*(//[^/]*)?(/[^/]+){{{root.depth}}}/", ""
    )
    # Escape literal plus signs, which url_decode would otherwise convert to spaces.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_csv_tree(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Recursively read all ``.csv`` files into string columns named by the header.

    Adds ``source_path``, the path of each record's file relative to ``folder``.

    Each file's header is validated at read time, so a different column order fails the job instead
    of being read by position (Spark's default). Use ``plans.uploads`` for files with mixed schemas.
    Set ``multi_line`` only if quoted fields contain line breaks, because it prevents Spark from
    splitting a file across tasks.
    """
    csv_files(spark, folder)
    records = spark.read.csv(
        folder,
        header=True,
        enforceSchema=False,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=multi_line,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{CSV_SUFFIX}",
    )
    require_columns(records, FLIGHT_COLUMNS)
    source_path = relative_path(F.col("_metadata.file_path"), SharedPath(spark, folder))
    return records.withColumn("source_path", source_path)
