"""Read Parquet extracts, where table ``name`` is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract using the schema stored in its Parquet files."""
    return spark.read.parquet(extract_path(data_dir, name))
