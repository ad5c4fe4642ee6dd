"""Row ranking for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], top_n: int | None = None
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column, ``place``.

    With ``top_n``, each partition emits only its top rows, so the input can be of any size.
    Without it, one task numbers all rows, which suits small reports such as one row per airline.
    """
    limited_df = df if top_n is None else df.orderBy(*order_by).limit(top_n)
    return limited_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
