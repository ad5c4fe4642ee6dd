"""Evaluation metrics for binary classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.running import with_running_aggregates

_BUCKETS_PER_DOUBLING = 1024


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Return the exact ROC AUC, or None unless both classes are present.

    Ties count as half. Labels are counted per distinct probability, with no single-task sort.
    """
    counts = df.groupBy(F.col(probability_col).alias("chance")).agg(
        F.count_if(label_col).cast("double").alias("trues"),
        F.count_if(~F.col(label_col)).cast("double").alias("falses"),
    )
    bucket = F.floor(F.log2("chance") * _BUCKETS_PER_DOUBLING)
    ranked_df = with_running_aggregates(counts, [], bucket, ["chance"], ["falses"])
    concordant_pairs = "sum(trues * (coalesce(falses_before, 0) + falses / 2))"
    return ranked_df.selectExpr(
        f"try_divide({concordant_pairs}, sum(trues) * sum(falses))"
    ).first()[0]
