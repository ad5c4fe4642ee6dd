"""Lloyd's k-means from initial cluster assignments, which MLlib's DataFrame API does not support."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.errors import ConvergenceError

Centres = Mapping[int, Sequence[float]]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> DataFrame:
    """Refine the integer assignments in ``cluster_col`` using features scaled to unit variance.

    The sum of squared distances never increases, so the result is at least as compact as the
    initial clustering. Converges once the fraction of points that would change cluster is at most
    ``tolerance``, and raises ConvergenceError if that takes more than ``max_iterations``. Each
    iteration is a single aggregation that returns one row per cluster.
    """
    stddevs = points.agg(
        *(
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(name)
            for name in feature_cols
        )
    ).first()
    scaled_features = [
        F.col(name) / stddevs[name] for name in feature_cols if stddevs[name]
    ]
    if not scaled_features:
        return points
    vectors_df = points.withColumn("_at", F.array(*scaled_features))
    centroid = F.array(
        *(F.avg(F.col("_at")[dim]) for dim in range(len(scaled_features)))
    )
    agg_exprs = [centroid, F.expr("count_if(new != old)"), F.count("*")]

    def update_centroids(new: Column, old: Column) -> tuple[Centres, float]:
        assigned_df = vectors_df.select("_at", new, old).toDF("_at", "new", "old")
        ids, centroids, reassigned, sizes = zip(
            *assigned_df.groupBy("new").agg(*agg_exprs).collect()
        )
        return dict(zip(ids, centroids)), sum(reassigned) / sum(sizes)

    assignment = F.col(cluster_col)
    centroids, _ = update_centroids(assignment, assignment)
    for _ in range(max_iterations):
        nearest = _nearest_centre(centroids)
        centroids, reassigned_fraction = update_centroids(nearest, assignment)
        if reassigned_fraction <= tolerance:
            return vectors_df.withColumn(cluster_col, assignment).drop("_at")
        assignment = nearest
    raise ConvergenceError(
        f"the clusters were still changing after {max_iterations} iterations"
    )


def _nearest_centre(centroids: Centres) -> Column:
    """Return the ID of the nearest centroid.

    The centroids are passed as a single literal, so every iteration reuses the generated code.
    """
    centroids_json = json.dumps(
        [
            {"number": cluster_id, "at": vector}
            for cluster_id, vector in centroids.items()
        ]
    )
    distance_sql = (
        "reduce(zip_with(_at, c.at, (x, y) -> x - y), 0D, (total, d) -> total + d * d)"
    )
    return F.expr(f"""
        array_min(transform(
            from_json('{centroids_json}', 'array<struct<number: int, at: array<double>>>'),
            c -> named_struct('distance', {distance_sql}, 'number', c.number)
        )).number
    """)
