"""Additive models of a numeric target, with one effect per categorical factor.

Models are fitted on cells: the count and sum of the target for each combination of levels. Building
the cells is the only scan of the input; all later work scales only with the number of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylake.operators.frames import row_hash
from delaylake.operators.lookup import Lookup
from delaylake.tables.files import SharedPath
from delaylake.tables.scratch import snapshot_with_metrics

_EFFECTS_SCHEMA = "factor string, level string, effect double"
_MIN_PROBABILITY = 1e-9


def backfit_effects(
    df: DataFrame, factors: Sequence[str], target: str, iterations: int
) -> DataFrame:
    """Backfit effects around the overall mean: ``factor``, ``level``, ``size`` and ``effect``.

    Effects start at 0. Each iteration updates the factors in order, setting each level's effect to
    the mean residual of its rows after subtracting the other factors' effects.
    """
    cells, metrics = snapshot_with_metrics(
        df.groupBy(*factors).agg(*_cell_aggregates(target)), mean=_mean()
    )
    centred_total = F.col("total") - F.col("size") * (metrics["mean"] or 0.0)
    cells = cells.withColumns(
        {"total": centred_total, **{_effect(f): F.lit(0.0) for f in factors}}
    )

    def mean_residual(factor: str) -> Column:
        level_window = Window.partitionBy(factor)
        other_effects = sum(
            F.col(_effect(other)) for other in factors if other != factor
        )
        residual_sum = F.sum(F.col("total") - F.col("size") * other_effects).over(
            level_window
        )
        return residual_sum / F.sum("size").over(level_window)

    updates = [(_effect(factor), mean_residual(factor)) for factor in factors]
    for name, effect in updates * iterations:
        cells = cells.withColumn(name, effect)
    return _aggregate_by_level(cells, factors)


class LinkFunction(StrEnum):
    """The scale on which effects are additive: identity, or log-odds for a binary target."""

    IDENTITY = "identity"
    LOGIT = "logit"

    def score(self, mean: Column) -> Column:
        """Apply the link function to convert a target mean to a score."""
        if self is LinkFunction.IDENTITY:
            return mean
        return F.log((mean + _MIN_PROBABILITY) / (1 - mean + _MIN_PROBABILITY))

    def mean(self, score: Column) -> Column:
        """Apply the inverse link function to convert a score to a target mean."""
        return score if self is LinkFunction.IDENTITY else 1 / (1 + F.exp(-score))


@dataclass(frozen=True)
class EffectsModel:
    """An overall mean and a table of effects. Null is its own level; unseen levels add zero."""

    link: LinkFunction
    overall_mean: float
    factors: Sequence[str]
    effects: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        factor_groups: Sequence[Sequence[str]],
        link: LinkFunction,
        prior_rows: float,
    ) -> "EffectsModel":
        """Fit each group's factors sequentially, each on the residuals of the earlier ones.

        Groups are fitted independently to limit the number of cells, so correlated factors (such as
        airline and airport) belong in one group. To avoid overfitting rare levels, each effect is
        shrunk towards zero as if its level had ``prior_rows`` extra rows with no effect.
        """
        factors = [factor for group in factor_groups for factor in group]
        grouped = df.groupingSets([list(group) for group in factor_groups], *factors)
        group_index = F.coalesce(
            *(
                F.when(F.grouping(group[0]) == 0, n)
                for n, group in enumerate(factor_groups)
            )
        )
        cells, metrics = snapshot_with_metrics(
            grouped.agg(*_cell_aggregates(target), group_index.alias("family")),
            mean=_mean(),
        )
        overall_mean = metrics["mean"] or 0.0
        cells = cells.withColumn("score", link.score(F.lit(overall_mean)))
        group_effects = [
            _backfit(cells.filter(F.col("family") == n), group, link, prior_rows)
            for n, group in enumerate(factor_groups)
        ]
        effects = Lookup.store(
            reduce(DataFrame.unionByName, group_effects).drop("size")
        )
        return cls(link, overall_mean, factors, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted target mean as ``output_col``. ``df`` must have the factor columns."""
        scored = df
        for factor in self.factors:
            effects = self.effects.rows.filter(F.col("factor") == factor).select(
                row_hash(["level"]).alias("_level"),
                F.col("effect").alias(_effect(factor)),
            )
            scored = scored.withColumn("_level", F.col(factor).cast("string"))
            scored = scored.withColumn("_level", row_hash(["_level"]))
            scored = Lookup(effects, self.effects.size).joined_to(
                scored, ["_level"], "left"
            )
        total_effect = sum(
            F.coalesce(_effect(factor), F.lit(0.0)) for factor in self.factors
        )
        prediction = self.link.mean(
            self.link.score(F.lit(self.overall_mean)) + total_effect
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.effects.rows.write.parquet(f"{folder}/effects")
        metadata = {
            "link": self.link,
            "overall_mean": self.overall_mean,
            "factors": self.factors,
            "effects_size": self.effects.size,
        }
        SharedPath(self.effects.rows.sparkSession, f"{folder}/model.json").write_json(
            metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectsModel":
        """Load a model written by ``save``."""
        metadata = SharedPath(spark, f"{folder}/model.json").read_json()
        effects_df = spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{folder}/effects")
        effects = Lookup(effects_df, metadata["effects_size"])
        return cls(
            LinkFunction(metadata["link"]),
            metadata["overall_mean"],
            metadata["factors"],
            effects,
        )


def _backfit(
    cells: DataFrame, factors: Sequence[str], link: LinkFunction, prior_rows: float
) -> DataFrame:
    for factor in factors:
        level_window = Window.partitionBy(factor)
        row_count = F.sum("size").over(level_window)
        expected = (
            F.sum(F.col("size") * link.mean(F.col("score"))).over(level_window)
            / row_count
        )
        smoothed_mean = (F.sum("total").over(level_window) + prior_rows * expected) / (
            row_count + prior_rows
        )
        cells = cells.withColumn(
            _effect(factor), link.score(smoothed_mean) - link.score(expected)
        )
        cells = cells.withColumn("score", F.col("score") + F.col(_effect(factor)))
    return _aggregate_by_level(cells, factors)


def _aggregate_by_level(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    levels = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.col(factor).cast("string").alias("level"),
            F.col(_effect(factor)).alias("effect"),
        )
        for factor in factors
    ]
    return (
        cells.select(F.inline(F.array(*levels)), "size")
        .groupBy("factor", "level")
        .agg(F.sum("size").alias("size"), F.max("effect").alias("effect"))
    )


def _cell_aggregates(target: str) -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.sum(F.col(target).cast("double")).alias("total"),
    ]


def _mean() -> Column:
    return F.try_divide(F.sum("total"), F.sum("size"))


def _effect(factor: str) -> str:
    return f"_{factor}_effect"
