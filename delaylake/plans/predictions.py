"""Models of delays and cancellations.

Each model is trained on flights before a cutoff and evaluated on the later ones. Features are
limited to what is known at prediction time: the date, the airline and airport codes and, for
arrivals, the departure delay.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.measures import LATE_THRESHOLD_MINUTES, all_not_null, is_finite
from delaylake.operators.effects import EffectsModel, LinkFunction, backfit_effects
from delaylake.operators.scoring import area_under_roc
from delaylake.schema import CARRIER, CODE_COLUMNS
from delaylake.tables.scratch import snapshot_with_metrics

log = logging.getLogger(__name__)

_FEATURE_GROUPS = (CODE_COLUMNS, ("month", "weekday"))


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model, its predictions for the held-out flights, and its evaluation metrics."""

    model: EffectsModel
    predictions: DataFrame
    quality: dict[str, float | None]


def airline_and_airport_effects(flights: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate airline and origin effects on departure delay, each controlling for the other."""
    valid_flights = flights.filter(
        is_finite("dep_delay") & all_not_null(CARRIER, "origin")
    )
    renamed = valid_flights.withColumnRenamed(CARRIER, "carrier")
    effects = backfit_effects(renamed, ["carrier", "origin"], "dep_delay", iterations)
    return effects.toDF("factor", "code", "departures", "effect_minutes")


def fit_arrival_model(flights: DataFrame) -> EffectsModel:
    """Fit a model of the change in delay, in minutes, between departure and arrival."""
    delay_change = F.col("arr_delay") - F.col("dep_delay")
    training = _with_calendar_features(flights.filter(_has_both_delays())).withColumn(
        "lost", delay_change
    )
    return EffectsModel.fit(
        training, "lost", _FEATURE_GROUPS, LinkFunction.IDENTITY, prior_rows=100
    )


def predict_arrivals(model: EffectsModel, departures: DataFrame) -> DataFrame:
    """Add ``predicted_arr_delay`` to flights that have a departure delay."""
    scored = model.predict(_with_calendar_features(departures), "lost")
    predicted = (F.col("dep_delay") + F.col("lost")).alias("predicted_arr_delay")
    return scored.select(*departures.columns, predicted)


def try_arrival_model(flights: DataFrame, cutoff: date) -> EvaluationResult:
    """Evaluate arrival delay predictions, made at departure, for flights on or after the cutoff."""
    model = fit_arrival_model(flights.filter(F.col("fl_date") < cutoff))
    held_out = flights.filter((F.col("fl_date") >= cutoff) & _has_both_delays())
    actual_delay = F.col("arr_delay")
    predictions, metrics = snapshot_with_metrics(
        predict_arrivals(
            model, held_out.select("fl_date", *CODE_COLUMNS, "dep_delay", "arr_delay")
        ),
        mean_absolute_error=F.avg(F.abs(actual_delay - F.col("predicted_arr_delay"))),
        baseline_error=F.avg(
            F.abs(actual_delay - F.col("dep_delay") - model.overall_mean)
        ),
    )
    return _log_evaluation(
        "arrival delay", EvaluationResult(model, predictions, metrics)
    )


def try_late_departure_model(flights: DataFrame, cutoff: date) -> EvaluationResult:
    """Predict and evaluate late departure probabilities for flights on or after the cutoff."""
    labelled = flights.filter(is_finite("dep_delay")).withColumn(
        "is_late", F.col("dep_delay") >= LATE_THRESHOLD_MINUTES
    )
    return _evaluate_probability_model(
        labelled, "is_late", "late_probability", cutoff, prior_rows=100
    )


def try_cancellation_model(flights: DataFrame, cutoff: date) -> EvaluationResult:
    """Predict and evaluate cancellation probabilities for flights on or after the cutoff.

    The classes are not rebalanced, so the probabilities stay calibrated for planning. Because
    cancellations are rare, a stronger prior shrinks the effects of levels with few flights.
    """
    has_valid_flag = (F.col("cancelled") == 0) | (F.col("cancelled") == 1)
    labelled = flights.filter(has_valid_flag).withColumn(
        "is_cancelled", F.col("cancelled") == 1
    )
    return _evaluate_probability_model(
        labelled, "is_cancelled", "cancel_probability", cutoff, prior_rows=400
    )


def evaluate_monthly_forecast(flights: DataFrame, year: int) -> EvaluationResult:
    """Forecast and evaluate monthly mean departure delay for airlines active in the previous year.

    Each forecast is the airline's baseline plus a month effect shared by all airlines.
    """
    valid_flights = _with_calendar_features(
        flights.filter(is_finite("dep_delay") & all_not_null(CARRIER))
    )
    training = valid_flights.filter(F.col("fl_date") < date(year, 1, 1))
    model = EffectsModel.fit(
        training,
        "dep_delay",
        [(CARRIER, "month")],
        LinkFunction.IDENTITY,
        prior_rows=20,
    )

    def filter_by_year(fl_year: int) -> DataFrame:
        return valid_flights.filter(
            F.col("fl_date").between(date(fl_year, 1, 1), date(fl_year, 12, 31))
        )

    airlines = filter_by_year(year - 1).select(CARRIER).distinct()
    airline_months = airlines.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    actuals = (
        filter_by_year(year)
        .groupBy(CARRIER, "month")
        .agg(F.count("*").alias("departures"), F.avg("dep_delay").alias("actual_delay"))
    )
    joined = model.predict(airline_months, "forecast_delay").join(
        actuals, [CARRIER, "month"], "left"
    )
    weighted_error = F.abs(F.col("actual_delay") - F.col("forecast_delay")) * F.col(
        "departures"
    )
    predictions, metrics = snapshot_with_metrics(
        joined.select(
            CARRIER,
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            F.coalesce("departures", F.lit(0)).alias("departures"),
            "actual_delay",
            "forecast_delay",
        ),
        mean_absolute_error=F.try_divide(F.sum(weighted_error), F.sum("departures")),
    )
    return _log_evaluation(
        "monthly delay", EvaluationResult(model, predictions, metrics)
    )


def _evaluate_probability_model(
    labelled: DataFrame,
    label_col: str,
    probability_col: str,
    cutoff: date,
    prior_rows: float,
) -> EvaluationResult:
    dataset = _with_calendar_features(labelled)
    training = dataset.filter(F.col("fl_date") < cutoff)
    model = EffectsModel.fit(
        training, label_col, _FEATURE_GROUPS, LinkFunction.LOGIT, prior_rows
    )
    scored = model.predict(dataset.filter(F.col("fl_date") >= cutoff), probability_col)
    outcome = F.col(label_col).cast("double")
    predictions, metrics = snapshot_with_metrics(
        scored.select("fl_date", *CODE_COLUMNS, label_col, probability_col),
        mean_squared_error=F.avg((outcome - F.col(probability_col)) ** 2),
        baseline_error=F.avg((outcome - model.overall_mean) ** 2),
        mean_chance=F.avg(probability_col),
        actual_share=F.avg(outcome),
    )
    metrics["area_under_roc"] = area_under_roc(predictions, label_col, probability_col)
    return _log_evaluation(label_col, EvaluationResult(model, predictions, metrics))


def _with_calendar_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {"month": F.month("fl_date"), "weekday": F.weekday("fl_date")}
    )


def _has_both_delays() -> Column:
    return is_finite("dep_delay") & is_finite("arr_delay")


def _log_evaluation(target_name: str, result: EvaluationResult) -> EvaluationResult:
    log.info("%s on the held-out flights: %s", target_name, result.quality)
    return result
