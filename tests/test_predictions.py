"""Tests that the models beat simple baselines on held-out flights, without data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.operators.effects import EffectsModel
from delaylake.plans import predictions
from delaylake.queries.sql_parts import PARSED_MESSAGES
from delaylake.queries.streams import stream_arrival_scoring
from delaylake.schema import CARRIER, CODE_COLUMNS
from delaylake.sources.extracts import read_extract
from tests.builders import flight, flights, values
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows

CUTOFF = date(2025, 1, 1)
PROBABILITY_MODELS = [
    (predictions.try_late_departure_model, "isfinite(dep_delay)", "dep_delay >= 15"),
    (predictions.try_cancellation_model, "cancelled IN (0, 1)", "cancelled = 1"),
]


@pytest.fixture
def history(spark, medium_dir):
    return read_extract(spark, medium_dir, "history_flights")


def training_means(target, where, data_dir):
    """Return the overall and per-airline means of the target before the cutoff."""
    training_clause = f"FROM history_flights WHERE fl_date < '{CUTOFF}' AND {where}"
    [(overall,)] = fetch_sql_rows(
        f"SELECT avg(({target})::DOUBLE) {training_clause}", data_dir
    )
    by_airline = fetch_sql_rows(
        f"SELECT {CARRIER}, avg(({target})::DOUBLE) {training_clause} GROUP BY 1",
        data_dir,
    )
    return overall, dict(by_airline)


def compute_exact_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (~labels).sum()


def test_arrival_model_beats_mean_offset_baseline(history, medium_dir):
    evaluation = predictions.try_arrival_model(history, CUTOFF)
    finite_delays_filter = "isfinite(dep_delay) AND isfinite(arr_delay)"
    holdout_clause = (
        f"FROM history_flights WHERE fl_date >= '{CUTOFF}' AND {finite_delays_filter}"
    )
    inputs_df = evaluation.predictions.drop("predicted_arr_delay")
    assert_matches_sql(
        inputs_df, f"SELECT * EXCLUDE cancelled {holdout_clause}", medium_dir
    )

    pdf = evaluation.predictions.toArrow().to_pandas()
    mean_offset, _ = training_means(
        "arr_delay - dep_delay", finite_delays_filter, medium_dir
    )
    model_mae = (pdf.predicted_arr_delay - pdf.arr_delay).abs().mean(skipna=False)
    baseline_mae = (pdf.dep_delay + mean_offset - pdf.arr_delay).abs().mean()
    assert model_mae < 0.97 * baseline_mae
    assert evaluation.quality["baseline_error"] == pytest.approx(baseline_mae, rel=1e-9)
    assert evaluation.quality["mean_absolute_error"] == pytest.approx(model_mae)


@pytest.mark.parametrize(("try_model", "where", "target"), PROBABILITY_MODELS)
def test_probability_models_beat_per_airline_base_rates(
    history, medium_dir, try_model, where, target
):
    evaluation = try_model(history, CUTOFF)
    *input_cols, label_col, probability_col = evaluation.predictions.columns
    holdout_clause = f"FROM history_flights WHERE fl_date >= '{CUTOFF}' AND {where}"
    statement = (
        f"SELECT {', '.join(input_cols)}, {target} AS {label_col} {holdout_clause}"
    )
    assert_matches_sql(
        evaluation.predictions.drop(probability_col), statement, medium_dir
    )

    pdf = evaluation.predictions.toArrow().to_pandas()
    base_rate, airline_rates = training_means(target, where, medium_dir)
    auc = compute_exact_auc(pdf[label_col], pdf[probability_col])
    assert pdf[probability_col].between(0, 1).all()
    assert pdf[probability_col].mean() == pytest.approx(base_rate, rel=0.1)
    assert ((pdf[probability_col] - pdf[label_col]) ** 2).mean() < (
        (base_rate - pdf[label_col]) ** 2
    ).mean()
    assert auc > compute_exact_auc(
        pdf[label_col], pdf[CARRIER].map(airline_rates).fillna(base_rate)
    )
    assert evaluation.quality["area_under_roc"] == pytest.approx(auc)


def test_monthly_forecast_beats_per_airline_mean(history, medium_dir):
    forecast_df = predictions.evaluate_monthly_forecast(history, 2025).predictions
    statement = f"""
        WITH timed AS (
            SELECT *, date_trunc('month', fl_date)::DATE AS month_start FROM history_flights
            WHERE isfinite(dep_delay) AND {CARRIER} IS NOT NULL
        )
        SELECT {CARRIER}, month_start,
            count(dep_delay) AS departures, avg(dep_delay) AS actual_delay
        FROM (
            SELECT DISTINCT {CARRIER}, make_date(2025, unnest(range(1, 13)), 1) AS month_start
            FROM timed WHERE year(fl_date) = 2024
        )
        LEFT JOIN timed USING ({CARRIER}, month_start) GROUP BY ALL
    """
    assert_matches_sql(forecast_df.drop("forecast_delay"), statement, medium_dir)

    pdf = forecast_df.where("departures > 0").toArrow().to_pandas()
    _, airline_means = training_means("dep_delay", "isfinite(dep_delay)", medium_dir)

    def compute_weighted_mae(predicted):
        return np.average((predicted - pdf.actual_delay).abs(), weights=pdf.departures)

    assert compute_weighted_mae(pdf.forecast_delay) < compute_weighted_mae(
        pdf[CARRIER].map(airline_means)
    )


def test_stream_arrival_scoring_beats_departure_delay_baseline(spark, medium_dir):
    scored_df = stream_arrival_scoring(spark, medium_dir)
    departed_clause = f"FROM {PARSED_MESSAGES} WHERE isfinite(dep_delay)"
    statement = (
        f"SELECT msg_partition, msg_offset, dep_delay, arr_delay {departed_clause}"
    )
    assert_matches_sql(scored_df.drop("predicted_arr_delay"), statement, medium_dir)
    pdf = scored_df.toArrow().to_pandas()
    assert np.isfinite(pdf.predicted_arr_delay).all()
    model_mae = (pdf.predicted_arr_delay - pdf.arr_delay).abs().mean()
    assert model_mae < (pdf.dep_delay - pdf.arr_delay).abs().mean()


@pytest.mark.parametrize(
    ("try_model", "outcome"),
    [
        (predictions.try_arrival_model, {"arr_delay": "arr_delay + 40"}),
        (
            predictions.try_late_departure_model,
            {"dep_delay": "-dep_delay", "arr_delay": "0"},
        ),
        (
            predictions.try_cancellation_model,
            {"cancelled": "1 - cancelled", "dep_delay": "NULL"},
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, odd_dir, try_model, outcome
):
    history_df = read_extract(spark, odd_dir, "history_flights")
    perturbed_df = history_df.withColumns(
        {
            name: F.expr(f"if(year(fl_date) < 2025, {name}, {expr})")
            for name, expr in outcome.items()
        }
    )
    before_df, after_df = (
        try_model(df, CUTOFF).predictions for df in (history_df, perturbed_df)
    )
    compared_cols = ["fl_date", *CODE_COLUMNS, before_df.columns[-1]]
    assert_same_rows(before_df.select(compared_cols), after_df.select(compared_cols))
    assert all(math.isfinite(value) for value in values(before_df, compared_cols[-1]))


def test_saved_model_treats_null_as_category_and_uses_mean_for_unseen_codes(
    spark, tmp_path
):
    training_rows = [
        flight(arr_delay=21.0),
        flight(op_unique_carrier=None, arr_delay=1.0),
    ]
    predictions.fit_arrival_model(flights(spark, *training_rows * 900)).save(
        str(tmp_path / "model")
    )
    model = EffectsModel.load(spark, str(tmp_path / "model"))
    departures_df = flights(
        spark, *training_rows, flight(op_unique_carrier="new", fl_date=None)
    )
    scored_df = predictions.predict_arrivals(model, departures_df)
    predicted = values(scored_df, CARRIER, "predicted_arr_delay")
    assert dict(predicted) == pytest.approx({"AA": 20, None: 2, "new": 11})


@pytest.mark.parametrize("training", [[], [flight()], [flight(cancelled=1.0)]])
def test_probability_is_valid_with_empty_or_single_class_training_data(spark, training):
    history_df = flights(spark, *training, flight(fl_date=CUTOFF))
    evaluation = predictions.try_cancellation_model(history_df, CUTOFF)
    assert 0 <= evaluation.predictions.first().cancel_probability <= 1
