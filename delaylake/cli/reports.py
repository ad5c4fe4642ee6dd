"""Subcommands that run reports and queries and print or save the results."""

from argparse import Namespace
from datetime import date

from delaylake.cli.lake import (
    Commands,
    Lake,
    add_command,
    add_output_options,
    add_topic_options,
    topic_from_args,
    write_output,
)
from delaylake.plans import (
    airlines,
    airports,
    blended,
    estimates,
    network,
    predictions,
    quality,
    routes,
    topic_health,
)
from delaylake.queries import all_queries
from delaylake.tables import history, live

_HISTORY_REPORTS = {
    "airline-performance": airlines.performance,
    "airline-trend": airlines.monthly_trend,
    "airline-bands": airlines.delay_bands,
    "airline-seasons": airlines.seasonal_profile,
    "airline-rivals": airlines.route_adjusted_delay,
    "airline-recovery": airlines.delay_recovery,
    "airline-network-changes": airlines.network_changes,
    "airline-components": network.airline_components,
    "airline-airport-effects": predictions.airline_and_airport_effects,
    "airport-rolling-delay": airports.rolling_delay,
    "airport-disruptions": airports.disruption_days,
    "airport-correlation": airports.delay_correlation,
    "airport-importance": network.airport_importance,
    "airport-regions": network.airport_regions,
    "route-quality": routes.quality,
    "route-percentiles": routes.arrival_percentiles,
    "route-competition": routes.carrier_comparison,
    "route-spells": routes.chronic_spells,
    "route-clusters": routes.profile_clusters,
    "worst-routes-per-airline": routes.worst_per_airline,
    "busiest-routes": estimates.busiest_routes,
    "fewest-legs": network.fewest_legs,
    "least-delayed-ways": network.least_delayed_ways,
    "departure-quantiles": estimates.departure_quantiles,
    "subtotals": airlines.subtotals,
    "sample": estimates.sample_by_airline_and_year,
    "column-profile": quality.column_profile,
    "reporting-gaps": quality.reporting_gaps,
    "delivery-faults": quality.delivery_faults,
    "code-variants": quality.code_variants,
}
_LIVE_REPORTS = {
    "unified-airlines": blended.unified_airlines,
    "layer-overlap": blended.layer_overlap,
    "live-routes": blended.routes_against_history,
    "live-percentiles": blended.delay_percentiles,
}
_DAILY_MODELS = {
    "arrival-delay": predictions.try_arrival_model,
    "late-departure": predictions.try_late_departure_model,
    "cancellation": predictions.try_cancellation_model,
}


def add_commands(commands: Commands) -> None:
    """Register the reporting subcommands."""
    parser = add_command(commands, report)
    parser.add_argument("name", choices=[*_HISTORY_REPORTS, *_LIVE_REPORTS])
    parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="read only this range of history",
    )
    add_output_options(parser)

    parser = add_command(commands, try_model)
    parser.add_argument("name", choices=[*_DAILY_MODELS, "monthly-forecast"])
    parser.add_argument("year", type=int, help="the first year to hold out")
    add_output_options(parser)

    parser = add_command(commands, check_topic)
    add_topic_options(parser)
    parser.add_argument("check", choices=["offsets", "fields"])
    add_output_options(parser)

    parser = add_command(commands, query)
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="folder of Parquet extracts")
    add_output_options(parser)


def report(lake: Lake, args: Namespace) -> None:
    """Run a report over the stored tables."""
    if args.days:
        flights = history.read_date_range(lake.spark, lake.history, *args.days)
    else:
        flights = history.read(lake.spark, lake.history)
    if args.name in _LIVE_REPORTS:
        write_output(
            _LIVE_REPORTS[args.name](live.read(lake.spark, lake.live), flights),
            lake,
            args,
        )
    else:
        write_output(_HISTORY_REPORTS[args.name](flights), lake, args)


def try_model(lake: Lake, args: Namespace) -> None:
    """Train a model on earlier years of history and evaluate it on the later, held-out years."""
    flights = history.read(lake.spark, lake.history)
    if args.name in _DAILY_MODELS:
        evaluation = _DAILY_MODELS[args.name](flights, date(args.year, 1, 1))
    else:
        evaluation = predictions.evaluate_monthly_forecast(flights, args.year)
    write_output(evaluation.predictions, lake, args)


def check_topic(lake: Lake, args: Namespace) -> None:
    """Audit a topic for missing offsets and late messages, or for schema drift."""
    check = (
        topic_health.audit_offsets
        if args.check == "offsets"
        else topic_health.field_drift
    )
    write_output(check(topic_from_args(args).read(lake.spark)), lake, args)


def query(lake: Lake, args: Namespace) -> None:
    """Run a named query over a folder of Parquet extracts."""
    write_output(all_queries()[args.name](lake.spark, args.data_dir), lake, args)
