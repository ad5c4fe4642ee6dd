"""Data quality checks for missing, malformed and duplicated flight records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.csv_text import is_blank, cast_field
from delaylake.functions.measures import (
    all_not_null,
    is_finite,
    finite_or_null,
    sum_where,
)
from delaylake.operators.frames import row_hash
from delaylake.operators.running import with_running_aggregates
from delaylake.schema import CARRIER, CODE_COLUMNS, FLIGHT_COLUMNS, MEASURE_COLUMNS
from delaylake.tables import catalog
from delaylake.tables.scratch import snapshot

_TYPED_COLUMNS = ("fl_date", *MEASURE_COLUMNS)
# Upstream sources pad codes with spaces and non-breaking spaces.
_PADDING = " \xa0"


def count_cast_failures(records: DataFrame) -> DataFrame:
    """Count blank values and cast failures per source file and typed column."""

    def get_unparseable_text(name: str) -> Column:
        cast_failed = ~is_blank(F.col(name)) & cast_field(name).isNull()
        return F.when(cast_failed, F.col(name)).alias(f"{name}_text")

    # Cast failures are rare, so this aggregates to a few rows per file.
    failure_patterns = records.groupBy(
        "source_path", *map(get_unparseable_text, _TYPED_COLUMNS)
    ).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(is_blank(F.col(name))).alias(f"{name}_blanks")
            for name in _TYPED_COLUMNS
        ),
    )
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}_text").alias("text"),
            F.col(f"{name}_blanks").alias("blanks"),
        )
        for name in _TYPED_COLUMNS
    ]
    return (
        failure_patterns.select(
            "source_path", "records", F.inline(F.array(*column_structs))
        )
        .groupBy("source_path", "column_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("blanks").alias("blank_count"),
            sum_where(F.col("text").isNotNull(), "records").alias("unreadable_count"),
            F.min("text").alias("example_text"),
        )
    )


def column_profile(flights: DataFrame) -> DataFrame:
    """Return null, distinct and non-finite counts and min/max values per flight year and column."""
    column_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in FLIGHT_COLUMNS)
    )
    value_counts = (
        flights.withColumn("fl_year", F.year("fl_date"))
        .groupingSets(
            [["fl_year", name] for name in FLIGHT_COLUMNS], "fl_year", *FLIGHT_COLUMNS
        )
        .agg(column_name.alias("column_name"), F.count("*").alias("rows"))
        .withColumn("number", F.coalesce(*MEASURE_COLUMNS))
    )
    is_null = (
        F.isnull("fl_date") & F.coalesce(*CODE_COLUMNS).isNull() & F.isnull("number")
    )
    return value_counts.groupBy("fl_year", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_where(is_null, "rows").alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        sum_where(~is_finite("number"), "rows").alias("non_finite_count"),
        F.min(finite_or_null("number")).alias("min_value"),
        F.max(finite_or_null("number")).alias("max_value"),
    )


def violated_rules() -> Column:
    """Return the comma-separated names of the rules a flight violates; empty if it is valid."""
    carrier, origin, dest = map(F.col, CODE_COLUMNS)
    has_empty_code = (carrier == "") | (origin == "") | (dest == "")
    rules = {
        "missing_key": ~all_not_null("fl_date", *CODE_COLUMNS),
        "odd_code": has_empty_code | F.concat_ws("", *CODE_COLUMNS).rlike("[^A-Z0-9]"),
        "same_airport": origin == dest,
        "bad_delay": ~is_finite("dep_delay") | ~is_finite("arr_delay"),
        "bad_flag": (F.col("cancelled") != 0) & (F.col("cancelled") != 1),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def validate_and_quarantine(
    flights: DataFrame, valid_table: str, quarantine_table: str
) -> None:
    """Write valid flights to valid_table and the rest, with ``reasons``, to quarantine_table."""
    checked = flights.withColumn("reasons", violated_rules())
    catalog.replace_table(checked.filter(F.col("reasons") != ""), quarantine_table)
    catalog.replace_table(
        checked.filter(F.col("reasons") == "").drop("reasons"), valid_table
    )


def reporting_gaps(flights: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least min_days missing days between an airline's flight dates."""
    flight_dates = (
        flights.select(CARRIER, "fl_date")
        .filter(all_not_null(CARRIER, "fl_date"))
        .distinct()
    )
    previous_date = F.lag("fl_date").over(
        Window.partitionBy(CARRIER).orderBy("fl_date")
    )
    gaps = flight_dates.withColumn("day_before", previous_date).select(
        CARRIER,
        F.date_add("day_before", 1).alias("gap_start"),
        F.date_sub("fl_date", 1).alias("gap_end"),
        (F.datediff("fl_date", "day_before") - 1).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") >= min_days)


def delivery_faults(
    flights: DataFrame, tolerance: float = 0.5, paired_share: float = 0.9
) -> DataFrame:
    """Find days that appear to be missing, partially loaded or loaded twice.

    ``finding`` is "missing" for a range of days with no flights, and "doubled" for a day on which
    at least paired_share of the rows form duplicate pairs. It is "low" or "high" if the daily count
    deviates from the monthly median, ``usual_flights``, by more than both the relative tolerance
    and random variation (four times the square root of the median).
    """
    daily_counts = snapshot(
        flights.filter(all_not_null("fl_date"))
        # Compare rows by hash to avoid shuffling the full rows.
        .groupBy("fl_date", row_hash(FLIGHT_COLUMNS))
        .count()
        .groupBy("fl_date")
        .agg(
            F.sum("count").alias("total_flights"),
            F.expr("sum(count - count % 2) AS paired"),
        )
    )
    monthly_median = F.median("total_flights").over(
        Window.partitionBy(F.trunc("fl_date", "month"))
    )
    max_deviation = f"greatest({tolerance}D * usual_flights, 4 * sqrt(usual_flights))"
    finding = f"""
        CASE WHEN paired >= {paired_share}D * total_flights THEN 'doubled'
            WHEN total_flights < usual_flights - {max_deviation} THEN 'low'
            WHEN total_flights > usual_flights + {max_deviation} THEN 'high' END AS finding
    """
    daily_findings = daily_counts.withColumn(
        "usual_flights", monthly_median
    ).selectExpr(
        finding,
        "fl_date AS first_day",
        "fl_date AS last_day",
        "total_flights",
        "usual_flights",
    )
    gaps = (
        with_running_aggregates(
            daily_counts, [], F.year("fl_date"), ["fl_date"], ["fl_date"], F.max
        )
        .filter("datediff(fl_date, fl_date_before) > 1")
        .selectExpr("'missing'", "fl_date_before + 1", "fl_date - 1", "0L", "NULL")
    )
    return daily_findings.filter(all_not_null("finding")).union(gaps)


def code_variants(flights: DataFrame) -> DataFrame:
    """Find padded or lowercase airline and airport codes, which split groups in the gold tables.

    ``mentions`` counts occurrences of the raw code, and ``tidy_mentions`` counts occurrences of
    its normalized form, ``tidy_code``.
    """
    unpivot_expr = f"stack(3, 'airline', {CARRIER}, 'airport', origin, 'airport', dest) AS (kind, code)"
    normalized = F.translate(
        F.btrim("code", F.lit(_PADDING)), ascii_lowercase, ascii_uppercase
    )
    is_normalized = F.col("code") == F.col("tidy_code")
    code_window = Window.partitionBy("kind", "tidy_code")
    return (
        flights.groupBy(*CODE_COLUMNS)
        .count()
        .selectExpr(unpivot_expr, "count")
        .groupBy("kind", "code")
        .agg(F.sum("count").alias("mentions"))
        .withColumn("tidy_code", normalized)
        .withColumn(
            "tidy_mentions", sum_where(is_normalized, "mentions").over(code_window)
        )
        .filter(~is_normalized)
    )
