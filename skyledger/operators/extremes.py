"""Weather extremes in the daily history: rankings across locations, per-location records and yearly indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.daily import DATE_KEY
from skyledger.operators.ranking import get_latest_values, top_rows
from skyledger.operators.skew import per_location

WET_DAY_MM = 1

# Conditions for the standard ETCCDI day-count indices of climate extremes.
DAY_COUNT_CONDITIONS = {
    "frost_days": "temp_min < 0",
    "ice_days": "temp_max < 0",
    "summer_days": "temp_max > 25",
    "tropical_nights": "temp_min > 20",
    "wet_days": f"precip_total >= {WET_DAY_MM}",
    "heavy_rain_days": "precip_total >= 10",
}


def _get_latest_daily_values(daily: DataFrame) -> DataFrame:
    return get_latest_values(daily, DATE_KEY, ["temp_max", "temp_min", "precip_total"])


def _unpivot_readings(daily: DataFrame) -> DataFrame:
    """Unpivot to one ``reading`` per location, date and ``category``. Lower ``mildness`` means more extreme."""
    stack_expr = "stack(3, 'hottest', temp_max, 'coldest', temp_min, 'wettest', precip_total) AS (category, reading)"
    return (
        _get_latest_daily_values(daily)
        .selectExpr(*DATE_KEY, stack_expr)
        .filter("IF(category = 'wettest', reading > 0, reading IS NOT NULL)")
        .withColumn("mildness", F.expr("IF(category = 'coldest', reading, -reading)"))
    )


def rank_daily_extremes(daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest, coldest and wettest locations for each date."""
    ranked = top_rows(
        _unpivot_readings(daily),
        ["obs_date", "category"],
        ["mildness", "location_name"],
        top_n,
    )
    return ranked.select("obs_date", "category", "place", "location_name", "reading")


@per_location
def broken_records(daily: DataFrame, min_days: int = 28) -> DataFrame:
    """Find dates that set a new heat, cold or precipitation record for their location and calendar month.

    Early in a series nearly every day is a record, so at least ``min_days`` prior readings are required.
    """
    month_window = Window.partitionBy(
        "location_name", "category", F.month("obs_date")
    ).orderBy("obs_date")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_record = F.min(F.struct("mildness", "obs_date", "reading")).over(
        preceding_window
    )
    return (
        _unpivot_readings(daily)
        .withColumns(
            {
                "standing": previous_record,
                "earlier_days": F.count("*").over(preceding_window),
            }
        )
        .filter(
            (F.col("mildness") < F.col("standing.mildness"))
            & (F.col("earlier_days") >= min_days)
        )
        .selectExpr(
            *DATE_KEY,
            "category",
            "reading",
            "standing.reading AS old_record",
            "standing.obs_date AS old_record_date",
        )
    )


@per_location
def yearly_indices(daily: DataFrame) -> DataFrame:
    """Compute ``DAY_COUNT_CONDITIONS`` counts, the wettest five days and the longest dry spell per location and year.

    Missing precipitation ends a dry spell, and a five-day total requires a value for all five days.
    """
    day = F.unix_date("obs_date")
    precip = F.col("precip_total")
    year_window = Window.partitionBy("location_name", "year").orderBy("day")
    five_day_window = year_window.rangeBetween(-4, 0)
    continues_spell = F.lag("dry_day").over(year_window).eqNullSafe(F.col("day") - 1)
    return (
        _get_latest_daily_values(daily)
        .withColumns(
            {
                "year": F.year("obs_date"),
                "day": day,
                "dry_day": F.when(precip < WET_DAY_MM, day),
            }
        )
        .withColumns(
            {
                "spell_start": F.when(~continues_spell, F.col("dry_day")),
                "five_day_rain": F.when(
                    F.count(precip).over(five_day_window) == 5,
                    F.sum(precip).over(five_day_window),
                ),
            }
        )
        .withColumn(
            "dry_so_far", F.col("dry_day") - F.max("spell_start").over(year_window) + 1
        )
        .groupBy("location_name", "year")
        .agg(
            F.count("*").alias("days"),
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in DAY_COUNT_CONDITIONS.items()
            ],
            F.max("five_day_rain").alias("wettest_five_days_mm"),
            F.coalesce(F.max("dry_so_far"), F.lit(0)).alias("longest_dry_spell"),
        )
    )
