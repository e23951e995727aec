"""Single cleaning steps applied to the staged charging sessions.

Each job reads ``charge_sessions`` and applies one operator, so a step can be
inspected on its own.  The clean-first and load-first staging come from the
warehouse loads, which keep them next to the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse.operators import cleaning
from kwhouse.operators.quality import cleaned_count as count_cleaned
from kwhouse.plans.warehouse import CLEANED_STAGING, FILTERED_STAGING, elt_warehouse, etl_warehouse
from kwhouse.sources.tables import charge_sessions


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Staging without re-sends: the last arrival of each (user, start, station)."""
    return cleaning.dedup_keep_last(charge_sessions(spark, folder))


def cost_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the cost with cents rescaled and NULL as 0.00."""
    return cleaning.cost_normalize(charge_sessions(spark, folder)).select("session_id", "charging_cost_usd")


def fill_zero_measures(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the six measures with NULL as zero."""
    return cleaning.fill_zero(charge_sessions(spark, folder)).select("session_id", *cleaning.ZERO_FILL_COLUMNS)


def impute_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the temperature with NULL as the table mean."""
    return cleaning.impute_mean(charge_sessions(spark, folder)).select("session_id", "temperature_c")


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the six descriptive text columns trimmed and title-cased."""
    return cleaning.standardize_text(charge_sessions(spark, folder)).select("session_id", *cleaning.TEXT_COLUMNS)


def drop_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Staging without records that carry an impossible measure."""
    return cleaning.drop_invalid(charge_sessions(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Staging without invalid records or records missing a required field."""
    return cleaning.drop_incomplete(charge_sessions(spark, folder))


def guard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the measures after the fact-load safety defaults."""
    return cleaning.guard_measures(charge_sessions(spark, folder)).select(
        "session_id",
        "energy_consumed_kwh",
        "distance_driven_km",
        "charging_cost_usd",
        "soc_start_pct",
        "soc_end_pct",
    )


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """session_id and the duration in whole minutes in both conventions."""
    return charge_sessions(spark, folder).select(
        "session_id",
        cleaning.duration_minutes(null_as_zero=True).alias("duration_min_etl"),
        cleaning.duration_minutes(null_as_zero=False).alias("duration_min_elt"),
    )


def etl_clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as cleaned by the clean-first load."""
    return etl_warehouse(spark, folder)[CLEANED_STAGING]


def cleaned_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staging records left after clean-first cleaning."""
    return count_cleaned(etl_warehouse(spark, folder)[CLEANED_STAGING])


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each clean-first cleaning step removed or changed, column
    by column, to account for the difference between staged and cleaned rows."""
    return cleaning.cleaning_audit(charge_sessions(spark, folder))


def elt_filter_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as filtered by the load-first load."""
    return elt_warehouse(spark, folder)[FILTERED_STAGING]

