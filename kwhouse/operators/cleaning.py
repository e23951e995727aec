"""Cleaning operators on staging records and on the load-first warehouse.

Each operator is a ``DataFrame -> DataFrame`` function with the columns and
thresholds as parameters.  They are narrow projections and filters that Spark
fuses into one stage, except for ``dedup_keep_last`` (an aggregate on hashes of
the session key and a join on the record id) and the two mean imputations (one global aggregate each, whose
single-row result is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from kwhouse.functions import cost_rule, keep_unless, mean_from_totals, standardize, zero_if_null
from kwhouse.session import checkpoint_dir, ensure_checkpoint_dir

# Natural key of a delivered session: a re-send repeats it.
SESSION_KEY = ("user_id", "start_time", "station_id")

# Descriptive text columns that are trimmed and title-cased.
TEXT_COLUMNS = (
    "location_city",
    "vehicle_model",
    "user_type",
    "charger_type",
    "day_of_week",
    "time_of_day",
)

# Measures whose NULL becomes zero in the clean-first load.
ZERO_FILL_COLUMNS = (
    "energy_consumed_kwh",
    "distance_driven_km",
    "battery_capacity_kwh",
    "vehicle_age_years",
    "soc_start_pct",
    "soc_end_pct",
)

# Fields a load-first row must carry to be loaded.
REQUIRED_COLUMNS = (
    "start_time",
    "end_time",
    "user_id",
    "user_type",
    "vehicle_model",
    "station_id",
    "location_city",
)

# Ids of replaced records that are broadcast at most, some 64 MB.
MOST_OLDER = 4_000_000


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def _incomplete(keys: Sequence[str]) -> Column:
    return reduce(or_, [F.col(k).isNull() for k in keys])


def _older(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Of rows with complete ``keys``, the ``order`` of all but each key's last."""
    last = df.groupBy(*keys).agg(F.max(order).alias(order)).select(order)
    return df.select(order).join(last, order, "left_anti")


def dedup_keep_last(
    df: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    order: str = "session_id",
    most_older: int = MOST_OLDER,
) -> DataFrame:
    """Keep the last arrival (highest ``order``) of every complete natural key.

    Values compare exactly, so case and spaces matter.  Rows with a NULL in any
    key column are all kept.  The survivor is chosen before validation, so an
    invalid re-send still evicts a valid original.  ``order`` must be unique.

    Few records are re-sent, so the whole rows stay where they are: hashes of the
    keys tell which rows may have company, only those are compared, and the ids
    of the older ones are broadcast.  With more than ``most_older`` of them the
    rows are matched to these ids by a shuffle.  Either way a key re-sent any
    number of times is one row per partition before it is shuffled.
    """
    complete = df.filter(~_incomplete(keys)).select(*keys, order)
    hashed = complete.withColumn("__hash", F.xxhash64(*keys))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if checkpoint_dir(df.sparkSession):  # few rows, which every use of the result would count again
        ensure_checkpoint_dir(df.sparkSession)
        shared = shared.checkpoint()
    older = shared.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    if older > most_older:
        return df.join(_older(complete, keys, order), order, "left_anti").select(*df.columns)
    again = hashed.join(F.broadcast(shared.select("__hash")), "__hash", "left_semi")
    return df.join(F.broadcast(_older(again, keys, order)), order, "left_anti").select(*df.columns)


def cost_normalize(df: DataFrame, column: str = "charging_cost_usd") -> DataFrame:
    """Cost above 1000 is divided by 100 (reported in cents); NULL becomes 0.00."""
    return df.withColumn(column, cost_rule(column))


def fill_zero(df: DataFrame, columns: Sequence[str] = ZERO_FILL_COLUMNS) -> DataFrame:
    """NULL becomes zero in each column, keeping the column's decimal type."""
    return df.withColumns({c: zero_if_null(c, _type_of(df, c)) for c in columns})


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """One-row frame holding the exact mean of a decimal column, rounded to the
    column's scale (NULL when the column has no value)."""
    dtype = _type_of(df, column)
    mean = mean_from_totals(F.sum(column), F.count(column), dtype.scale, dtype)
    return df.agg(mean.alias("__mean"))


def impute_mean(df: DataFrame, column: str = "temperature_c", mean: DataFrame | None = None) -> DataFrame:
    """NULL becomes the exact mean of the column's non-null values, rounded half
    away from zero to the column's scale.  If every value is NULL they stay NULL.

    The mean is one global aggregate (partial sums on every partition, one
    final row) joined back as a broadcast single row.  Pass ``mean``, in the
    form of ``column_mean``, where it is known already.
    """
    mean = mean or column_mean(df, column)
    return (
        df.crossJoin(F.broadcast(mean))
        .withColumn(column, F.coalesce(F.col(column), F.col("__mean")))
        .drop("__mean")
    )


def standardize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim spaces and title-case the descriptive text columns.  IDs untouched."""
    return df.withColumns({c: standardize(c) for c in columns})


def impossible_values() -> dict[str, Column]:
    """For each tested measure, whether its value is negative or impossible."""
    c = F.col
    return {
        "energy_consumed_kwh": c("energy_consumed_kwh") < 0,
        "charging_cost_usd": c("charging_cost_usd") < 0,
        "distance_driven_km": c("distance_driven_km") < 0,
        "soc_start_pct": (c("soc_start_pct") < 0) | (c("soc_start_pct") > 100),
        "soc_end_pct": (c("soc_end_pct") < 0) | (c("soc_end_pct") > 100),
        "battery_capacity_kwh": c("battery_capacity_kwh") <= 0,
        "vehicle_age_years": c("vehicle_age_years") < 0,
    }


def invalid_measures() -> Column:
    """True for a record with a negative or impossible measure.

    NULL comparisons give NULL, which ``keep_unless`` treats as keep.
    """
    return reduce(or_, impossible_values().values())


def drop_invalid(df: DataFrame) -> DataFrame:
    """Remove records with a negative or impossible measure; NULL never removes."""
    return df.filter(keep_unless(invalid_measures()))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """``drop_invalid`` plus removal of records that lack a required field.

    An empty or blank string is not NULL and is kept.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return df.filter(keep_unless(invalid_measures()) & ~missing)


def clamp_soc(c: str) -> Column:
    """State of charge outside 0..100 becomes 0.00; NULL stays NULL."""
    soc = F.col(c)
    return F.when((soc < 0) | (soc > 100), F.lit(0).cast(DecimalType(5, 2))).otherwise(soc)


def guard_measures(df: DataFrame) -> DataFrame:
    """Fact-load safety defaults of the clean-first load.

    Energy and distance become the larger of the value and 0 (NULL gives 0),
    the cost rule is applied (again), and a state of charge outside 0..100
    becomes 0 while NULL stays NULL.
    """
    zero82 = F.lit(0).cast(DecimalType(8, 2))
    return df.withColumns(
        {
            "energy_consumed_kwh": F.greatest(F.col("energy_consumed_kwh"), zero82),
            "distance_driven_km": F.greatest(F.col("distance_driven_km"), zero82),
            "charging_cost_usd": cost_rule("charging_cost_usd"),
            "soc_start_pct": clamp_soc("soc_start_pct"),
            "soc_end_pct": clamp_soc("soc_end_pct"),
        }
    )


def duration_minutes(hours: Column | str = "charging_duration_hr", null_as_zero: bool = True) -> Column:
    """Reported hours times 60, rounded half away from zero to whole minutes.

    Computed from the reported duration, not from end minus start.  With
    ``null_as_zero`` (clean-first load) NULL hours give 0, otherwise NULL.
    """
    h = F.col(hours) if isinstance(hours, str) else hours
    if null_as_zero:
        h = F.coalesce(h, F.lit(0).cast(DecimalType(5, 2)))
    return F.round(h * F.lit(60), 0).cast(IntegerType())


def repair_battery(dim_vehicle: DataFrame, column: str = "battery_capacity_kwh") -> DataFrame:
    """Battery that is NULL or not positive becomes the dimension's mean battery.

    The mean is the exact mean over the dimension's members (not sessions) of
    all non-null values, non-positive ones included, rounded to two decimals.
    Members that become identical are not merged.
    """
    dtype = _type_of(dim_vehicle, column)
    mean = column_mean(dim_vehicle, column)
    bad = F.col(column).isNull() | (F.col(column) <= 0)
    return (
        dim_vehicle.crossJoin(F.broadcast(mean))
        .withColumn(column, F.when(bad, F.col("__mean")).otherwise(F.col(column)).cast(dtype))
        .drop("__mean")
    )


def daypart(start: Column | str = "start_time") -> Column:
    """Daypart of a start hour: 6-11 Morning, 12-17 Afternoon, 18-23 Evening,
    otherwise Night."""
    h = F.hour(F.col(start) if isinstance(start, str) else start)
    return (
        F.when(h.between(6, 11), F.lit("Morning"))
        .when(h.between(12, 17), F.lit("Afternoon"))
        .when(h.between(18, 23), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def derive_daypart(dim_time: DataFrame) -> DataFrame:
    """Overwrite ``time_of_day`` from the start hour; the sent label is ignored."""
    return dim_time.withColumn("time_of_day", daypart("start_time"))


def derive_efficiency(fact: DataFrame) -> DataFrame:
    """Add ``charging_efficiency``: kWh per km when distance is above 0, else NULL.

    Rounded half away from zero to six decimals, once: the quotient of whole
    hundredths is exact.
    """
    e, d = (100 * F.col(c) for c in ("energy_consumed_kwh", "distance_driven_km"))
    eff = mean_from_totals(e.cast(DecimalType(20, 0)), d.cast("long"), 6, DecimalType(18, 6))
    return fact.withColumn("charging_efficiency", eff)


def outlier(max_duration_min: int = 1000, max_energy_kwh: int = 500) -> Column:
    """Whether a fact row is implausible: duration above 1000 minutes, energy
    above 500 kWh, end state of charge above 100 or start below 0.  NULL never
    counts against a row."""
    bad = (
        (F.col("charging_duration_min") > max_duration_min)
        | (F.col("energy_consumed_kwh") > max_energy_kwh)
        | (F.col("soc_end_pct") > 100)
        | (F.col("soc_start_pct") < 0)
    )
    return F.coalesce(bad, F.lit(False))


def drop_outliers(fact: DataFrame, max_duration_min: int = 1000, max_energy_kwh: int = 500) -> DataFrame:
    """Remove implausible fact rows.  Keys keep their gaps."""
    return fact.filter(~outlier(max_duration_min, max_energy_kwh))


def _repair(kept: DataFrame, mean: DataFrame) -> DataFrame:
    """The value repairs of the clean-first load on deduplicated records, with
    the ``mean`` temperature of all of them."""
    return (
        kept.transform(cost_normalize)
        .transform(fill_zero)
        .transform(impute_mean, mean=mean)
        .transform(standardize_text)
    )


def etl_clean(staging: DataFrame) -> DataFrame:
    """Clean staging the clean-first way, in the fixed step order.

    dedup -> cost rule -> zero fills -> mean temperature -> text -> invalid rows.
    The temperature mean is taken after deduplication but before invalid rows
    are removed, and a NULL battery filled with 0 is then removed as invalid.
    """
    kept = dedup_keep_last(staging)
    return clean_kept(kept, column_mean(kept, "temperature_c"))


def clean_kept(kept: DataFrame, mean: DataFrame) -> DataFrame:
    """The steps of ``etl_clean`` after deduplication.  ``mean`` has the mean
    temperature in the form of ``column_mean``."""
    return _repair(kept, mean).transform(drop_invalid)


# Columns that each repair of the clean-first load may change.
REPAIRED_COLUMNS = {
    "cost_normalize": ("charging_cost_usd",),
    "fill_zero_measures": ZERO_FILL_COLUMNS,
    "impute_mean_temperature": ("temperature_c",),
    "standardize_text": TEXT_COLUMNS,
}


def cleaning_audit(staging: DataFrame) -> DataFrame:
    """What each step of ``etl_clean`` removed or changed: ``step``,
    ``column_name`` and ``rows_affected``.

    A removing step has a row without a column name.  ``drop_invalid`` also has
    one for each column it tests; a record can break several rules.  Steps that
    hit nothing have 0.  One pass over the deduplicated rows counts everything.
    """
    kept = dedup_keep_last(staging)
    repaired = [(step, c) for step, columns in REPAIRED_COLUMNS.items() for c in columns]
    sent = kept.withColumns({f"sent_{c}": F.col(c) for _, c in repaired})
    counts = {(step, c): ~F.col(c).eqNullSafe(F.col(f"sent_{c}")) for step, c in repaired}
    counts["drop_invalid", None] = invalid_measures()
    counts |= {("drop_invalid", c): broken for c, broken in impossible_values().items()}
    totals = _repair(sent, column_mean(kept, "temperature_c")).agg(
        F.count(F.lit(1)).alias("kept"), *(F.count_if(hit).alias(f"n{k}") for k, hit in enumerate(counts.values()))
    )
    removed = (F.col("staged") - F.col("kept")).alias("n")
    rows = [("dedup_keep_last", None, removed), *((*key, F.col(f"n{k}")) for k, key in enumerate(counts))]
    return totals.crossJoin(staging.agg(F.count(F.lit(1)).alias("staged"))).select(F.inline(F.array(*(
        F.struct(F.lit(step).alias("step"), F.lit(c).cast("string").alias("column_name"), n.alias("rows_affected"))
        for step, c, n in rows
    ))))


def elt_filter(staging: DataFrame) -> DataFrame:
    """Filter staging the load-first way: dedup, then drop invalid and incomplete
    rows.  No value is changed."""
    return staging.transform(dedup_keep_last).transform(drop_incomplete)
