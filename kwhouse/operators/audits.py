"""Reports that look for money and customers lost: unusual prices, valid
sessions evicted by invalid re-sends, and users who don't come back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.functions import keep_unless, mean_from_totals
from kwhouse.operators import cleaning
from kwhouse.operators.joins import sized

PRICE = schemas.dec(18, 6)
TOO_FAR = 10
# Share of the rows on each side of the middle among which a median is sought.
BAND = 0.01


def exact_medians(df: DataFrame, group: str, value: str, groups: int | None = None) -> DataFrame:
    """``group`` and ``median``: the exact median of a decimal column, the mean
    of the middle two if their number is even; NULL is a group of its own.

    An approximate quantile finds a narrow band that holds the middle.  Only
    the distinct values inside it are ordered, so a group of any size is never
    sorted in one task.  Where the number of ``groups`` is known and small, the rows
    of ``df`` are not shuffled."""
    scale = df.schema[value].dataType.scale
    bounds = df.groupBy(group).agg(F.percentile_approx(value, F.array(F.lit(0.5 - BAND), F.lit(0.5 + BAND)), F.lit(10_000)).alias("b"), F.count("*").alias("n"))
    bounds = bounds.select(F.col(group).alias("g"), F.col("b")[0].alias("low"), F.col("b")[1].alias("high"), "n")
    near = df.join(sized(bounds, groups), F.col(group).eqNullSafe(F.col("g")))
    inside = (F.col(value) >= F.col("low")) & (F.col(value) <= F.col("high"))
    counts = near.where(F.col(value) <= F.col("high")).groupBy("g", "n", F.when(inside, F.col(value)).alias("v")).agg(F.count("*").alias("m"))
    upto = F.sum("m").over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first()))
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    holds = lambda place: ((F.col("upto") >= place) & (F.col("upto") - F.col("m") < place)).cast("int")
    middle = counts.withColumn("upto", upto).select("g", "v", (holds(first) + holds(second)).alias("times")).where("times > 0")
    median = mean_from_totals(F.sum(F.col("v") * F.col("times")), F.sum("times"), scale, df.schema[value].dataType)
    return middle.groupBy(F.col("g").alias(group)).agg(median.alias("median"))


def billing_audit(wh: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None) -> DataFrame:
    """Sessions whose price per kWh is more than ten times the usual one of
    their charger type, or less than a tenth of it.  ``wh`` has one fact row for
    each session; sessions without energy have no price."""
    r = rows or {}
    stations = sized(wh["dim_station"].select("station_key", "station_id", "charger_type"), r.get("dim_station"))
    users = sized(wh["dim_user"].select("user_key", "user_id"), r.get("dim_user"))
    cents = lambda c: (100 * F.col(c)).cast("decimal(20,0)")
    # The quotient of whole cents and hundredths is rounded once.
    price = mean_from_totals(cents("charging_cost_usd"), cents("energy_consumed_kwh").cast("long"), 6, PRICE)
    priced = wh["session_facts"].where("energy_consumed_kwh > 0").withColumn("price_per_kwh", price).join(stations, "station_key")
    # Charger types are few, so their usual prices go to the sessions, not the reverse.
    types = wh["dim_station"].select("charger_type").distinct().count()
    usual = sized(exact_medians(priced, "charger_type", "price_per_kwh", types).toDF("type", "usual_price_per_kwh"), types)
    paid, normal = F.col("price_per_kwh"), F.col("usual_price_per_kwh")
    finding = F.when(paid > normal * TOO_FAR, F.lit("too_high")).when(paid * TOO_FAR < normal, F.lit("too_low"))
    return (
        priced.join(usual, F.col("charger_type").eqNullSafe(F.col("type"))).withColumn("finding", finding).where("finding is not null").join(users, "user_key")
        .select(
            "session_key", "user_id", "station_id", "start_time", "charger_type", "energy_consumed_kwh", "charging_cost_usd",
            "price_per_kwh", "usual_price_per_kwh", "finding",
        )
    )


def evicted_valid_sessions(staging: DataFrame) -> DataFrame:
    """Valid records that are missing from all reports, because an invalid
    re-send came last and took their place before it was removed itself."""
    repaired = staging.transform(cleaning.cost_normalize).transform(cleaning.fill_zero)
    passes = keep_unless(cleaning.invalid_measures())
    lost = (
        repaired.dropna(subset=list(cleaning.SESSION_KEY)).withColumn("valid_id", F.when(passes, F.col("session_id")))
        .groupBy(*cleaning.SESSION_KEY).agg(F.max("valid_id").alias("session_id"), F.max("session_id").alias("evicted_by"))
        .where("session_id < evicted_by").select("session_id", "evicted_by")
    )
    columns = ["session_id", "evicted_by", "user_id", "station_id", "start_time", "energy_consumed_kwh", "charging_cost_usd"]
    return repaired.join(lost, "session_id").select(*columns)


def user_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Of the users who first charged in a month, how many come back in each
    later month up to the last one with any session."""
    month = (F.year("start_time") * 12 + F.month("start_time") - 1).alias("month")
    # A user has one entry for each month at most.
    users = sessions.select("user_id", month).distinct().groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    sizes = active.where("month = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    last = active.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort", "cohort_users", F.explode(F.sequence("cohort", "last")).alias("month"))
    active_users = F.coalesce("active_users", F.lit(0))
    percent = mean_from_totals((active_users * 100).cast("decimal(20,0)"), F.col("cohort_users"), 2, schemas.dec(5, 2))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return grid.join(active, ["cohort", "month"], "left").select(
        first_day.alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_users",
        active_users.alias("active_users"), percent.alias("retention_pct"),
    )


def session_report(wh: Mapping[str, DataFrame], rows: Mapping[str, int] | None = None) -> DataFrame:
    """One flat row for each fact row, with the keys of its members still there."""
    r = rows or {}
    flat = wh["session_facts"]
    for name, key in (("dim_user", "user_key"), ("dim_vehicle", "vehicle_key"), ("dim_station", "station_key"), ("dim_environment", "environment_key")):
        flat = flat.join(sized(wh[name], r.get(name)), key)
    return flat.withColumns({"date": F.to_date("start_time"), "month": F.month("start_time"), "year": F.year("start_time")})
