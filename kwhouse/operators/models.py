"""Models learned from charging sessions: expected energy and user segments.

Both take the fact at one row per session.  Learning passes over the data a few
dozen times, so its narrow input is stored first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kwhouse.operators.joins import sized
from kwhouse.session import ensure_checkpoint_dir

Tables = Mapping[str, DataFrame]
Rows = Mapping[str, int]

# What is known at plug-in.  Names share 2**16 weights, however many there are.
NAMES = ["user_id", "user_type", "vehicle_model", "station_id", "charger_type", "hour", "weekday"]
NUMBERS = ["log_battery", "log_distance", "soc_start", "temperature"]
HASH_SLOTS = 1 << 16
# A user, model or station is trusted like this many average sessions before its own.
PRIOR_SESSIONS = 20
LARGEST_LOG = 13.8  # the largest energy that the fact can hold

SEGMENTS = 3
FAST_CHARGER = "Dc Fast Charger"
KMEANS_STARTS = 8


def plug_in_facts(wh: Tables, rows: Rows) -> DataFrame:
    """``session_key``, ``start_time``, the energy taken and what is known of
    each session when it begins."""
    number = lambda c: F.col(c).cast("double")
    dims = {
        "dim_user": ["user_key", "user_id", "user_type"],
        "dim_vehicle": ["vehicle_key", "vehicle_model", "battery_capacity_kwh"],
        "dim_station": ["station_key", "station_id", "charger_type"],
        "dim_environment": ["environment_key", "temperature_c"],
    }
    known = wh["session_facts"]
    for name, columns in dims.items():
        known = known.join(sized(wh[name].select(*columns), rows.get(name)), columns[0])
    return known.select(
        "session_key", "start_time", "energy_consumed_kwh", "user_id", "user_type", "vehicle_model", "station_id", "charger_type",
        F.hour("start_time").cast("string").alias("hour"),
        F.weekday("start_time").cast("string").alias("weekday"),
        F.log1p(number("battery_capacity_kwh")).alias("log_battery"),
        F.log1p(F.greatest(F.coalesce(number("distance_driven_km"), F.lit(0.0)), F.lit(0.0))).alias("log_distance"),
        (F.coalesce(number("soc_start_pct"), F.lit(0.0)) / 100).alias("soc_start"),
        (F.coalesce(number("temperature_c"), F.lit(0.0)) / 100).alias("temperature"),
    )


def learn_energy(known: DataFrame, cut: dt.datetime) -> PipelineModel | None:
    """A model of the energy of sessions that began before ``cut``; None if there
    are none.

    The logarithm of the energy is a sum of weights, since charger, battery and
    habits each multiply it.  Its mean gives the median energy, which a few very
    long sessions do not move.
    """
    ensure_checkpoint_dir(known.sparkSession)
    past = known.filter(F.col("start_time") < F.lit(cut).cast("timestamp_ntz"))
    past = past.select(*NAMES, *NUMBERS, F.log1p(F.col("energy_consumed_kwh").cast("double")).alias("log_energy")).checkpoint()
    sessions = past.count()
    if not sessions:
        return None
    hasher = FeatureHasher(inputCols=NAMES + NUMBERS, outputCol="features", numFeatures=HASH_SLOTS)
    line = LinearRegression(
        labelCol="log_energy", predictionCol="log_predicted", regParam=PRIOR_SESSIONS / sessions, standardization=False, solver="l-bfgs"
    )
    return Pipeline(stages=[hasher, line]).fit(past)


def predict_energy(known: DataFrame, model: PipelineModel, cut: dt.datetime) -> DataFrame:
    """Predicted and actual energy of the sessions that begin at ``cut`` or later."""
    later = known.filter(F.col("start_time") >= F.lit(cut).cast("timestamp_ntz"))
    log_energy = F.least(F.greatest("log_predicted", F.lit(0.0)), F.lit(LARGEST_LOG))
    return model.transform(later).select(
        "session_key",
        F.expm1(log_energy).alias("predicted_energy_kwh"),
        F.col("energy_consumed_kwh").alias("actual_energy_kwh"),
    )


def user_habits(sessions: DataFrame) -> DataFrame:
    """Sessions, median energy and share of fast charging of each user.

    Equal energies of a user are counted first.  An account with millions of
    sessions has no more distinct energies than the column has values.
    """
    fast = F.coalesce((F.col("charger_type") == FAST_CHARGER).cast("long"), F.lit(0))
    counted = sessions.groupBy("user_id", "energy_consumed_kwh").agg(F.count("*").alias("n"), F.sum(fast).alias("fast"))
    share = F.sum("fast").cast(DecimalType(18, 0)) / F.sum("n").cast(DecimalType(18, 0))
    return counted.groupBy("user_id").agg(
        F.sum("n").alias("sessions_count"),
        F.percentile("energy_consumed_kwh", 0.5, F.col("n")).cast(DecimalType(18, 3)).alias("median_energy_kwh"),
        F.round(share, 6).cast(DecimalType(18, 6)).alias("fast_share"),
    )


def user_segments(sessions: DataFrame) -> DataFrame:
    """Users in three groups of similar habits, by k-means on the logarithm of
    their sessions, median energy and share of fast charging, each scaled to
    mean 0 and deviation 1.  The best of several starts is kept."""
    ensure_checkpoint_dir(sessions.sparkSession)
    habits = user_habits(sessions).checkpoint()
    measures = {
        "a": F.log(F.col("sessions_count").cast("double")),
        "b": F.col("median_energy_kwh").cast("double"),
        "c": F.col("fast_share").cast("double"),
    }
    moments = habits.agg(*[f(m).alias(f"{f.__name__}_{k}") for k, m in measures.items() for f in (F.avg, F.stddev_pop)]).first()
    scaled = {
        k: (m - F.lit(moments[f"avg_{k}"])) / F.lit(moments[f"stddev_pop_{k}"]) if moments[f"stddev_pop_{k}"] else F.lit(0.0)
        for k, m in measures.items()
    }
    columns = ["user_id", "segment", "sessions_count", "median_energy_kwh", "fast_share"]
    kinds = habits.select(*columns[2:]).distinct().limit(SEGMENTS + 1).collect()
    if len(kinds) <= SEGMENTS:  # a segment for each; k-means needs more
        same = [F.when(reduce(and_, (F.col(c) == kind[c] for c in columns[2:])), k) for k, kind in enumerate(kinds, 1)]
        return habits.withColumn("segment", F.coalesce(*same, F.lit(1))).select(*columns)
    points = VectorAssembler(inputCols=[*scaled], outputCol="features").transform(habits.withColumns(scaled))
    fits = [
        KMeans(k=SEGMENTS, seed=seed, maxIter=200, tol=1e-6, predictionCol="group").fit(points) for seed in range(KMEANS_STARTS)
    ]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).withColumn("segment", F.col("group") + 1).select(*columns)
