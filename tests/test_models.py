"""Models of session energy and user habits, on made-up and on given sessions."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from kwhouse.operators import models
from kwhouse.plans import usage as jobs
from kwhouse.plans.warehouse import strict_warehouse
from tests.conftest import D

CUT = dt.datetime(2024, 7, 1)


def test_forecast_beats_the_median_and_uses_nothing_later(spark, data_dir):
    wh = strict_warehouse(spark, f"{data_dir}/sf0.01")
    known = models.plug_in_facts(wh.tables, wh.rows)
    model = models.learn_energy(known, CUT)
    rows = models.predict_energy(known, model, CUT).collect()
    past = [float(r[0]) for r in known.filter(F.col("start_time") < F.lit(CUT).cast("timestamp_ntz")).select("energy_consumed_kwh").collect()]
    assert len(past) >= 5_000 and len(past) + len(rows) == known.count()
    actual = np.array([float(r.actual_energy_kwh) for r in rows])
    guess = np.array([r.predicted_energy_kwh for r in rows])
    assert np.isfinite(guess).all() and (guess >= 0).all()
    assert np.median(abs(actual - guess)) < 0.7 * np.median(abs(actual - np.median(past)))
    # Other energies from the cut on change no prediction.
    later = F.col("start_time") >= F.lit(CUT).cast("timestamp_ntz")
    changed = known.withColumn("energy_consumed_kwh", F.when(later, F.lit(D("1.00"))).otherwise(F.col("energy_consumed_kwh")))
    again = models.predict_energy(changed, models.learn_energy(changed, CUT), CUT).collect()
    first = {r.session_key: r.predicted_energy_kwh for r in rows}
    assert all(math.isclose(first[r.session_key], r.predicted_energy_kwh, rel_tol=1e-3, abs_tol=1e-3) for r in again)


def test_forecast_without_earlier_sessions_is_empty(spark, data_dir):
    assert jobs.session_energy_forecast(spark, f"{data_dir}/sf0.001", dt.datetime(2000, 1, 1)).count() == 0


def test_habits_by_hand(spark):
    rows = [("a", "Dc Fast Charger", D("1.00")), ("a", None, D("1.01")), ("a", "Level 2", D("9.00")), ("a", "Level 2", D("0.50")), ("b", None, D("3.00"))]
    sessions = spark.createDataFrame(rows, "user_id string, charger_type string, energy_consumed_kwh decimal(8,2)")
    got = {tuple(r) for r in models.user_habits(sessions).collect()}
    assert got == {("a", 4, D("1.005"), D("0.250000")), ("b", 1, D("3.000"), D("0.000000"))}


def test_segments_find_separate_groups(spark):
    """Made-up users: rare and slow, frequent and slow, rare and fast."""
    rng = random.Random(5)
    rows = []
    for kind, (times, charger, energy) in enumerate([(2, "Level 2", 10), (60, "Level 2", 10), (2, "Dc Fast Charger", 60)]):
        for user in range(20):
            rows += [(f"{kind}-{user}", charger, D(energy + rng.randint(0, 3)))] * times
    sessions = spark.createDataFrame(rows, "user_id string, charger_type string, energy_consumed_kwh decimal(8,2)")
    found = {(r.user_id[0], r.segment) for r in models.user_segments(sessions).collect()}
    assert len(found) == 3 and {s for _, s in found} == {1, 2, 3}
    assert models.user_segments(sessions.limit(0)).count() == 0
    assert {r.segment for r in models.user_segments(sessions.limit(2)).collect()} == {1}


def test_segments_of_given_users_are_close_to_the_best(spark, data_dir):
    users = jobs.user_segments(spark, f"{data_dir}/sf0.01").toPandas()
    habits = np.column_stack([np.log(users.sessions_count.astype(float)), users.median_energy_kwh.astype(float), users.fast_share.astype(float)])
    points = (habits - habits.mean(0)) / habits.std(0)

    def cost(groups):
        return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups))

    groups, rng, best = users.segment.to_numpy(), np.random.default_rng(1), math.inf
    for _ in range(30):  # plain k-means from random users
        centres = points[rng.choice(len(points), 3, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == g].mean(0) if (near == g).any() else centres[g] for g in range(3)])
        best = min(best, cost(near))
    assert cost(groups) <= 1.01 * best
    centres = np.array([points[groups == g].mean(0) for g in (1, 2, 3)])
    assert (((points[:, None] - centres) ** 2).sum(2).argmin(1) + 1 != groups).mean() <= 0.01
