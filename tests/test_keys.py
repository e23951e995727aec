from pyspark.sql import functions as F

from kwhouse.operators.keys import assign_keys_counted


def test_keys_are_dense_ordered_and_partition_independent(spark):
    base = spark.range(0, 500).select(
        (F.col("id") % 37).cast("string").alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("b")
    ).distinct()
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    one = assign_keys_counted(base.repartition(1), "k", order)
    many = assign_keys_counted(base.repartition(13), "k", order)
    assert one.rows == many.rows == base.count()
    rows_one = [tuple(r) for r in one.frame.orderBy("k").collect()]
    rows_many = [tuple(r) for r in many.frame.orderBy("k").collect()]
    assert rows_one == rows_many
    assert [r[0] for r in rows_one] == list(range(1, one.rows + 1))
    expected = sorted(((r.a, r.b) for r in base.collect()), key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert [(r[1], r[2]) for r in rows_one] == expected


def test_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "a string")
    keyed = assign_keys_counted(empty, "k", [F.col("a").asc()])
    assert keyed.rows == 0 and keyed.frame.count() == 0
    assert keyed.frame.columns == ["k", "a"]


def test_time_members_are_numbered_with_one_shuffle(spark):
    """The rows are dealt out in key order once, for distinct and numbering alike."""
    from kwhouse.operators.dimensions import SPECS
    from tests.conftest import staging_rows

    spec = SPECS["dim_time"]
    rows = staging_rows(spark, {}, {}, {"day_of_week": None}, {"day_of_week": "friday"})
    members = spec.members(rows, "etl").orderBy(*[F.col(c).asc_nulls_last() for c in spec.order])
    assert members._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.day_of_week for r in members.collect()] == ["friday", "monday", None]
