from pyspark.sql import functions as F

from kwhouse.functions import standardize, title_case


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_standardize_examples(spark):
    values = [" long-distance TRAVELER ", "DC Fast Charger", "kestrel xr-9", "o'malley springs", None, "", "\tnew york "]
    assert _apply(spark, values, standardize) == [
        "Long-Distance Traveler",
        "Dc Fast Charger",
        "Kestrel Xr-9",
        "O'Malley Springs",
        None,
        "",
        "\tNew York",
    ]


def test_title_case_non_ascii_and_digits(spark):
    assert _apply(spark, ["élan ÉLAN 3RD", "saint-aubin-des-prés", "a  b", "ǆemal"], title_case) == [
        "Élan Élan 3rd",
        "Saint-Aubin-Des-Prés",
        "A  B",
        "Ǆemal",
    ]


def test_symbols_with_a_case_are_kept(spark):
    assert _apply(spark, ["ⅷab", "AⅧ ⓐBC", "xⒶy"], title_case) == ["ⅷAb", "AⅧ ⓐBc", "XⒶY"]


def test_standardize_is_idempotent(spark):
    values = [" long-distance TRAVELER ", "o'malley springs", "  x--y  z  ", "ÅSA-LIV 2b"]
    once = _apply(spark, values, standardize)
    assert _apply(spark, once, standardize) == once
