"""Exact rounding, growth and label helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from evlens.functions.keys import name_key, python_name_key
from evlens.functions.metrics import (compound, growth_rate, percent_change, rounded_ratio,
                                      scaled_label, whole_percent)


def one(spark, expr, schema="a long, b long", row=(0, 0)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_half_rounds_away_from_zero_exactly(spark):
    # 23/160 is 14.375 % exactly; a double quotient would round to 14.37.
    assert one(spark, rounded_ratio("a", "b"), row=(23, 160)) == 14.38
    assert one(spark, rounded_ratio("a", "b"), row=(-23, 160)) == -14.38
    assert one(spark, rounded_ratio("a", "b", places=4), row=(1, 3)) == 33.3333


def test_zero_denominator_is_null(spark):
    assert one(spark, rounded_ratio("a", "b"), row=(5, 0)) is None
    assert one(spark, percent_change("a", "b"), row=(5, 0)) is None


def test_large_totals_stay_exact(spark):
    a, b = 4_611_686_018_427_387_903, 9_223_372_036_854_775_806
    assert one(spark, rounded_ratio("a", "b"), row=(a, b)) == 50.0


def test_percent_change_signs(spark):
    assert one(spark, percent_change("a", "b"), row=(150, 100)) == 50.0
    assert one(spark, percent_change("a", "b"), row=(50, 100)) == -50.0


def test_growth_rate_defined_only_for_positive_start(spark):
    assert one(spark, growth_rate("a", "b", 2), row=(0, 10)) is None
    assert one(spark, growth_rate("a", "b", 2), row=(10, -1)) is None
    g = one(spark, growth_rate("a", "b", 2), row=(100, 144))
    assert abs(g - 0.2) < 1e-12
    assert one(spark, whole_percent(growth_rate("a", "b", 2)), row=(100, 144)) == 20


def test_compound_overflow_is_null(spark):
    expr = compound(F.col("a"), growth_rate("b", "a", 1), 60)
    assert one(spark, expr, row=(10 ** 15, 1)) is None
    assert one(spark, compound(F.col("a"), F.lit(0.1), 2), row=(100, 0)) == 121


def test_scaled_label_plain_text(spark):
    assert one(spark, scaled_label("a", 1_000_000, " M"), row=(25_000_000, 0)) == "25.0 M"
    assert one(spark, scaled_label("a", 1000, " K"), row=(1250, 0)) == "1.3 K"
    assert one(spark, scaled_label("a", 1000, " K"), row=(1249, 0)) == "1.2 K"
    none = spark.createDataFrame([(None,)], "a long").select(scaled_label("a", 1000, " K"))
    assert none.first()[0] is None


def test_name_key_normalises_case_and_space(spark):
    df = spark.createDataFrame([("  ampère  motors ",), ("AMPÈRE   MOTORS",)], "m string")
    keys = {r[0] for r in df.select(name_key("m")).collect()}
    assert keys == {"AMPÈRE MOTORS"}
    assert python_name_key(" others ") == "OTHERS"

