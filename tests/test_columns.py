"""Hand-computed cases for the scalar rules."""

import math

from pyspark.sql import functions as F

from adyield.functions.columns import (
    billable_cost,
    clamp_count,
    onet_detail,
    onet_major,
    onet_prefix,
    parses_as_nan,
    parses_as_number,
)
from adyield.operators import prepare


def test_onet_code_forms(spark):
    codes = ["15-1132.00", "29-1141.03", "15-1132", "n/a", None]
    df = spark.createDataFrame([(c,) for c in codes], "onetcode string")
    rows = df.select(
        onet_detail("onetcode").alias("d"), onet_major("onetcode").alias("m"), onet_prefix("onetcode").alias("p")
    ).collect()
    assert [r.d for r in rows] == ["151132", "291141", "151132", "n/a", None]
    assert [r.m for r in rows] == [15.0, 29.0, 151132.0, 99999.0, 99999.0]
    assert [r.p for r in rows] == [99999.0] * 5


def test_clamp_rounds_half_away_and_keeps_null_and_nan(spark):
    vals = [2.4, 2.5, -0.3, -0.5, -7.8, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    out = [r[0] for r in df.select(clamp_count("p")).collect()]
    assert out[:5] == [2.0, 3.0, 0.0, 0.0, 0.0]
    assert out[5] is None
    assert math.isnan(out[6])


def test_billable_cost_zeroes_unapplied_and_keeps_null_condition(spark):
    df = spark.createDataFrame([(100, 0), (100, 2), (100, None), (None, 1)], "bestcost bigint, applicationspaid bigint")
    assert [r[0] for r in df.select(billable_cost()).collect()] == [0, 100, 100, None]


def test_frequency_index_ties_and_null(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "v string")
    out = prepare.index_categories(df, {"v": "i"}).collect()
    got = sorted((r.v or "", r.i) for r in out)
    assert got == [("", 3.0), ("a", 1.0), ("b", 2.0), ("z", 0.0), ("z", 0.0)]


def test_frequency_index_is_exact_text(spark):
    df = spark.createDataFrame([("NY",), ("ny",), (" NY",), ("NY",)], "v string")
    d = {r.value: r["index"] for r in prepare.frequency_ranks(df, ["v"]).collect()}
    assert d == {"NY": 0.0, " NY": 1.0, "ny": 2.0}


def test_source_terms_keep_commas(spark):
    df = spark.createDataFrame([("k", "Alpha, Big Board"), ("n", None)], "k string, source string")
    got = sorted((r.term, r["count"]) for r in prepare.source_terms(df, ["k"]).collect())
    assert got == [("alpha,", 1), ("big", 1), ("board", 1)]


def test_label_classes(spark):
    df = spark.createDataFrame([(1.0,), (149.0,)], "y double")
    assert prepare.label_classes(df, "y") == 150


def test_number_parsing_rule(spark):
    vals = ["1", " -2.5 ", "1.", ".5", "1e3", "1E-2", "NaN", "-inf", "Infinity", "", "n/a", "1.2.3", "e5", "0x10"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(parses_as_number("v").alias("ok"), parses_as_nan("v").alias("nan")).collect()
    assert [r.ok for r in rows] == [True] * 9 + [False] * 5
    assert [r.nan for r in rows] == [False] * 6 + [True] + [False] * 7


def test_keyed_part_is_stable_under_repartition(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("jobid"), F.lit("C1").alias("clientid"))
    a = {r.jobid: r.part for r in df.select("jobid", prepare.keyed_part(["jobid", "clientid"]).alias("part")).collect()}
    b = {
        r.jobid: r.part
        for r in df.repartition(7).orderBy(F.desc("jobid"))
        .select("jobid", prepare.keyed_part(["jobid", "clientid"]).alias("part"))
        .collect()
    }
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.25 <= share <= 0.35
