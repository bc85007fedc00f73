"""Rules that hand-built rows show best. All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from adyield.functions.columns import to_double
from adyield.operators import prepare, quality, reports, rollup
from adyield.plans import modelling
from adyield.plans.exports import write_split
from adyield.sources.schemas import AD_EVENTS
from adyield.sources.tables import read_table

T = datetime.datetime(2025, 1, 1)


def events(spark, rows):
    base = {"event_id": 1, "jobid": "1", "clientid": "C", "source": "a", "medium": "CPA", "visitspaid": 1, "visitsorganic": 0,
            "applicationspaid": 1, "applicationstotal": 1, "bestcost": 0, "timestamp": T, "ingested_at": T}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in AD_EVENTS) for r in rows], AD_EVENTS)


def test_refunds_that_cancel_spend_give_no_share(spark):
    log = events(spark, [{"source": "a", "bestcost": 1000}, {"source": "b", "bestcost": 2000}, {"source": "c", "bestcost": -3000}])
    assert {r.spend_share for r in reports.client_source_spend(log).collect()} == {None}


def test_number_text(spark):
    texts = ["12d", "3F", "0x1p3", "1.5", " 2e3 ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.x for r in df.orderBy("i").select(to_double("t").alias("x")).collect()] == [None, None, None, 1.5, 2000.0, None, None]


def test_latest_delivery_stays_whole(spark):
    later = T + datetime.timedelta(1)
    rows = [{"jobid": None}, {"jobid": "x", "source": None, "ingested_at": later}, {"jobid": "x", "source": "b", "ingested_at": later}, {"event_id": 2}, {"event_id": 2}]
    got = quality.deduplicated_events(events(spark, rows))
    assert {(r.event_id, r.jobid, r.source, r.ingested_at) for r in got.collect()} == {(1, "x", "b", later), (2, "1", "a", T)}
    assert got.count() == 2 and sorted(map(str, quality.deduplicated_events(got).collect())) == sorted(map(str, got.collect()))


def test_canonical_sources(spark):
    texts = ["Roster Oak", " ROSTER OAK\n", "Roster Oak?utm_source=feed", "?x", None]
    got = quality.source_normalisation(events(spark, [{"source": t} for t in texts + texts[:1]])).collect()
    assert {r.source: (r.canonical, r.events) for r in got} == {
        texts[0]: ("roster oak", 2), texts[1]: ("roster oak", 1), texts[2]: ("roster oak", 1), "?x": (None, 1), None: (None, 1)}


def test_split_writes_nothing_when_one_part_exists(spark, tmp_path):
    (tmp_path / "test").mkdir()
    df = spark.range(3).select(F.col("id").cast("string").alias("jobid"), F.lit("C").alias("clientid"))
    with pytest.raises(FileExistsError):
        write_split(df, ["jobid", "clientid"], str(tmp_path / "train"), str(tmp_path / "test"))
    assert not (tmp_path / "train").exists()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    from adyield.streaming import jobs

    spark.read.parquet(f"{sf0001}/ad_events.parquet").repartition(3).write.parquet(str(tmp_path / "ad_events.parquet"))
    got = jobs.stream_billable_events(spark, str(tmp_path))
    assert got.count() == jobs.stream_billable_events(spark, sf0001).count() > 0


def test_rmse_limit_of_the_gate(spark, sf001):
    table = modelling.prepared_ad_extract(read_table(spark, sf001, "ad_extract"))
    passed = [modelling.least_squares_holdout(table, "applications", ["cpa", "visits"], min_r2=-9.0, max_rmse=m).first().passed for m in (None, 1e9, 0.0)]
    assert passed == [True, True, False]


def test_sources_of_an_ad_are_summed_once(spark):
    log = events(spark, [{"source": "b", "visitspaid": 2}, {"source": "a"}, {"source": "b", "visitspaid": None}, {"source": None, "bestcost": 5}])
    got = rollup.rollup_ad_events(rollup.kept_cpa_events(log)).first()
    assert (got.sources, got.num_sources, got.events, got.visits, got.billable_cost) == ("a, b", 2, 4, 4, 5)


def test_terms_may_end_at_commas(spark):
    df = spark.createDataFrame([(1, "Alpha, beta alpha"), (2, None), (3, ", ,")], "id int, source string")
    plain = {tuple(r) for r in prepare.source_terms(df, ["id"]).collect()}
    assert plain == {(1, "alpha,", 1), (1, "beta", 1), (1, "alpha", 1), (3, ",", 2)}
    assert {tuple(r) for r in prepare.source_terms(df, ["id"], pattern=r"[\s,]+").collect()} == {(1, "alpha", 2), (1, "beta", 1)}
