"""Extract intake, CSV extracts, attribution, drift and early forecasts. Built rows are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from adyield.operators import quality, reports
from adyield.plans import forecasting, intake, modelling, reports_sql
from adyield.plans import reports as report_jobs
from adyield.sources.csv import write_csv
from adyield.sources.schemas import AD_EVENTS, AD_EXTRACT, JOB_LISTINGS
from adyield.sources.tables import read_table
from compare import duck, rows_match

T = datetime.datetime(2025, 1, 1)
JOBS = {
    "repeated_delivery_cost": report_jobs, "spend_by_listing_in_force": report_jobs,
    "feature_drift": report_jobs, "extract_intake": intake,
}


def rows_of(spark, schema, rows, **base):
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in schema) for r in rows], schema)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    got = getattr(JOBS[name], name)(spark, folder).collect()
    want = duck(folder).sql(getattr(reports_sql, f"{name.upper()}_SQL")).fetchall()
    assert rows_match(got, want) is None


def test_csv_extracts_give_the_same_models(spark, sf0001, tmp_path):
    columns = read_table(spark, sf0001, "ad_extract").columns
    write_csv(read_table(spark, sf0001, "ad_extract").select(*reversed(columns)), str(tmp_path / "ad_extract.csv"), header=True)
    for name in ("presplit_train", "presplit_test"):
        write_csv(read_table(spark, sf0001, name), str(tmp_path / f"{name}.csv"))
    for job in (modelling.glm_holdout, modelling.glm_presplit, intake.extract_intake):
        got, want = job(spark, str(tmp_path)).collect(), job(spark, sf0001).collect()
        assert rows_match(got, want) is None


def test_unusable_rows_are_quarantined_as_read(spark, tmp_path):
    rows = [{"applications": "1", "cpa": " 2e1 ", "visits": "3", "age": "NaN"}, {"applications": "12d", "cpa": "1e999", "visits": "3"}]
    accepted, rejected = intake.take_in(rows_of(spark, AD_EXTRACT, rows), str(tmp_path / "good"), str(tmp_path / "bad"))
    assert [(r.applications, r.cpa, r.age) for r in accepted.collect()] == [(1.0, 20.0, None)]
    assert [(r.applications, r.cpa, r.bad_columns) for r in rejected.collect()] == [("12d", "1e999", "applications, cpa")]
    with pytest.raises(FileExistsError):
        intake.take_in(rows_of(spark, AD_EXTRACT, rows), str(tmp_path / "new"), str(tmp_path / "bad"))
    assert not (tmp_path / "new").exists()


def test_boards_join_the_features(spark, sf001):
    base, boards = sorted(intake.board_feature_value(spark, sf001).collect())
    assert base.features == 2 and boards.features > 2 and base.test_rows == boards.test_rows


def test_event_counts_under_the_listing_in_force(spark):
    day = datetime.timedelta(1)
    listings = rows_of(spark, JOB_LISTINGS, [
        {"listing_id": 1, "state": "TX", "datecreatedclient": T}, {"listing_id": 2, "state": "OH", "datecreatedclient": T},
        {"listing_id": 3, "state": "NY", "datecreatedclient": T + 2 * day}, {"listing_id": 4, "state": "CA"},
    ], jobid="1", clientid="C", onetcode="15-1132.00")
    times = [T - day, T, T + day, T + 2 * day, None]
    log = rows_of(spark, AD_EVENTS, [{"timestamp": t} for t in times], jobid="1", clientid="C", medium="CPA", applicationspaid=1, bestcost=10000)
    got = {(r.listed, r.state, r.major_group): (r.events, r.spend) for r in reports.spend_by_listing_in_force(log, listings).collect()}
    assert got == {(False, None, None): (2, 2.0), (True, "OH", "15"): (2, 2.0), (True, "NY", "15"): (1, 1.0)}


def test_drift_of_equal_and_empty_sets(spark):
    some = spark.range(100).select((F.col("id") % 7).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    rows = {r.feature: r for r in quality.feature_drift(some, some, ["x", "y"]).collect()}
    assert (rows["x"].training_rows, rows["x"].distance) == (100, 0.0)
    assert (rows["y"].current_rows, rows["y"].distance, rows["y"].training_mean) == (0, None, None)
    moved = some.select((F.col("x") + 7).alias("x"))
    assert quality.feature_drift(some, moved, ["x"]).first().distance == 1.0


def test_first_days_of_an_ad(spark):
    times = [0, 6.9, 7, 29.9, 30]
    rows = [{"event_id": n, "timestamp": T + datetime.timedelta(t)} for n, t in enumerate(times)]
    log = rows_of(spark, AD_EVENTS, rows, jobid="1", clientid="C", medium="CPA", visitspaid=2, applicationspaid=1)
    r = forecasting.first_days(log).first()
    assert (r.started, r.visits_7d, r.applications_7d, r.applications_30d) == (T, 4, 2, 4)


def test_forecast_learns_from_earlier_ads_only(spark, sf001):
    rows = forecasting.early_ad_forecast(spark, sf001).collect()
    assert rows and all(r.raw_forecast is not None and r.forecast >= 0 for r in rows)
    assert {r.applications_30d is None for r in rows} == {True, False}
