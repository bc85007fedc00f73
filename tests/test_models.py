"""Least squares against closed forms; laws of the holdouts, forest and searches."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.operators import prepare
from adyield.plans import modelling, modelling_sql
from adyield.sources.tables import read_table
from compare import duck, rows_match

CLOSED_FORMS = [
    "glm_coefficients", "glm_scoring", "ridge_path", "glm_presplit", "presplit_predictions",
    "glm_holdout", "glm_holdout_predictions", "glm_on_events", "spend_glm_holdout",
    "glm_tuned", "glm_tuned_leaderboard", "glm_feature_search",
]


@pytest.mark.parametrize("name", CLOSED_FORMS)
def test_least_squares_matches_closed_form(spark, sf001, name):
    got = getattr(modelling, name)(spark, sf001).collect()
    want = duck(sf001).sql(getattr(modelling_sql, f"{name.upper()}_SQL")).fetchall()
    assert rows_match(got, want, digits=6, rel=1e-6) is None


def test_glm_holdout_laws(spark, sf001):
    r = modelling.glm_holdout(spark, sf001).first()
    n = read_table(spark, sf001, "ad_extract").count()
    assert r.train_rows + r.test_rows == n
    assert 0.25 <= r.test_rows / n <= 0.35
    assert math.isclose(r.rmse, math.sqrt(r.mse))
    assert r.passed == (r.r2 > 0.75)


def test_holdout_is_repeatable(spark, sf0001):
    a = modelling.glm_holdout(spark, sf0001).first()
    b = modelling.glm_holdout(spark, sf0001).first()
    assert a == b


def test_split_keeps_ads_whole(spark, sf001):
    rows = modelling.model_inputs(modelling.feature_extract(spark, sf001))
    train, test = prepare.split_by_key(rows, ["jobid", "clientid"])
    both = train.select("jobid", "clientid").intersect(test.select("jobid", "clientid"))
    assert both.count() == 0
    assert train.count() + test.count() == rows.count()


def test_glm_on_events_laws(spark, sf001):
    r = modelling.glm_on_events(spark, sf001).first()
    assert r.train_rows + r.test_rows == modelling.feature_extract(spark, sf001).count()
    assert r.passed == (r.r2 > 0.75)


def test_forest_predictions_are_classes(spark, sf0001):
    out = modelling.forest_scoring(spark, sf0001)
    classes = prepare.label_classes(out, "applications")
    bad = out.filter((F.col("prediction") != F.floor("prediction")) | (F.col("prediction") < 0) | (F.col("prediction") >= classes))
    assert bad.count() == 0
    assert out.count() == read_table(spark, sf0001, "ad_extract").count()


def test_forest_holdout_laws(spark, sf001):
    r = modelling.forest_holdout(spark, sf001).first()
    n = read_table(spark, sf001, "ad_extract").count()
    assert r.train_rows + r.test_rows == n
    assert 0.25 <= r.test_rows / n <= 0.35
    assert r.classes == prepare.label_classes(modelling.prepared_ad_extract(read_table(spark, sf001, "ad_extract")), "applications")
    assert r.passed == (r.r2 > 0.7)


def test_model_comparison_shares_the_split(spark, sf0001):
    rows = {r.model: r for r in modelling.model_comparison(spark, sf0001).collect()}
    assert set(rows) == {"least_squares", "random_forest"}
    assert rows["least_squares"].test_rows == rows["random_forest"].test_rows


def test_poisson_mean_matches_label_mean(spark, sf001):
    r = modelling.poisson_glm(spark, sf001).first()
    df = modelling._spend_numbers(spark, sf001)
    mu = F.exp(F.lit(r.intercept) + F.lit(r.coef_spend) * F.col("spend") + F.lit(r.coef_visits) * F.col("visitsorganic"))
    m = df.agg(F.avg(mu).alias("mu"), F.avg("applicationspaid").alias("y")).first()
    assert math.isclose(m.mu, m.y, rel_tol=1e-4)


def test_gamma_matches_newton_solution(spark, sf0001):
    r = modelling.gamma_glm(spark, sf0001).first()
    pdf = modelling._spend_numbers(spark, sf0001).filter("applicationspaid > 0").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.spend, pdf.visitsorganic])
    y = pdf.applicationspaid.to_numpy()
    b = np.linalg.lstsq(x, np.log(y), rcond=None)[0]
    for _ in range(100):
        mu = np.exp(x @ b)
        grad = x.T @ (1 - y / mu)
        hess = (x * (y / mu)[:, None]).T @ x
        b = b - np.linalg.solve(hess, grad)
    assert r.rows == len(pdf)
    assert np.allclose([r.intercept, r.coef_spend, r.coef_visits], b, rtol=1e-4, atol=1e-6)


def test_ridge_penalty_shrinks(spark, sf001):
    df = modelling._spend_numbers(spark, sf001)
    v = df.agg(F.var_pop("spend").alias("s"), F.var_pop("visitsorganic").alias("v")).first()
    rows = sorted(modelling.ridge_path(spark, sf001).collect(), key=lambda r: r.reg_param)
    pen = [v.s * r.coef_spend**2 + v.v * r.coef_visits**2 for r in rows]
    assert all(a >= b - 1e-12 for a, b in zip(pen, pen[1:]))


def test_tuned_leaderboard_and_pick_agree(spark, sf0001):
    board = modelling.glm_tuned_leaderboard(spark, sf0001).collect()
    assert len(board) == 20
    assert {(r.feature_set, r.reg_param) for r in board} == {(k, p) for k in (1, 2, 3, 4) for p in modelling.REG_PARAMS}
    for r in board:
        assert r.mean_rmse > 0
        assert r.rank == 1 + sum(1 for o in board if o.mean_rmse < r.mean_rmse)
    pick = modelling.glm_tuned(spark, sf0001).first()
    best = min(board, key=lambda r: (r.mean_rmse, r.feature_set, r.reg_param))
    assert (pick.feature_set, pick.reg_param) == (best.feature_set, best.reg_param)


def test_glm_feature_search_ranks(spark, sf001):
    rows = modelling.glm_feature_search(spark, sf001).collect()
    assert sorted(r.feature_set for r in rows) == [1, 2, 3, 4]
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.mean_rmse < r.mean_rmse)
    assert max(rows, key=lambda r: r.mean_rmse).feature_set == 2


def test_forest_feature_search_grid(spark, sf0001):
    rows = modelling.forest_feature_search(spark, sf0001).collect()
    assert {(r.feature_set, r.max_bins) for r in rows} == {(k, b) for k in range(1, 7) for b in (316, 314, 318)}
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.mean_rmse < r.mean_rmse)


def test_label_distribution_laws(spark, sf001):
    from adyield.plans import reports

    rows = reports.label_distribution(spark, sf001).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0)
    assert sum(r.rows for r in rows) == read_table(spark, sf001, "ad_extract").count()


def test_family_search_agrees_with_feature_search(spark, sf001):
    plain = {r.feature_set: r.mean_rmse for r in modelling.glm_feature_search(spark, sf001).collect()}
    rows = modelling.glm_family_search(
        spark, sf001, family_links=[("gaussian", "identity"), ("poisson", "log")], reg_params=[0.0, 0.1], max_iters=[5, 10]
    ).collect()
    assert len(rows) == 2 * 2 * 2 * 4
    for r in rows:
        if (r.family, r.link, r.reg_param) == ("gaussian", "identity", 0.0):
            assert math.isclose(r.mean_rmse, plain[r.feature_set], rel_tol=1e-9)
    ok = [r for r in rows if r.mean_rmse is not None]
    for r in ok:
        assert r.rank == 1 + sum(1 for o in ok if o.mean_rmse < r.mean_rmse)


def test_forest_on_events_laws(spark, sf0001):
    r = modelling.forest_on_events(spark, sf0001).first()
    rows = modelling.feature_extract(spark, sf0001)
    assert r.train_rows + r.test_rows == rows.count()
    assert r.classes == prepare.label_classes(modelling.model_inputs(rows), "applications")
    assert r.passed == (r.r2 > 0.7)
