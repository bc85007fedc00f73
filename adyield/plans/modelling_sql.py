"""Reference SQL (DuckDB dialect) for the least-squares jobs, in closed form.

Least squares with intercept solves ``C b = c_xy`` over population
covariances, with ``b0 = mean(y) - b . mean(x)``; an L2 penalty ``L`` scales
the diagonal of ``C`` by ``1 + L / sd_y``. Small systems are solved by
Cramer's rule, so the SQL states the exact minimiser the Spark fit must reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from adyield.plans.features_sql import AD_FEATURE_EXTRACT_SQL, KEPT_EVENTS_SQL


def _filled(c: str) -> str:
    v = f"try_cast({c} AS DOUBLE)"
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 99999.0 ELSE {v} END)"


def _det(m) -> str:
    """Determinant of a small matrix of SQL expressions, by cofactor expansion."""
    if len(m) == 1:
        return f"({m[0][0]})"
    terms = []
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        sign = "+" if j % 2 == 0 else "-"
        terms.append(f"{sign}({m[0][j]})*{_det(minor)}")
    return "(" + "".join(terms) + ")"


def _solve(xs: Sequence[str], y: str, ridge: str | None = None) -> list[str]:
    """Expressions for the coefficients of ``xs`` over a relation with
    columns ``xs`` and ``y`` (aggregates; use inside a grouped SELECT),
    by Cramer's rule on the covariance equations."""
    k = len(xs)
    if not 1 <= k <= 5:
        raise ValueError("closed form provided for one to five features")

    def cov(a, b):
        return f"covar_pop({a}, {b})"

    scale = f"(1 + ({ridge}) / stddev_pop({y}))" if ridge else "1"
    a = [[cov(xs[i], xs[j]) if i != j else f"{cov(xs[i], xs[i])} * {scale}" for j in range(k)] for i in range(k)]
    rhs = [cov(xs[i], y) for i in range(k)]
    det = _det(a)
    return [
        f"{_det([[rhs[i] if c == j else a[i][c] for c in range(k)] for i in range(k)])} / {det}"
        for j in range(k)
    ]


def _fit(relation: str, xs: Sequence[str], y: str, ridge: str | None = None) -> str:
    coefs = _solve(xs, y, ridge)
    cols = ", ".join(f"{c} AS b_{x}" for c, x in zip(coefs, xs))
    means = ", ".join(f"avg({x}) AS m_{x}" for x in xs)
    return f"SELECT {cols}, avg({y}) AS m_y, {means}, count(*)::BIGINT AS n FROM {relation}"


def _intercept(xs: Sequence[str]) -> str:
    return "m_y - " + " - ".join(f"b_{x} * m_{x}" for x in xs)


_AD_INPUTS = (
    f"(SELECT jobid, clientid, onetcode, {_filled('cpa')} AS cpa, {_filled('visits')} AS visits, "
    f"{_filled('applications')} AS applications FROM ad_extract)"
)

GLM_COEFFICIENTS_SQL = f"""
WITH f AS ({_fit(_AD_INPUTS, ['cpa', 'visits'], 'applications')})
SELECT {_intercept(['cpa', 'visits'])} AS intercept, b_cpa AS coef_cpa, b_visits AS coef_visits, n AS rows
FROM f
"""

GLM_SCORING_SQL = f"""
WITH f AS ({_fit(_AD_INPUTS, ['cpa', 'visits'], 'applications')}),
p AS (
  SELECT d.jobid, d.clientid, d.onetcode, d.applications,
         ({_intercept(['cpa', 'visits'])}) + b_cpa * d.cpa + b_visits * d.visits AS raw_prediction
  FROM {_AD_INPUTS} d, f)
SELECT *, CASE WHEN round(raw_prediction) <= 0 THEN 0.0 ELSE round(raw_prediction) END AS prediction
FROM p
"""

_SPEND_INPUTS = (
    f"(SELECT {_filled('spend')} AS spend, {_filled('visitsorganic')} AS visitsorganic, "
    f"{_filled('applicationspaid')} AS applicationspaid FROM spend_extract)"
)

RIDGE_PATH_SQL = "\nUNION ALL\n".join(
    f"""SELECT {reg}::DOUBLE AS reg_param, {_intercept(['spend', 'visitsorganic'])} AS intercept,
       b_spend AS coef_spend, b_visitsorganic AS coef_visits
FROM ({_fit(_SPEND_INPUTS, ['spend', 'visitsorganic'], 'applicationspaid', str(reg))})"""
    for reg in (0.3, 0.5, 0.7, 0.8, 0.9)
)


def _presplit(table: str) -> str:
    return (
        f"(SELECT try_cast(_c0 AS DOUBLE) AS applications_paid, try_cast(_c1 AS DOUBLE) AS spend, "
        f"try_cast(_c2 AS DOUBLE) AS visits_organic, try_cast(_c3 AS DOUBLE) AS age FROM {table})"
    )


def _complete(table: str) -> str:
    cond = " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("applications_paid", "spend", "visits_organic", "age")
    )
    return f"(SELECT * FROM {_presplit(table)} WHERE {cond})"


_PRESPLIT_X = ["visits_organic", "age", "spend"]
_PRESPLIT_FIT = _fit(_complete("presplit_train"), _PRESPLIT_X, "applications_paid")
_PRESPLIT_PRED = f"({_intercept(_PRESPLIT_X)}) + b_visits_organic * t.visits_organic + b_age * t.age + b_spend * t.spend"

GLM_PRESPLIT_SQL = f"""
WITH f AS ({_PRESPLIT_FIT}),
p AS (SELECT t.applications_paid AS y, {_PRESPLIT_PRED} AS p FROM {_complete('presplit_test')} t, f)
SELECT {_intercept(_PRESPLIT_X)} AS intercept, b_visits_organic AS coef_visits_organic,
       b_age AS coef_age, b_spend AS coef_spend, n AS train_rows,
       (SELECT count(*) FROM p)::BIGINT AS test_rows,
       (SELECT avg((y - p) * (y - p)) FROM p) AS mse,
       (SELECT 1 - avg((y - p) * (y - p)) / var_pop(y) FROM p) AS r2
FROM f
"""

PRESPLIT_PREDICTIONS_SQL = f"""
WITH f AS ({_PRESPLIT_FIT})
SELECT t.applications_paid, t.spend, t.visits_organic, t.age,
       CASE WHEN t.spend IS NULL OR isnan(t.spend) OR t.visits_organic IS NULL OR isnan(t.visits_organic)
                 OR t.age IS NULL OR isnan(t.age) THEN NULL
            ELSE {_PRESPLIT_PRED} END AS prediction
FROM {_presplit('presplit_test')} t, f
"""

STREAM_BILLABLE_EVENTS_SQL = f"""
SELECT event_id, jobid, clientid, source, "timestamp", visitspaid, applicationspaid, billable_cost
FROM ({KEPT_EVENTS_SQL})
"""


# Train/test part of a row from the hash of seed 42 and its ad key.
_PART = (
    "CASE WHEN ('0x' || substr(md5(concat_ws('|', '42', coalesce('=' || jobid, '~'), "
    "coalesce('=' || clientid, '~'))), 1, 8))::BIGINT % 10000 < 3000 THEN 'test' ELSE 'train' END"
)


def _holdout_predictions(inputs: str, xs: Sequence[str] = ("cpa", "visits")) -> str:
    split = f"(SELECT *, {_PART} AS part FROM {inputs})"
    fit = _fit(f"(SELECT * FROM {split} WHERE part = 'train')", list(xs), "applications")
    raw = f"({_intercept(xs)}) + " + " + ".join(f"b_{x} * t.{x}" for x in xs)
    return f"""
WITH f AS ({fit})
SELECT t.jobid, t.clientid, t.onetcode, t.applications,
       CASE WHEN round({raw}) <= 0 THEN 0.0 ELSE round({raw}) END AS prediction,
       {", ".join(f"t.{x}" for x in xs)}
FROM {split} t, f WHERE t.part = 'test'
"""


def _holdout(inputs: str, xs: Sequence[str] = ("cpa", "visits")) -> str:
    split = f"(SELECT *, {_PART} AS part FROM {inputs})"
    return f"""
WITH p AS ({_holdout_predictions(inputs, xs)}),
m AS (SELECT count(*)::BIGINT AS test_rows,
             avg((applications - prediction) * (applications - prediction)) AS mse,
             avg(abs(applications - prediction)) AS mae,
             var_pop(applications) AS v FROM p)
SELECT (SELECT count(*) FROM {split} WHERE part = 'train')::BIGINT AS train_rows,
       test_rows, sqrt(mse) AS rmse, mse, mae, 1 - mse / v AS r2, coalesce(1 - mse / v > 0.75, false) AS passed
FROM m
"""


def _filled_extract_numbers(relation: str) -> str:
    return (
        f"(SELECT jobid, clientid, onetcode, {_filled('cpa')} AS cpa, {_filled('visits')} AS visits, "
        f"{_filled('applications')} AS applications FROM {relation})"
    )


GLM_HOLDOUT_PREDICTIONS_SQL = _holdout_predictions(_AD_INPUTS)
GLM_HOLDOUT_SQL = _holdout(_AD_INPUTS)
GLM_ON_EVENTS_SQL = _holdout(_filled_extract_numbers(f"({AD_FEATURE_EXTRACT_SQL})"))


def _spend_indexed_inputs() -> str:
    from adyield.plans.reports_sql import rank_sql

    dictionary = rank_sql(
        "SELECT 'state' AS column_name, state AS value FROM spend_extract "
        "UNION ALL SELECT 'city', city FROM spend_extract"
    )
    return f"""(
  WITH d AS ({dictionary})
  SELECT s.jobid, s.clientid, s.onetcode, {_filled('s.spend')} AS spend,
         {_filled('s.visitsorganic')} AS visits, {_filled('s.applicationspaid')} AS applications,
         l.index AS indexed_location, c.index AS indexed_city
  FROM spend_extract s
  LEFT JOIN d l ON l.column_name = 'state' AND l.value IS NOT DISTINCT FROM s.state
  LEFT JOIN d c ON c.column_name = 'city' AND c.value IS NOT DISTINCT FROM s.city)"""


SPEND_GLM_HOLDOUT_SQL = _holdout(
    _spend_indexed_inputs(), ("spend", "visits", "indexed_location", "indexed_city")
)


# Fold of a row (0..2) from the salted hash of its ad key.
_FOLD = (
    "('0x' || substr(md5(concat_ws('|', 'fold-42', coalesce('=' || jobid, '~'), "
    "coalesce('=' || clientid, '~'))), 1, 8))::BIGINT % 3"
)
# The spend-extract search: feature sets and L2 penalties.
_SPEND_SETS = {
    1: ("spend", "indexed_city", "visits"),
    2: ("spend", "visits"),
    3: ("spend", "visits", "indexed_location", "indexed_city"),
    4: ("spend", "visits", "indexed_location"),
}
_PENALTIES = (0.3, 0.5, 0.7, 0.8, 0.9)


def _linear(xs: Sequence[str], row: str) -> str:
    return f"({_intercept(xs)}) + " + " + ".join(f"b_{x} * {row}.{x}" for x in xs)


def _fold_scores() -> str:
    parts = []
    for k, xs in _SPEND_SETS.items():
        for reg in _PENALTIES:
            for f in range(3):
                fit = _fit(f"(SELECT * FROM base WHERE fold <> {f})", xs, "applications", str(reg))
                parts.append(
                    f"SELECT {k} AS feature_set, {reg}::DOUBLE AS reg_param, "
                    f"sqrt(avg((v.applications - ({_linear(xs, 'v')})) ** 2)) AS rmse "
                    f"FROM ({fit}) m, base v WHERE v.fold = {f}"
                )
    return "\nUNION ALL\n".join(parts)


_SEARCH_BASE = f"base AS (SELECT *, {_FOLD} AS fold FROM {_spend_indexed_inputs()})"

GLM_TUNED_LEADERBOARD_SQL = f"""
WITH {_SEARCH_BASE},
s AS ({_fold_scores()}),
b AS (SELECT feature_set, reg_param, avg(rmse) AS mean_rmse FROM s GROUP BY feature_set, reg_param)
SELECT feature_set::BIGINT AS feature_set, reg_param, mean_rmse,
       rank() OVER (ORDER BY mean_rmse)::BIGINT AS rank
FROM b
"""


def _refit_scores() -> str:
    parts = []
    for k, xs in _SPEND_SETS.items():
        for reg in _PENALTIES:
            fit = _fit("base", xs, "applications", str(reg))
            raw = _linear(xs, "t")
            parts.append(
                f"SELECT {k} AS feature_set, {reg}::DOUBLE AS reg_param, t.applications AS y, "
                f"CASE WHEN round({raw}) <= 0 THEN 0.0 ELSE round({raw}) END AS p "
                f"FROM ({fit}) m, base t WHERE {_PART.replace('jobid', 't.jobid').replace('clientid', 't.clientid')} = 'test'"
            )
    return "\nUNION ALL\n".join(parts)


GLM_TUNED_SQL = f"""
WITH {_SEARCH_BASE},
s AS ({_fold_scores()}),
b AS (SELECT feature_set, reg_param, avg(rmse) AS mean_rmse FROM s GROUP BY feature_set, reg_param),
best AS (SELECT feature_set, reg_param FROM b ORDER BY mean_rmse, feature_set, reg_param LIMIT 1),
r AS ({_refit_scores()}),
m AS (SELECT r.feature_set, r.reg_param, avg((y - p) * (y - p)) AS mse, var_pop(y) AS v
      FROM r JOIN best USING (feature_set, reg_param) GROUP BY r.feature_set, r.reg_param)
SELECT feature_set::BIGINT AS feature_set, reg_param, sqrt(mse) AS rmse, 1 - mse / v AS r2,
       coalesce(1 - mse / v > 0.75, false) AS passed
FROM m
"""


# The ad-extract search: unpenalised least squares over four feature sets, four folds.
_AD_SETS = {
    1: ("cpa", "visits"),
    2: ("cpa", "age"),
    3: ("cpa", "visits", "indexed_city", "indexed_location", "age"),
    4: ("cpa", "visits", "age", "indexed_location"),
}


def _ad_indexed_inputs() -> str:
    from adyield.plans.reports_sql import rank_sql

    dictionary = rank_sql(
        "SELECT 'state' AS column_name, state AS value FROM ad_extract "
        "UNION ALL SELECT 'city', city FROM ad_extract"
    )
    numbers = ", ".join(f"{_filled('a.' + c)} AS {c}" for c in ("cpa", "age", "visits", "applications", "num_sources"))
    return f"""(
  WITH d AS ({dictionary})
  SELECT a.jobid, a.clientid, a.onetcode, {numbers},
         l.index AS indexed_location, c.index AS indexed_city
  FROM ad_extract a
  LEFT JOIN d l ON l.column_name = 'state' AND l.value IS NOT DISTINCT FROM a.state
  LEFT JOIN d c ON c.column_name = 'city' AND c.value IS NOT DISTINCT FROM a.city)"""


def _ad_fold_scores() -> str:
    parts = []
    for k, xs in _AD_SETS.items():
        for f in range(4):
            fit = _fit(f"(SELECT * FROM base WHERE fold <> {f})", xs, "applications")
            parts.append(
                f"SELECT {k} AS feature_set, sqrt(avg((v.applications - ({_linear(xs, 'v')})) ** 2)) AS rmse "
                f"FROM ({fit}) m, base v WHERE v.fold = {f}"
            )
    return "\nUNION ALL\n".join(parts)


GLM_FEATURE_SEARCH_SQL = f"""
WITH base AS (SELECT *, {_FOLD.replace('% 3', '% 4')} AS fold FROM {_ad_indexed_inputs()}),
s AS ({_ad_fold_scores()}),
b AS (SELECT feature_set, avg(rmse) AS mean_rmse FROM s GROUP BY feature_set)
SELECT feature_set::BIGINT AS feature_set, mean_rmse, rank() OVER (ORDER BY mean_rmse)::BIGINT AS rank
FROM b
"""


EXPORT_SPLIT_SQL = f"""
SELECT jobid, clientid, spend, age, visitsorganic, applicationspaid, {_PART} AS part
FROM spend_extract
"""


def _export_indexed() -> str:
    from adyield.plans.reports_sql import rank_sql

    dictionary = rank_sql(
        "SELECT 'city' AS column_name, city AS value FROM spend_extract "
        "UNION ALL SELECT 'onetcode', onetcode FROM spend_extract"
    )
    part = _PART.replace("jobid", "s.jobid").replace("clientid", "s.clientid")
    return f"""
WITH d AS ({dictionary})
SELECT s.jobid, s.clientid, s.spend, s.age, s.visitsorganic, s.applicationspaid,
       c.index AS indexed_city, o.index AS indexed_onet, {part} AS part
FROM spend_extract s
LEFT JOIN d c ON c.column_name = 'city' AND c.value IS NOT DISTINCT FROM s.city
LEFT JOIN d o ON o.column_name = 'onetcode' AND o.value IS NOT DISTINCT FROM s.onetcode
"""


EXPORT_INDEXED_SQL = _export_indexed()
