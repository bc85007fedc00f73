"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a query over views named like the tables; tests compare the
Spark jobs with these results.
"""

from adyield.plans.features_sql import AD_FEATURE_EXTRACT_SQL, KEPT_EVENTS_SQL

# UTC calendar date of a timestamp column.
_DAY = "CAST(make_timestamp(epoch_us({c})) AS DATE)"

SOURCE_PERFORMANCE_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL})
SELECT source,
       count(DISTINCT (jobid, clientid))::BIGINT AS ads,
       count(*)::BIGINT AS events,
       sum(visitspaid)::BIGINT AS visits,
       sum(applicationspaid)::BIGINT AS applications,
       sum(billable_cost)::DOUBLE / 10000 AS spend,
       (sum(billable_cost)::DOUBLE / 10000) / nullif(sum(applicationspaid), 0)::DOUBLE AS cpa
FROM kept GROUP BY source
"""

CLIENT_PERFORMANCE_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL})
SELECT clientid,
       count(DISTINCT jobid)::BIGINT AS ads,
       count(*)::BIGINT AS events,
       count(DISTINCT source)::BIGINT AS sources,
       sum(visitspaid)::BIGINT AS visits,
       sum(applicationspaid)::BIGINT AS applications,
       sum(billable_cost)::DOUBLE / 10000 AS spend,
       (sum(billable_cost)::DOUBLE / 10000) / nullif(sum(applicationspaid), 0)::DOUBLE AS cpa
FROM kept GROUP BY clientid
"""

CLIENT_SOURCE_SPEND_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL}),
g AS (
  SELECT clientid, source, count(*)::BIGINT AS events,
         sum(visitspaid)::BIGINT AS visits,
         sum(applicationspaid)::BIGINT AS applications,
         sum(billable_cost)::DOUBLE / 10000 AS spend, sum(billable_cost) AS cost
  FROM kept GROUP BY clientid, source)
SELECT clientid, source, events, visits, applications, spend,
       spend / nullif(applications, 0)::DOUBLE AS cpa,
       cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY clientid), 0)::DOUBLE AS spend_share
FROM g
"""

MONTHLY_SOURCE_TREND_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL})
SELECT source, CAST(date_trunc('month', {_DAY.format(c='"timestamp"')}) AS DATE) AS month,
       count(*)::BIGINT AS events,
       sum(visitspaid)::BIGINT AS visits,
       sum(applicationspaid)::BIGINT AS applications,
       sum(billable_cost)::DOUBLE / 10000 AS spend,
       (sum(billable_cost)::DOUBLE / 10000) / nullif(sum(applicationspaid), 0)::DOUBLE AS cpa
FROM kept WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

DAILY_AD_ACTIVITY_SQL = f"""
SELECT jobid, clientid, {_DAY.format(c='"timestamp"')} AS day,
       count(*)::BIGINT AS events,
       sum(visitspaid)::BIGINT AS visits,
       sum(visitsorganic)::BIGINT AS visits_organic,
       sum(applicationspaid)::BIGINT AS applications,
       sum(applicationstotal)::BIGINT AS applications_total,
       sum(bestcost)::DOUBLE / 10000 AS cost
FROM ad_events
WHERE jobid IS NOT NULL AND jobid <> '' AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_SOURCE_VISITS_SQL = """
SELECT source, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS window_start,
       count(*)::BIGINT AS events,
       sum(visitspaid)::BIGINT AS visits,
       sum(applicationspaid)::BIGINT AS applications
FROM ad_events WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

WASTED_SPEND_ADS_SQL = """
SELECT * FROM (
  SELECT jobid, clientid, count(*)::BIGINT AS events,
         sum(applicationspaid)::BIGINT AS applications,
         sum(bestcost)::DOUBLE / 10000 AS cost
  FROM ad_events
  WHERE jobid IS NOT NULL AND jobid <> '' AND medium = 'CPA'
  GROUP BY jobid, clientid)
WHERE (applications IS NULL OR applications = 0) AND cost > 0
"""

_LATE = "(epoch_us(ingested_at) - epoch_us(\"timestamp\")) > 86400000000"

EVENT_VALIDATION_SQL = f"""
WITH c AS (
  SELECT count(*) AS "all",
         count(*) FILTER (WHERE jobid IS NULL) AS jobid_null,
         count(*) FILTER (WHERE jobid = '') AS jobid_empty,
         count(*) FILTER (WHERE clientid IS NULL) AS clientid_null,
         count(*) FILTER (WHERE source IS NULL) AS source_null,
         count(*) FILTER (WHERE medium IS NULL) AS medium_null,
         count(*) FILTER (WHERE medium <> 'CPA') AS medium_not_cpa,
         count(*) FILTER (WHERE visitspaid IS NULL OR applicationspaid IS NULL OR bestcost IS NULL) AS measure_null,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_null,
         count(*) FILTER (WHERE applicationspaid = 0 AND bestcost > 0) AS cost_without_application,
         count(*) FILTER (WHERE bestcost < 0) AS negative_cost,
         count(*) FILTER (WHERE {_LATE}) AS late
  FROM ad_events),
r AS (
  SELECT coalesce(sum(n), 0) AS event_id_repeated FROM (
    SELECT count(*) AS n FROM ad_events GROUP BY event_id) WHERE n > 1)
SELECT rule, rows::BIGINT AS rows FROM (
  UNPIVOT (SELECT * FROM c, r) ON COLUMNS(*) INTO NAME rule VALUE rows)
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT {_DAY.format(c='ingested_at')} AS ingest_day,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS null_time_rows,
       count(*) FILTER (WHERE {_LATE})::BIGINT AS late_rows,
       count(*) FILTER (WHERE ingested_at < "timestamp")::BIGINT AS early_rows,
       max(epoch_us(ingested_at) - epoch_us("timestamp")) / 3600000000.0 AS max_lateness_hours
FROM ad_events GROUP BY 1
"""

# Occupation code text before its first '.', hyphens removed.
_DETAIL = "regexp_replace(string_split_regex({c}, '\\.')[1], '-', '', 'g')"


def _number_prefix(c: str, pattern: str) -> str:
    head = f"trim(regexp_replace(string_split_regex({c}, '{pattern}')[1], '-', '', 'g'))"
    v = f"try_cast({head} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 99999.0 ELSE {v} END"


ONET_CODE_FORMS_SQL = f"""
SELECT onetcode, count(*)::BIGINT AS listing_rows,
       {_DETAIL.format(c='onetcode')} AS code_detail,
       {_number_prefix('onetcode', r'\d\d\d\d\.')} AS code_major,
       {_number_prefix('onetcode', r'\d.')} AS code_prefix
FROM job_listings GROUP BY onetcode
"""


def rank_sql(values_sql: str) -> str:
    """Frequency ranks of (column_name, value) rows: descending count, ties by value, NULL last."""
    return f"""
WITH v AS ({values_sql}),
c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM v GROUP BY column_name, value),
k AS (SELECT column_name, count(*) FILTER (WHERE value IS NOT NULL) AS k FROM c GROUP BY column_name)
SELECT c.column_name, c.value, c.rows,
       CASE WHEN c.value IS NULL THEN k.k
            ELSE row_number() OVER (PARTITION BY c.column_name, c.value IS NULL
                                    ORDER BY c.rows DESC, c.value) - 1 END::DOUBLE AS index
FROM c JOIN k USING (column_name)
"""


CATEGORY_INDEX_SQL = rank_sql(
    "SELECT 'state' AS column_name, state AS value FROM ad_extract "
    "UNION ALL SELECT 'city', city FROM ad_extract "
    f"UNION ALL SELECT 'onetcode', {_DETAIL.format(c='onetcode')} FROM ad_extract"
)

SOURCE_TERM_COUNTS_SQL = """
SELECT jobid, clientid, onetcode, term, count(*)::BIGINT AS count FROM (
  SELECT jobid, clientid, onetcode, unnest(regexp_split_to_array(lower(source), '\\s+')) AS term
  FROM ad_extract WHERE source IS NOT NULL)
WHERE term <> ''
GROUP BY ALL
"""


def _filled(c: str) -> str:
    v = f"try_cast({c} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 99999.0 ELSE {v} END"


LABEL_DISTRIBUTION_SQL = f"""
SELECT applications, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_filled('applications')} AS applications FROM ad_extract)
GROUP BY applications
"""

# Hash of seed and ad key, as bucket_hash computes it.
_AD_HASH = (
    "('0x' || substr(md5(concat_ws('|', '{seed}', coalesce('=' || jobid, '~'), "
    "coalesce('=' || clientid, '~'))), 1, 8))::BIGINT"
)

KEYED_SPLIT_SQL = f"""
SELECT jobid, clientid, onetcode,
       CASE WHEN {_AD_HASH.format(seed=42)} % 10000 < 3000 THEN 'test' ELSE 'train' END AS part
FROM ad_extract
"""

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(nan|inf|infinity)$"


def _parse_counts(table: str, column: str) -> str:
    t = f"trim({column})"
    ok = f"(regexp_matches({t}, '{_NUMBER}') OR regexp_matches(lower({t}), '{_SPECIAL}'))"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS null_rows, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {ok})::BIGINT AS unparsable_rows, "
        f"count(*) FILTER (WHERE regexp_matches(lower({t}), '^[+-]?nan$'))::BIGINT AS nan_rows "
        f"FROM {table}"
    )


_CHECKED = {
    "ad_extract": ("num_sources", "visits", "applications", "age", "cpa"),
    "spend_extract": ("spend", "age", "visitsorganic", "applicationspaid"),
    "presplit_train": ("_c0", "_c1", "_c2", "_c3"),
    "presplit_test": ("_c0", "_c1", "_c2", "_c3"),
}

EXTRACT_VALIDATION_SQL = "\nUNION ALL\n".join(
    _parse_counts(t, c) for t, cols in _CHECKED.items() for c in cols
)

_MODEL_NUMBERS = ("cpa", "age", "visits", "applications", "num_sources")

MODELLING_TABLE_SQL = f"""
WITH p AS (
  SELECT jobid, clientid, onetcode, state, city, {_DETAIL.format(c='onetcode')} AS onet_detail,
         {", ".join(f"{_filled(c)} AS {c}" for c in _MODEL_NUMBERS)}
  FROM ad_extract),
d AS ({rank_sql(
    "SELECT 'state' AS column_name, state AS value FROM ad_extract "
    "UNION ALL SELECT 'city', city FROM ad_extract "
    f"UNION ALL SELECT 'onet_detail', {_DETAIL.format(c='onetcode')} FROM ad_extract")})
SELECT p.jobid, p.clientid, p.onetcode, p.onet_detail, {", ".join(f"p.{c}" for c in _MODEL_NUMBERS)},
       s.index AS indexed_location, ci.index AS indexed_city, o.index AS indexed_onet
FROM p
LEFT JOIN d s ON s.column_name = 'state' AND s.value IS NOT DISTINCT FROM p.state
LEFT JOIN d ci ON ci.column_name = 'city' AND ci.value IS NOT DISTINCT FROM p.city
LEFT JOIN d o ON o.column_name = 'onet_detail' AND o.value IS NOT DISTINCT FROM p.onet_detail
"""

_DEDUPLICATED = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC,
      jobid DESC NULLS LAST, clientid DESC NULLS LAST, source DESC NULLS LAST, medium DESC NULLS LAST,
      visitspaid DESC NULLS LAST, visitsorganic DESC NULLS LAST, applicationspaid DESC NULLS LAST,
      applicationstotal DESC NULLS LAST, bestcost DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS n
  FROM ad_events)
WHERE n = 1
"""

_COST = "CASE WHEN applicationspaid = 0 THEN 0 ELSE bestcost END"


def _monthly_cost(events: str, count: str, cost: str) -> str:
    return f"""
SELECT clientid, date_trunc('month', {_DAY.format(c='"timestamp"')})::DATE AS month,
       count(*) AS {count}, coalesce(sum({_COST}), 0) AS {cost}
FROM ({events}) WHERE jobid != '' AND medium = 'CPA' GROUP BY ALL"""


REPEATED_DELIVERY_COST_SQL = f"""
WITH a AS ({_monthly_cost('FROM ad_events', 'deliveries', 'delivered_cost')}),
     b AS ({_monthly_cost(_DEDUPLICATED, 'events', 'cost')})
SELECT a.clientid, a.month, deliveries::BIGINT, coalesce(events, 0)::BIGINT, delivered_cost::BIGINT,
       coalesce(cost, 0)::BIGINT, (delivered_cost - coalesce(cost, 0))::BIGINT
FROM a LEFT JOIN b ON a.clientid IS NOT DISTINCT FROM b.clientid AND a.month IS NOT DISTINCT FROM b.month
"""

SPEND_BY_LISTING_IN_FORCE_SQL = f"""
WITH kept AS (
  SELECT row_number() OVER () AS n, *, {_COST} AS cost FROM ad_events WHERE jobid != '' AND medium = 'CPA'),
placed AS (
  SELECT k.n, arg_max(struct_pack(s := l.state, o := l.onetcode), (l.datecreatedclient, l.listing_id)) AS l
  FROM kept k JOIN job_listings l
    ON k.jobid = l.jobid AND k.clientid = l.clientid AND l.datecreatedclient <= k."timestamp"
  GROUP BY k.n)
SELECT p.n IS NOT NULL AS listed, p.l.s AS state,
       CASE WHEN regexp_matches(p.l.o, '^[0-9][0-9]-') THEN p.l.o[1:2] END AS major_group,
       count(*)::BIGINT, sum(visitspaid)::BIGINT, sum(applicationspaid)::BIGINT, sum(cost)::DOUBLE / 10000,
       sum(cost)::DOUBLE / 10000 / nullif(sum(applicationspaid), 0)
FROM kept LEFT JOIN placed p USING (n) GROUP BY ALL
"""


def _finite(column: str) -> str:
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"CASE WHEN regexp_full_match(trim({column}), '{number}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


EXTRACT_INTAKE_SQL = f"""
WITH typed AS (
  SELECT jobid, clientid, onetcode,
         {", ".join(f"{_finite(c)} AS {c}" for c in ("applications", "cpa", "visits", "age", "num_sources"))}
  FROM ad_extract)
SELECT *, concat_ws(', ', CASE WHEN applications IS NULL THEN 'applications' END,
                    CASE WHEN cpa IS NULL THEN 'cpa' END, CASE WHEN visits IS NULL THEN 'visits' END) AS bad_columns,
       bad_columns = '' AS accepted
FROM typed
"""


def _drift(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature,
       (SELECT count(v) FROM old_{feature})::BIGINT, (SELECT count(v) FROM new_{feature})::BIGINT,
       (SELECT avg(v) FROM old_{feature}), (SELECT avg(v) FROM new_{feature}),
       (SELECT max(abs(o / (SELECT count(v) FROM old_{feature}) - n / (SELECT count(v) FROM new_{feature}))) FROM (
          SELECT sum(count(*) FILTER (old)) OVER (ORDER BY v) AS o, sum(count(*) FILTER (NOT old)) OVER (ORDER BY v) AS n
          FROM (SELECT v, true AS old FROM old_{feature} UNION ALL SELECT v, false FROM new_{feature}) GROUP BY v))"""


_DRIFT_FEATURES = ("visits", "applications", "age", "cpa")
_DRIFT_SETS = ",\n".join(
    f"old_{f} AS (SELECT {_finite(f)} AS v FROM ad_extract WHERE v IS NOT NULL), "
    f"new_{f} AS (SELECT {f}::DOUBLE AS v FROM today WHERE isfinite({f}::DOUBLE))"
    for f in _DRIFT_FEATURES
)

FEATURE_DRIFT_SQL = (
    f"WITH today AS MATERIALIZED ({AD_FEATURE_EXTRACT_SQL}), {_DRIFT_SETS}" + " UNION ALL ".join(map(_drift, _DRIFT_FEATURES))
)
