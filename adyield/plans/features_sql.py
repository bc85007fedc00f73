"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant is a query over views named like the tables (``ad_events``,
``job_listings``); tests compare the Spark jobs with these results.
"""

# Kept CPA events with their billable cost.
KEPT_EVENTS_SQL = """
SELECT *, CASE WHEN applicationspaid = 0 THEN 0 ELSE bestcost END AS billable_cost
FROM ad_events
WHERE jobid IS NOT NULL AND jobid <> '' AND medium = 'CPA'
"""

AD_EVENT_TOTALS_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL})
SELECT jobid, clientid,
       coalesce(string_agg(DISTINCT source, ', ' ORDER BY source), '') AS sources,
       count(DISTINCT source)::BIGINT AS num_sources,
       count(*)::BIGINT AS events,
       sum(visitspaid)::BIGINT AS visits,
       sum(visitsorganic)::BIGINT AS visits_organic,
       sum(applicationspaid)::BIGINT AS applications,
       sum(billable_cost)::BIGINT AS billable_cost,
       max(epoch_us("timestamp")) / 1e6 AS latest_epoch
FROM kept
GROUP BY jobid, clientid
"""

LISTING_GROUPS_SQL = """
SELECT jobid, clientid, onetcode,
       coalesce(string_agg(DISTINCT state, ', ' ORDER BY state), '') AS state,
       coalesce(string_agg(DISTINCT city, ', ' ORDER BY city), '') AS city,
       avg(epoch_us(datecreatedclient)) / 1e6 AS created_epoch,
       count(*)::BIGINT AS listing_rows
FROM job_listings
GROUP BY jobid, clientid, onetcode
"""

AD_FEATURE_EXTRACT_SQL = f"""
WITH ads AS ({AD_EVENT_TOTALS_SQL}),
groups AS ({LISTING_GROUPS_SQL}),
rows AS (
  SELECT a.jobid, a.clientid, g.onetcode, a.sources AS source, a.num_sources, g.state, g.city,
         a.visits, a.visits_organic AS visitsorganic, a.applications,
         (a.latest_epoch - g.created_epoch) / 86400 AS age,
         a.billable_cost::DOUBLE / 10000 AS spend,
         a.billable_cost::DOUBLE / nullif(a.applications, 0)::DOUBLE / 10000 AS cpa
  FROM ads a JOIN groups g ON a.jobid = g.jobid AND a.clientid = g.clientid
)
SELECT * FROM rows WHERE cpa IS NOT NULL AND cpa <> 0 AND NOT isnan(cpa)
"""

AD_FEATURES_SQL = f"""
SELECT source, num_sources, state, onetcode, visits, applications, age, cpa
FROM ({AD_FEATURE_EXTRACT_SQL})
"""

ADS_WITHOUT_LISTING_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL})
SELECT jobid, clientid, count(*)::BIGINT AS events,
       sum(applicationspaid)::BIGINT AS applications,
       sum(billable_cost)::BIGINT AS billable_cost
FROM kept k
WHERE NOT EXISTS (
  SELECT 1 FROM job_listings l WHERE l.jobid = k.jobid AND l.clientid = k.clientid)
GROUP BY jobid, clientid
"""

AD_CODE_FANOUT_SQL = """
SELECT * FROM (
  SELECT jobid, clientid,
         (count(DISTINCT onetcode) + max(CASE WHEN onetcode IS NULL THEN 1 ELSE 0 END))::BIGINT AS codes,
         count(DISTINCT state)::BIGINT AS states,
         count(*)::BIGINT AS listing_rows
  FROM job_listings GROUP BY jobid, clientid)
WHERE codes > 1 OR states > 1
"""

FEATURE_VALIDATION_SQL = f"""
WITH f AS ({AD_FEATURE_EXTRACT_SQL}),
n AS (SELECT jobid, clientid, count(*) AS c FROM f GROUP BY jobid, clientid)
SELECT count(*)::BIGINT AS feature_rows,
       count(*) FILTER (WHERE age < 0)::BIGINT AS negative_age,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE num_sources = 0)::BIGINT AS no_source,
       count(*) FILTER (WHERE state = '')::BIGINT AS empty_state,
       count(*) FILTER (WHERE onetcode IS NULL)::BIGINT AS null_code,
       (SELECT coalesce(sum(c), 0) FROM n WHERE c > 1)::BIGINT AS fanned_rows
FROM f
"""

OCCUPATION_PERFORMANCE_SQL = f"""
WITH f AS ({AD_FEATURE_EXTRACT_SQL})
SELECT CASE WHEN regexp_matches(onetcode, '^[0-9][0-9]-') THEN substr(onetcode, 1, 2) END AS major_group,
       count(*)::BIGINT AS feature_rows,
       sum(visits)::BIGINT AS visits,
       sum(applications)::BIGINT AS applications,
       sum(spend) AS spend,
       sum(spend) / nullif(sum(applications), 0)::DOUBLE AS cpa
FROM f GROUP BY 1
"""

TOP_ADS_PER_STATE_SQL = f"""
WITH f AS ({AD_FEATURE_EXTRACT_SQL}),
r AS (
  SELECT state, row_number() OVER (
           PARTITION BY state
           ORDER BY applications DESC, visits DESC, jobid ASC, clientid ASC, onetcode ASC NULLS FIRST
         )::BIGINT AS rank,
         jobid, clientid, onetcode, applications, visits, cpa
  FROM f)
SELECT * FROM r WHERE rank <= 10
"""
