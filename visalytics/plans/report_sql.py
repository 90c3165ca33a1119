"""Reference SQL (DuckDB dialect) of reports, stated over the tables that they read.

The input tables are views under their own names, and so are the study tables
``membership``, ``rejections`` and ``requirements``, the ``fees`` table, the
``units`` of the map and their ``centroids``.  The tests compare the jobs with it.
"""

# Panel rows without any NULL, with the bloc's rule for the country.
_COMPLETE = """
SELECT p.*, r.waiver FROM rejections p
LEFT JOIN requirements r ON r.destination_iso3 = 'EU' AND r.nationality_iso3 = p.country_iso3
WHERE p.path IS NOT NULL AND p.year IS NOT NULL AND p.row_ord IS NOT NULL AND p.country IS NOT NULL
  AND p.applications IS NOT NULL AND p.issued IS NOT NULL AND p.issued_ltv IS NOT NULL AND p.not_issued IS NOT NULL
  AND p.rejection_rate IS NOT NULL AND p.country_iso3 IS NOT NULL AND p.continent IS NOT NULL AND p.region IS NOT NULL
"""

_BAND = "CASE WHEN rejection_rate < 0.1 THEN 1 WHEN rejection_rate < 0.2 THEN 2 WHEN rejection_rate < 0.3 THEN 3 WHEN rejection_rate < 0.4 THEN 4 WHEN rejection_rate < 0.5 THEN 5 WHEN rejection_rate >= 0.5 THEN 6 END"
_LABEL = "['<10%', '<20%', '<30%', '<40%', '<50%', '>50%', 'Visa-free entry', 'Schengen area', 'No data'][class]"

REGIONAL_REJECTION_BY_YEAR_SQL = f"""
WITH kept AS (SELECT * FROM ({_COMPLETE}) WHERE waiver IS DISTINCT FROM 1),
regions AS (SELECT year, region, avg(rejection_rate) AS region_mean FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY region_mean, region) AS region_rank FROM regions),
years AS (SELECT year, avg(rejection_rate) AS global_mean FROM kept GROUP BY year)
SELECT year, path, row_ord, country_iso3, region, rejection_rate, waiver, region_mean, global_mean, region_rank
FROM kept JOIN ranked USING (year, region) JOIN years USING (year)
"""

REGIONAL_REJECTION_SQL = f"""
SELECT path, row_ord, p.country, s.country_iso3, s.region, s.rejection_rate, waiver, region_mean, global_mean, region_rank
FROM ({REGIONAL_REJECTION_BY_YEAR_SQL}) s JOIN rejections p USING (path, row_ord) WHERE s.year = 2019
"""

REGION_RANKING_SQL = f"""
SELECT region, count(*) AS n_countries, any_value(region_mean) AS region_mean, median(rejection_rate) AS median_rate, any_value(region_rank) AS region_rank
FROM ({REGIONAL_REJECTION_SQL}) GROUP BY region
"""

RATE_BAND_COUNTS_SQL = f"""
WITH classed AS (SELECT year, CASE WHEN waiver = 1 THEN 7 ELSE {_BAND} END AS class FROM ({_COMPLETE}))
SELECT year, class, {_LABEL} AS label, count(*) AS n FROM classed GROUP BY ALL
"""

REJECTION_TREND_SQL = """
WITH rates AS (
  SELECT country_iso3, year, avg(rejection_rate) AS rate FROM rejections
  WHERE country_iso3 IS NOT NULL AND rejection_rate IS NOT NULL GROUP BY ALL
)
SELECT a.country_iso3, a.year, a.rate, b.rate AS prev_rate, a.rate - b.rate AS change
FROM rates a LEFT JOIN rates b ON b.country_iso3 = a.country_iso3 AND b.year = a.year - 1
"""

REJECTION_RATE_AUDIT_SQL = """
WITH computed AS (SELECT *, CASE WHEN applications <> 0 THEN not_issued / applications END AS computed_rate FROM rejections)
SELECT path, row_ord, year, country_iso3, rejection_rate, computed_rate,
  CASE WHEN computed_rate IS NULL OR rejection_rate IS NULL THEN 'not_computable'
       WHEN abs(computed_rate - rejection_rate) > 0.0005 THEN 'mismatch' ELSE 'ok' END AS status
FROM computed
"""

FEE_SUMMARY_BY_TARGET_SQL = """
SELECT target_iso3, count(*) AS rows, count(tourist_visa) AS priced, min(tourist_visa) AS min_fee, max(tourist_visa) AS max_fee,
  avg(tourist_visa) AS mean_fee, avg((tourist_visa = 0)::INT) AS free_share
FROM fees GROUP BY target_iso3
"""

# Fees of bloc members, with the bloc's rule for the source country; NULL matches NULL.
_BLOC_FEES = """
SELECT f.*, r.waiver FROM fees f
LEFT JOIN requirements r ON r.destination_iso3 = 'EU' AND r.nationality_iso3 IS NOT DISTINCT FROM f.source_iso3
WHERE f.target_iso3 IN (SELECT iso3_state FROM membership WHERE iso3_state IS NOT NULL)
"""

FEE_BY_WAIVER_STATUS_SQL = f"""
SELECT waiver, count(*) AS rows, count(tourist_visa) AS priced, avg(tourist_visa) AS mean_fee, min(tourist_visa) AS min_fee, max(tourist_visa) AS max_fee
FROM ({_BLOC_FEES}) GROUP BY waiver
"""

FEE_DISTRIBUTION_SQL = f"""
WITH first_rows AS (
  SELECT source_iso3, arg_min(struct_pack(fee := tourist_visa), line_id) AS f
  FROM ({_BLOC_FEES}) WHERE waiver IS DISTINCT FROM 1 GROUP BY source_iso3
)
SELECT 'all_pairs' AS scope, tourist_visa, count(*) AS n FROM ({_BLOC_FEES}) GROUP BY tourist_visa
UNION ALL SELECT 'first_per_source', f.fee, count(*) FROM first_rows GROUP BY f.fee
"""

_EDGES = "SELECT * FROM requirements WHERE destination_iso3 IS DISTINCT FROM 'TUV' AND nationality_iso3 IS DISTINCT FROM 'TUV'"

WAIVER_DEGREE_TABLE_SQL = f"""
WITH e AS ({_EDGES}),
granted AS (SELECT destination_iso3 AS c, CASE WHEN count(*) = count(waiver) THEN sum(waiver) END AS d FROM e GROUP BY 1),
received AS (SELECT nationality_iso3 AS c, CASE WHEN count(*) = count(waiver) THEN sum(waiver) END AS d FROM e GROUP BY 1)
SELECT g.c AS country_iso3, g.d AS outdegree, r.d AS indegree FROM granted g LEFT JOIN received r ON g.c IS NOT DISTINCT FROM r.c
"""

BLOC_DEGREE_BALANCE_SQL = f"""
SELECT *, indegree - outdegree AS balance, country_iso3 IS NOT DISTINCT FROM 'EU' AS is_focus,
  CASE WHEN country_iso3 = 'EU' THEN 'The EU receives ' || (indegree - outdegree)::BIGINT || ' more' || chr(10) || 'visa waivers than it provides.' END AS caption
FROM ({WAIVER_DEGREE_TABLE_SQL})
"""

RECIPROCITY_GAPS_SQL = """
SELECT a.destination_iso3 AS country_a, a.nationality_iso3 AS country_b, a.waiver AS a_waives_b, b.waiver AS b_waives_a
FROM requirements a JOIN requirements b ON b.destination_iso3 = a.nationality_iso3 AND b.nationality_iso3 = a.destination_iso3
WHERE a.destination_iso3 < a.nationality_iso3 AND a.waiver <> b.waiver
"""

COUNTRY_RECIPROCITY_SUMMARY_SQL = """
WITH e AS (
  SELECT a.destination_iso3 AS c, a.waiver AS own, b.waiver AS back FROM requirements a
  LEFT JOIN requirements b ON b.destination_iso3 = a.nationality_iso3 AND b.nationality_iso3 = a.destination_iso3
  WHERE a.destination_iso3 IS NOT NULL
)
SELECT c AS country_iso3, count(*) FILTER (own = 1) AS granted, count(*) FILTER (own = 1 AND back = 1) AS reciprocated,
  count(*) FILTER (own = 1 AND back = 0) AS refused, count(*) FILTER (own = 1 AND back IS NULL) AS unknown,
  CASE WHEN granted > 0 THEN reciprocated / granted END AS reciprocity_share
FROM e GROUP BY c
"""

BLOC_WAIVER_SHARE_BY_REGION_SQL = """
SELECT c.region, count(*) AS nationalities, count(*) FILTER (waiver = 1) AS waived, count(*) FILTER (waiver = 0) AS required,
  count(*) FILTER (waiver IS NULL) AS unknown, waived / nationalities AS waived_share
FROM requirements r LEFT JOIN countries c ON c.iso3c = r.nationality_iso3 WHERE destination_iso3 = 'EU' GROUP BY c.region
"""

WAIVER_MATRIX_BY_REGION_SQL = """
WITH regions AS (SELECT iso3c, region FROM countries WHERE iso3c <> 'EU' UNION ALL SELECT 'EU', 'Europe & Central Asia')
SELECT d.region AS destination_region, n.region AS nationality_region, count(*) AS pairs, count(*) FILTER (waiver = 1) AS waived,
  count(waiver) AS classified, CASE WHEN classified > 0 THEN waived / classified END AS waived_share
FROM requirements r LEFT JOIN regions d ON d.iso3c = r.destination_iso3 LEFT JOIN regions n ON n.iso3c = r.nationality_iso3 GROUP BY ALL
"""

PASSPORT_RANK_SQL = """
WITH p AS (
  SELECT nationality_iso3, count(*) FILTER (waiver = 1) AS visa_free, count(*) AS listed, count(*) FILTER (waiver IS NULL) AS unknown
  FROM requirements WHERE nationality_iso3 IS NOT NULL GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY visa_free DESC) AS rank FROM p
"""

MAP_UNITS_SQL = """
WITH variants(variant, kosovo) AS (VALUES ('rejection_map', 'XKX'), ('waiver_map', 'RKS')),
named AS (
  SELECT variant, name, CASE WHEN iso_a3_eh IN (SELECT iso3_state FROM membership WHERE iso3_state IS NOT NULL) THEN 'EU'
    WHEN sovereignt = 'Norway' THEN 'EU' WHEN sovereignt = 'Kosovo' THEN kosovo ELSE iso_a3_eh END AS unit
  FROM map_shapes, variants WHERE type IN ('Sovereign country', 'Country') AND name <> 'Greenland'
)
SELECT * FROM named WHERE unit IS NOT NULL
"""

REJECTION_MAP_CLASSES_SQL = f"""
WITH shown AS (SELECT DISTINCT unit FROM units WHERE variant = 'rejection_map'),
found AS (SELECT unit, rejection_rate, waiver FROM shown LEFT JOIN (SELECT * FROM ({_COMPLETE}) WHERE year = 2019) ON country_iso3 = unit),
classed AS (SELECT *, CASE WHEN waiver = 1 THEN 7 WHEN unit = 'EU' THEN 8 ELSE coalesce({_BAND}, 9) END AS class FROM found)
SELECT *, {_LABEL} AS label FROM classed
"""

WAIVER_MAP_STATUS_SQL = f"""
SELECT unit, waiver, CASE WHEN unit = 'EU' THEN 'EU' WHEN waiver = 1 THEN 'visa not required' ELSE 'visa required' END AS status
FROM (SELECT DISTINCT unit FROM units WHERE variant = 'waiver_map')
LEFT JOIN ({_EDGES}) ON destination_iso3 = 'EU' AND nationality_iso3 = unit
"""

BLOC_WAIVER_EDGES_SQL = f"""
SELECT 'EU' AS "from", nationality_iso3 AS "to", f.x AS from_x, f.y AS from_y, t.x AS to_x, t.y AS to_y
FROM ({_EDGES}) LEFT JOIN centroids f ON f.name = 'EU' LEFT JOIN centroids t ON t.name = nationality_iso3
WHERE destination_iso3 = 'EU' AND waiver = 1
"""

INDICATORS_WIDE_SQL = """
SELECT iso3c, max(value) FILTER (indicator = 'NY.GDP.PCAP.PP.CD') AS gdp_pp_pc, max(value) FILTER (indicator = 'SP.POP.TOTL') AS population_size
FROM dev_indicators WHERE year = 2019 AND indicator IN ('NY.GDP.PCAP.PP.CD', 'SP.POP.TOTL')
  AND iso3c IN (SELECT country_iso3 FROM rejections WHERE year = 2019 AND country_iso3 IS NOT NULL) GROUP BY iso3c
"""

VISA_COST_BY_INCOME_SQL = """
WITH m AS (SELECT DISTINCT iso3_state AS c FROM membership WHERE iso3_state IS NOT NULL),
pairs AS (
  SELECT source_iso3 AS s, target_iso3 AS t, avg(tourist_visa) AS fee FROM fees
  WHERE currency = 'EUR' AND tourist_visa IS NOT NULL AND source_iso3 <> target_iso3
    AND NOT (source_iso3 IN (FROM m) AND target_iso3 IN (FROM m)) GROUP BY ALL
), ruled AS (
  SELECT s, fee, EXISTS (FROM requirements r WHERE r.waiver = 1
    AND r.destination_iso3 = CASE WHEN t IN (FROM m) THEN 'EU' ELSE t END
    AND r.nationality_iso3 = CASE WHEN s IN (FROM m) THEN 'EU' ELSE s END) AS free FROM pairs
), costs AS (SELECT s, count(*) AS targets, count(*) FILTER (free) AS exempt, avg(fee) FILTER (NOT free) AS mean_fee FROM ruled GROUP BY s)
SELECT s AS source_iso3, targets, exempt, mean_fee, value AS gdp_pp_pc, CASE WHEN value > 0 THEN mean_fee / (value / 365) END AS income_days
FROM costs LEFT JOIN dev_indicators i ON i.iso3c = s AND i.year = 2019 AND i.indicator = 'NY.GDP.PCAP.PP.CD'
"""
