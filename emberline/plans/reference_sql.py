"""DuckDB SQL stating what the jobs return, used as independent checks.

Each constant is one query over the input tables registered as views under
their own names (detections, boundaries, weather, gazetteer,
forecast_responses, landed_objects). County assignment here is brute force:
every position is tested against every candidate feature's edges, and the
nearest county is the least distance over all edges, so it shares no indexing
logic with the Spark jobs.
"""

from __future__ import annotations

# Shared CTEs -----------------------------------------------------------------

_FEEDS = "('VIIRS_NOAA20_NRT', 'VIIRS_NOAA21_NRT', 'VIIRS_SNPP_NRT')"

_OUTSIDE_BOX = """(
    (latitude IS NOT NULL AND NOT isnan(latitude) AND (latitude < 24.5 OR latitude > 49.4))
    OR (longitude IS NOT NULL AND NOT isnan(longitude) AND (longitude < -124.8 OR longitude > -66.9))
  )"""

_DETECTION_COLUMNS = """latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite,
  instrument, confidence, version, bright_ti5, frp, daynight, source, run_date"""

_CLEAN = """CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(bright_ti4) THEN bright_ti4 END AS bright_ti4,
    CASE WHEN isfinite(scan) THEN scan END AS scan,
    CASE WHEN isfinite(track) THEN track END AS track,
    acq_date, acq_time, satellite, instrument, confidence, version,
    CASE WHEN isfinite(bright_ti5) THEN bright_ti5 END AS bright_ti5,
    CASE WHEN isfinite(frp) THEN frp END AS frp,
    daynight, source, run_date"""

_FEATURES = """
feats AS (
  SELECT feature_no,
         coalesce(nullif(properties['GEOID'], ''), nullif(properties['geoid'], '')) AS geoid,
         geometry
  FROM boundaries
),
valid AS (
  SELECT * FROM feats
  WHERE geometry IS NOT NULL AND len(geometry) > 0 AND geoid IS NOT NULL
),
parts AS (SELECT feature_no, geoid, unnest(geometry) AS part FROM valid),
rings AS (SELECT feature_no, geoid, unnest(part) AS ring FROM parts),
raw_edges AS (
  SELECT feature_no, geoid,
         ring[i].x AS x1, ring[i].y AS y1,
         ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
  FROM rings, range(1, len(ring) + 1) t(i)
),
edges AS (
  SELECT * FROM raw_edges
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
    AND NOT (x1 = x2 AND y1 = y2)
),
boxes AS (
  SELECT feature_no, geoid,
         min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM edges GROUP BY feature_no, geoid
)"""

# Assignment of distinct finite positions of the relation `pos_src(longitude, latitude)`.
_ASSIGN = """
pts AS (
  SELECT DISTINCT longitude AS px, latitude AS py FROM pos_src
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
cand AS (
  SELECT p.px, p.py, b.feature_no, b.geoid
  FROM pts p JOIN boxes b
    ON p.px > b.minx AND p.px < b.maxx AND p.py > b.miny AND p.py < b.maxy
),
tests AS (
  SELECT c.px, c.py, c.feature_no, c.geoid,
         (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) AS o,
         e.x1, e.y1, e.x2, e.y2
  FROM cand c JOIN edges e USING (feature_no)
),
per_feature AS (
  SELECT px, py, feature_no, geoid,
         sum(CASE WHEN o = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND py BETWEEN least(y1, y2) AND greatest(y1, y2) THEN 1 ELSE 0 END) AS on_edge,
         sum(CASE WHEN (y1 > py) <> (y2 > py)
                   AND ((y2 > y1 AND o > 0) OR (y2 < y1 AND o < 0)) THEN 1 ELSE 0 END) AS crossings
  FROM tests GROUP BY px, py, feature_no, geoid
),
inside AS (
  SELECT px, py, min(geoid) AS geoid FROM per_feature
  WHERE on_edge = 0 AND crossings % 2 = 1
  GROUP BY px, py
),
outside AS (SELECT px, py FROM pts ANTI JOIN inside USING (px, py)),
dists_t AS (
  SELECT o.px, o.py, e.geoid, e.x1, e.y1, e.x2, e.y2,
         greatest(0.0, least(1.0,
           ((o.px - e.x1) * (e.x2 - e.x1) + (o.py - e.y1) * (e.y2 - e.y1))
           / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) AS t
  FROM outside o CROSS JOIN edges e
),
dists AS (
  SELECT px, py, geoid,
         sqrt(power(px - (x1 + t * (x2 - x1)), 2) + power(py - (y1 + t * (y2 - y1)), 2)) AS d
  FROM dists_t
),
nearest_d AS (SELECT px, py, min(d) AS distance FROM dists GROUP BY px, py),
nearest AS (
  SELECT n.px, n.py, min(x.geoid) AS geoid, n.distance
  FROM nearest_d n JOIN dists x USING (px, py)
  WHERE x.d <= n.distance + 1e-12
  GROUP BY n.px, n.py, n.distance
),
assignment AS (
  SELECT px, py, geoid, 'inside' AS kind, NULL::DOUBLE AS distance FROM inside
  UNION ALL
  SELECT px, py, geoid, 'fallback' AS kind, distance FROM nearest
)"""

_LANDED = f"""
landed AS (
  SELECT {_DETECTION_COLUMNS} FROM detections
  WHERE source IN {_FEEDS} AND NOT {_OUTSIDE_BOX}
),
clean_landed AS (SELECT {_CLEAN} FROM landed),
pos_src AS (SELECT longitude, latitude FROM clean_landed)"""

_ENRICHED = """
enriched AS (
  SELECT c.*, a.geoid AS county_geoid
  FROM clean_landed c LEFT JOIN assignment a ON c.longitude = a.px AND c.latitude = a.py
)"""

_QUALIFIED = """
qualified AS (
  SELECT DISTINCT county_geoid AS geoid, acq_date AS date, bright_ti4, confidence, frp, latitude, longitude
  FROM enriched
  WHERE confidence IN ('H', 'h', 'M', 'n')
    AND bright_ti4 IS NOT NULL AND frp IS NOT NULL AND acq_date IS NOT NULL
)"""

_FIRES = """
fires AS (
  SELECT geoid, date, count(*) AS num_fires, avg(bright_ti4) AS avg_bright, avg(frp) AS avg_frp
  FROM qualified GROUP BY geoid, date
)"""

_WEATHER = """
loadable AS (
  SELECT object_name, landed_at, lpad(geoid, 5, '0') AS geoid, county, state, lat, lon, date,
         temp_max_f, temp_min_f, rain_sum_in, wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s
  FROM weather
  WHERE object_name LIKE '%.csv' AND NOT regexp_matches(object_name, '(^|/)[._]')
),
wdistinct AS (
  SELECT DISTINCT geoid, county, state, lat, lon, date, temp_max_f, temp_min_f, rain_sum_in,
         wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s
  FROM loadable
)"""

_COMBINED = """
combined AS (
  SELECT w.date, w.geoid, w.temp_max_f, w.temp_min_f, w.rain_sum_in, w.wind_speed_max_mph,
         w.wind_gusts_max_mph, w.sunshine_duration_s, f.num_fires, f.avg_bright, f.avg_frp
  FROM wdistinct w LEFT JOIN fires f ON w.geoid = f.geoid AND w.date = f.date
),
ranges AS (
  SELECT min(temp_max_f) AS min_temp_max_f, min(wind_gusts_max_mph) AS min_wind_gusts_max_mph,
         min(sunshine_duration_s) AS min_sunshine_duration_s, min(coalesce(num_fires, 0)) AS min_num_fires,
         min(coalesce(avg_frp, 0)) AS min_avg_frp, min(coalesce(avg_bright, 0)) AS min_avg_bright,
         min(rain_sum_in) AS min_rain_sum_in, min(temp_min_f) AS min_temp_min_f,
         max(temp_max_f) AS max_temp_max_f, max(wind_gusts_max_mph) AS max_wind_gusts_max_mph,
         max(sunshine_duration_s) AS max_sunshine_duration_s, max(coalesce(num_fires, 0)) AS max_num_fires,
         max(coalesce(avg_frp, 0)) AS max_avg_frp, max(coalesce(avg_bright, 0)) AS max_avg_bright,
         max(rain_sum_in) AS max_rain_sum_in, max(temp_min_f) AS max_temp_min_f
  FROM combined
),
normalized AS (
  SELECT c.*,
    (temp_max_f - min_temp_max_f) / nullif(max_temp_max_f - min_temp_max_f, 0) AS n_temp_max,
    (wind_gusts_max_mph - min_wind_gusts_max_mph) / nullif(max_wind_gusts_max_mph - min_wind_gusts_max_mph, 0) AS n_wind_gust,
    (sunshine_duration_s - min_sunshine_duration_s) / nullif(max_sunshine_duration_s - min_sunshine_duration_s, 0) AS n_sunshine,
    (coalesce(num_fires, 0) - min_num_fires) / nullif(max_num_fires - min_num_fires, 0) AS n_fires,
    (coalesce(avg_frp, 0) - min_avg_frp) / nullif(max_avg_frp - min_avg_frp, 0) AS n_frp,
    (coalesce(avg_bright, 0) - min_avg_bright) / nullif(max_avg_bright - min_avg_bright, 0) AS n_bright,
    (rain_sum_in - min_rain_sum_in) / nullif(max_rain_sum_in - min_rain_sum_in, 0) AS n_rain,
    (temp_min_f - min_temp_min_f) / nullif(max_temp_min_f - min_temp_min_f, 0) AS n_temp_min
  FROM combined c CROSS JOIN ranges
),
report AS (
  SELECT date, geoid, temp_max_f, temp_min_f, rain_sum_in, wind_speed_max_mph, wind_gusts_max_mph,
         sunshine_duration_s, num_fires, avg_bright, avg_frp,
         CASE WHEN num_fires IS NULL OR avg_bright IS NULL OR avg_frp IS NULL THEN NULL
              ELSE round(0.20 * n_temp_max + 0.20 * n_wind_gust + 0.10 * n_sunshine + 0.10 * n_fires
                         + 0.05 * n_frp + 0.05 * n_bright - 0.20 * n_rain - 0.10 * n_temp_min, 4)
         END AS risk_index
  FROM normalized
)"""

_COUNTIES = """
counties AS (
  SELECT GEOID AS geoid, NAME AS name, USPS AS state, round(INTPTLAT, 4) AS lat, round(INTPTLONG, 4) AS lon
  FROM gazetteer
  WHERE USPS IS NULL OR USPS NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'MP', 'AS')
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_FIRE_CHAIN = (_FEATURES, _LANDED, _ASSIGN, _ENRICHED, _QUALIFIED, _FIRES)
_REPORT_CHAIN = _FIRE_CHAIN + (_WEATHER, _COMBINED)

# Queries ---------------------------------------------------------------------

BOUNDARY_CATALOG_SQL = _with(_FEATURES) + """
SELECT feature_no, geoid, len(geometry)::INT AS n_parts,
       list_sum([len(p) FOR p IN geometry])::INT AS n_rings,
       len(flatten(flatten(geometry)))::BIGINT AS n_vertices,
       list_min([v.x FOR v IN flatten(flatten(geometry))]) AS min_x,
       list_min([v.y FOR v IN flatten(flatten(geometry))]) AS min_y,
       list_max([v.x FOR v IN flatten(flatten(geometry))]) AS max_x,
       list_max([v.y FOR v IN flatten(flatten(geometry))]) AS max_y
FROM valid
"""

BOUNDARY_REJECTS_SQL = _with(_FEATURES) + """
SELECT feature_no,
       CASE WHEN geometry IS NULL OR len(geometry) = 0 THEN 'empty_geometry' ELSE 'no_id' END AS reason
FROM feats
WHERE geometry IS NULL OR len(geometry) = 0 OR geoid IS NULL
"""

_ALL_POSITIONS = f"""
clean_all AS (SELECT {_CLEAN} FROM detections),
pos_src AS (SELECT longitude, latitude FROM clean_all)"""

POINT_IN_POLYGON_SQL = _with(_FEATURES, _ALL_POSITIONS, _ASSIGN) + """
SELECT px AS longitude, py AS latitude, geoid FROM inside
"""

NEAREST_COUNTY_SQL = _with(_FEATURES, _ALL_POSITIONS, _ASSIGN) + """
SELECT px AS longitude, py AS latitude, geoid, distance FROM nearest
"""

ASSIGN_COUNTY_SQL = _with(_FEATURES, _ALL_POSITIONS, _ASSIGN) + """
SELECT c.*, a.geoid AS county_geoid
FROM clean_all c LEFT JOIN assignment a ON c.longitude = a.px AND c.latitude = a.py
"""

ASSIGNMENT_AUDIT_SQL = _with(_FEATURES, _ALL_POSITIONS, _ASSIGN) + """
SELECT c.run_date, count(*) AS rows,
       count(*) FILTER (WHERE c.longitude IS NULL OR c.latitude IS NULL) AS no_position,
       count(*) FILTER (WHERE a.kind = 'inside') AS inside,
       count(*) FILTER (WHERE a.kind = 'fallback') AS fallback,
       max(a.distance) FILTER (WHERE a.kind = 'fallback') AS max_fallback_distance
FROM clean_all c LEFT JOIN assignment a ON c.longitude = a.px AND c.latitude = a.py
GROUP BY c.run_date
"""

DETECTION_ENRICHMENT_SQL = _with(_FEATURES, _LANDED, _ASSIGN, _ENRICHED) + "SELECT * FROM enriched\n"

NEW_FIRE_ALERTS_SQL = _with(_FEATURES, _LANDED, _ASSIGN, _ENRICHED) + """, seen AS (
  SELECT DISTINCT county_geoid AS geoid, run_date, acq_date, bright_ti4, confidence, frp, latitude, longitude
  FROM enriched
  WHERE confidence IN ('H', 'h', 'M', 'n') AND county_geoid IS NOT NULL
    AND bright_ti4 IS NOT NULL AND frp IS NOT NULL AND acq_date IS NOT NULL
),
days AS (
  SELECT geoid, run_date, count(*) AS detections, max(frp) AS max_frp, max(acq_date) AS last_date
  FROM seen GROUP BY geoid, run_date
)
SELECT d.geoid, d.run_date, d.detections, d.max_frp, d.last_date,
       (SELECT max(e.run_date) FROM days e WHERE e.geoid = d.geoid AND e.run_date < d.run_date) AS quiet_since
FROM days d
WHERE NOT EXISTS (
  SELECT 1 FROM days e WHERE e.geoid = d.geoid AND e.run_date < d.run_date AND e.run_date >= d.run_date - 7
)
"""

QUALIFIED_DETECTIONS_SQL = _with(_FEATURES, _LANDED, _ASSIGN, _ENRICHED, _QUALIFIED) + "SELECT * FROM qualified\n"

COUNTY_DAY_FIRES_SQL = _with(*_FIRE_CHAIN) + "SELECT * FROM fires\n"

WEATHER_DISTINCT_SQL = _with(_WEATHER) + "SELECT * FROM wdistinct\n"

WEATHER_FIRE_JOIN_SQL = _with(*_REPORT_CHAIN) + "SELECT * FROM combined\n"

FEATURE_RANGES_SQL = _with(*_REPORT_CHAIN) + "SELECT * FROM ranges\n"

NORMALIZED_FEATURES_SQL = _with(*_REPORT_CHAIN) + """
SELECT date, geoid, temp_max_f, temp_min_f, rain_sum_in, wind_speed_max_mph, wind_gusts_max_mph,
       sunshine_duration_s, num_fires, avg_bright, avg_frp, n_temp_max, n_wind_gust, n_sunshine,
       n_fires, n_frp, n_bright, n_rain, n_temp_min
FROM normalized
"""

RISK_REPORT_SQL = _with(*_REPORT_CHAIN) + "SELECT * FROM report\n"

RISK_FOR_LATEST_DAY_SQL = _with(*_REPORT_CHAIN) + """
SELECT * FROM report WHERE date = (SELECT max(date) FROM loadable)
"""

TOP_RISK_COUNTIES_SQL = _with(*_REPORT_CHAIN) + """
, best AS (SELECT date, geoid, max(risk_index) AS risk_index FROM report WHERE risk_index IS NOT NULL GROUP BY date, geoid),
ranked AS (SELECT date, row_number() OVER (PARTITION BY date ORDER BY risk_index DESC, geoid ASC)::INT AS rank, geoid, risk_index FROM best)
SELECT * FROM ranked WHERE rank <= 10
"""

STATE_DAY_RISK_SQL = _with(*(_REPORT_CHAIN + (_COUNTIES,))) + """
SELECT c.state, r.date, count(DISTINCT r.geoid) AS counties,
       count(DISTINCT r.geoid) FILTER (WHERE r.risk_index IS NOT NULL) AS scored_counties,
       max(r.risk_index) AS max_risk, avg(r.risk_index) AS mean_risk
FROM report r LEFT JOIN counties c ON r.geoid = c.geoid
GROUP BY c.state, r.date
"""

COUNTY_FIRE_SEASON_SQL = _with(*_FIRE_CHAIN) + """
, daily AS (SELECT geoid, date, count(*) AS n FROM qualified WHERE geoid IS NOT NULL GROUP BY geoid, date),
peak AS (SELECT geoid, date AS peak_date, n AS peak_detections,
                row_number() OVER (PARTITION BY geoid ORDER BY n DESC, date ASC) AS r FROM daily)
SELECT d.geoid, sum(d.n)::BIGINT AS detections, count(*) AS fire_days, min(d.date) AS first_date,
       max(d.date) AS last_date, any_value(p.peak_date) AS peak_date, any_value(p.peak_detections) AS peak_detections
FROM daily d JOIN peak p ON d.geoid = p.geoid AND p.r = 1
GROUP BY d.geoid
"""

STATE_WEEK_FIRES_SQL = _with(*_FIRE_CHAIN) + """
SELECT g.USPS AS state, date_trunc('week', q.date)::DATE AS week_start, count(*) AS detections,
       count(DISTINCT q.geoid) AS counties, avg(q.frp) AS mean_frp
FROM qualified q LEFT JOIN gazetteer g ON g.GEOID = q.geoid
WHERE q.geoid IS NOT NULL
GROUP BY g.USPS, date_trunc('week', q.date)::DATE
"""

UNMATCHED_FIRE_DAYS_SQL = _with(*(_FIRE_CHAIN + (_WEATHER,))) + """
SELECT f.geoid, f.date, f.num_fires, f.avg_bright, f.avg_frp
FROM fires f
WHERE f.geoid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wdistinct w WHERE w.geoid = f.geoid AND w.date = f.date)
"""

DETECTION_LANDING_SQL = f"""
SELECT {_DETECTION_COLUMNS} FROM detections
WHERE source IN {_FEEDS} AND NOT {_OUTSIDE_BOX}
"""

DETECTION_BBOX_REJECTS_SQL = f"""
SELECT {_DETECTION_COLUMNS} FROM detections WHERE {_OUTSIDE_BOX}
"""

FEED_DAILY_VOLUME_SQL = f"""
WITH counted AS (
  SELECT {_DETECTION_COLUMNS}, count(*) AS n FROM detections GROUP BY ALL
),
flagged AS (
  SELECT *, source IN {_FEEDS} AND NOT {_OUTSIDE_BOX} AS is_landed FROM counted
)
SELECT run_date, source, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) FILTER (WHERE is_landed), 0)::BIGINT AS landed_rows,
       coalesce(sum(n) FILTER (WHERE is_landed AND confidence IN ('H', 'h', 'M', 'n')
            AND isfinite(bright_ti4) AND isfinite(frp) AND acq_date IS NOT NULL), 0)::BIGINT AS qualified_rows
FROM flagged GROUP BY run_date, source
"""

LATE_DETECTIONS_SQL = f"""
SELECT run_date, acq_date, (run_date - acq_date)::INT AS days_late, count(*) AS late_rows
FROM detections
WHERE source IN {_FEEDS} AND NOT {_OUTSIDE_BOX}
  AND acq_date IS NOT NULL AND run_date > acq_date
GROUP BY run_date, acq_date
"""

DETECTION_INGEST_STATUS_SQL = f"""
WITH days AS (
  SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM detections
),
manifest AS (
  SELECT d.run_date, f.source, strftime(d.run_date, '%Y-%m-%d') || '/' || f.source || '-raw.csv' AS name
  FROM days d CROSS JOIN (SELECT unnest(['VIIRS_NOAA20_NRT', 'VIIRS_NOAA21_NRT', 'VIIRS_SNPP_NRT']) AS source) f
),
landed AS (SELECT DISTINCT name FROM landed_objects WHERE bucket = 'fw-landing-detections'),
marked AS (
  SELECT m.run_date, m.source, l.name IS NOT NULL AS ok
  FROM manifest m LEFT JOIN landed l ON m.name = l.name
)
SELECT run_date, (count(*) FILTER (WHERE ok))::INT AS n_ok, (3 - count(*) FILTER (WHERE ok))::INT AS n_failed,
       coalesce(list_sort(list(source) FILTER (WHERE NOT ok)), []) AS failed_sources,
       (CASE WHEN count(*) FILTER (WHERE ok) = 3 THEN 200 WHEN count(*) FILTER (WHERE ok) > 0 THEN 207 ELSE 500 END)::INT AS status
FROM marked GROUP BY run_date
"""

COUNTY_DIMENSION_SQL = _with(_COUNTIES) + "SELECT * FROM counties\n"

CONFLICTING_FORECASTS_SQL = _with(_WEATHER) + """
SELECT geoid, date, count(*) AS versions, max(temp_max_f) - min(temp_max_f) AS temp_max_spread
FROM wdistinct WHERE date IS NOT NULL
GROUP BY geoid, date HAVING count(*) >= 2
"""

COVERAGE_GAPS_SQL = _with(_WEATHER, _COUNTIES) + """
, days AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM loadable WHERE date IS NOT NULL
),
grid AS (SELECT c.geoid, d.date FROM counties c CROSS JOIN days d)
SELECT g.geoid, g.date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM loadable l WHERE l.geoid = g.geoid AND l.date = g.date)
"""

_FORECAST_ROWS = """
batches AS (
  SELECT *, ((pos - 1) // 100 + 1)::INT AS batch_no, ((pos - 1) % 100)::INT AS k
  FROM (SELECT *, row_number() OVER (ORDER BY geoid, name, state, lat, lon) AS pos FROM counties)
),
responses AS (SELECT DISTINCT * FROM forecast_responses),
usable AS (
  SELECT run_date, batch_no, fetched_at, body,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON ELSE json_array(body::JSON) END AS locs
  FROM responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) IN ('ARRAY', 'OBJECT')
),
latest AS (
  SELECT run_date, batch_no, arg_max(locs, (fetched_at, body)) AS locs
  FROM usable GROUP BY run_date, batch_no
),
located AS (
  SELECT run_date, batch_no, (i - 1)::INT AS k, json_extract(locs, '$[' || (i - 1) || ']') AS loc
  FROM latest, range(1, json_array_length(locs)::BIGINT + 1) t(i)
),
forecast_rows AS (
  SELECT l.run_date, b.geoid, b.name AS county, b.state, b.lat, b.lon,
         TRY_CAST(json_extract_string(l.loc, '$.daily.time[0]') AS DATE) AS date,
         TRY_CAST(json_extract(l.loc, '$.daily.temperature_2m_max[0]') AS DOUBLE) AS temp_max_f,
         TRY_CAST(json_extract(l.loc, '$.daily.temperature_2m_min[0]') AS DOUBLE) AS temp_min_f,
         TRY_CAST(json_extract(l.loc, '$.daily.rain_sum[0]') AS DOUBLE) AS rain_sum_in,
         TRY_CAST(json_extract(l.loc, '$.daily.wind_speed_10m_max[0]') AS DOUBLE) AS wind_speed_max_mph,
         TRY_CAST(json_extract(l.loc, '$.daily.wind_gusts_10m_max[0]') AS DOUBLE) AS wind_gusts_max_mph,
         TRY_CAST(json_extract(l.loc, '$.daily.sunshine_duration[0]') AS DOUBLE) AS sunshine_duration_s
  FROM located l JOIN batches b ON l.batch_no = b.batch_no AND l.k = b.k
)"""

WEATHER_FORECAST_INGEST_SQL = _with(_COUNTIES, _FORECAST_ROWS) + "SELECT * FROM forecast_rows\n"

WEATHER_INGEST_STATUS_SQL = _with(_COUNTIES, _FORECAST_ROWS) + """
, n AS (SELECT count(DISTINCT batch_no) AS n_batches FROM batches),
ok AS (
  SELECT run_date, count(DISTINCT batch_no) AS n_ok FROM usable
  WHERE batch_no IN (SELECT batch_no FROM batches) GROUP BY run_date
),
made AS (SELECT run_date, count(*) AS n_rows FROM forecast_rows GROUP BY run_date),
days AS (SELECT DISTINCT run_date FROM forecast_responses)
SELECT d.run_date, n.n_batches::INT AS n_batches, coalesce(ok.n_ok, 0)::INT AS n_ok,
       (n.n_batches - coalesce(ok.n_ok, 0))::INT AS n_failed, coalesce(made.n_rows, 0)::BIGINT AS n_rows,
       (CASE WHEN n.n_batches = 0 OR coalesce(ok.n_ok, 0) = 0 THEN 500
             WHEN n.n_batches - coalesce(ok.n_ok, 0) > 0 THEN 207 ELSE 200 END)::INT AS status
FROM days d CROSS JOIN n LEFT JOIN ok USING (run_date) LEFT JOIN made USING (run_date)
"""

FORECAST_REQUESTS_SQL = _with(_COUNTIES, _FORECAST_ROWS) + """
SELECT batch_no, 'counties ' || min(pos) || '–' || max(pos) AS label, count(*)::INT AS n_counties,
       list(lat ORDER BY pos) AS latitude, list(lon ORDER BY pos) AS longitude,
       ['temperature_2m_max', 'temperature_2m_min', 'rain_sum', 'wind_speed_10m_max', 'wind_gusts_10m_max', 'sunshine_duration'] AS daily,
       1 AS forecast_days, 'fahrenheit' AS temperature_unit, 'mph' AS wind_speed_unit, 'inch' AS precipitation_unit,
       list('America/Los_Angeles' ORDER BY pos) AS timezone
FROM batches GROUP BY batch_no
"""

RISK_END_TO_END_SQL = _with(*(_FIRE_CHAIN + (_COUNTIES, _FORECAST_ROWS))) + """
, loadable AS (
  SELECT lpad(geoid, 5, '0') AS geoid, county, state, lat, lon, date, temp_max_f, temp_min_f, rain_sum_in,
         wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s
  FROM weather
  WHERE object_name LIKE '%.csv' AND NOT regexp_matches(object_name, '(^|/)[._]')
  UNION ALL
  SELECT geoid, county, state, lat, lon, date, temp_max_f, temp_min_f, rain_sum_in,
         wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s
  FROM forecast_rows
),
wdistinct AS (SELECT DISTINCT * FROM loadable),
""" + _COMBINED.strip() + "\nSELECT * FROM report\n"

WEATHER_LOAD_SQL = """
SELECT object_name, landed_at, lpad(geoid, 5, '0') AS geoid, county, state, lat, lon, date,
       temp_max_f, temp_min_f, rain_sum_in, wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s
FROM weather
WHERE object_name LIKE '%.csv' AND NOT regexp_matches(object_name, '(^|/)[._]')
"""

RISK_AS_OF_REPLAY_SQL = _with(_FEATURES, _LANDED, _ASSIGN, _ENRICHED, _WEATHER) + """
, keys AS (
  SELECT county_geoid AS geoid, acq_date AS date, bright_ti4, confidence, frp, latitude, longitude,
         min(run_date) AS first_run
  FROM enriched
  WHERE confidence IN ('H', 'h', 'M', 'n') AND bright_ti4 IS NOT NULL AND frp IS NOT NULL
    AND acq_date IS NOT NULL AND county_geoid IS NOT NULL
  GROUP BY ALL
),
days AS (SELECT DISTINCT date AS d FROM loadable WHERE date IS NOT NULL),
w_asof AS (
  SELECT DISTINCT days.d, l.geoid, l.county, l.state, l.lat, l.lon, l.date, l.temp_max_f, l.temp_min_f,
         l.rain_sum_in, l.wind_speed_max_mph, l.wind_gusts_max_mph, l.sunshine_duration_s
  FROM days JOIN loadable l ON l.landed_at < (days.d + INTERVAL 1 DAY)::TIMESTAMPTZ
),
f_asof AS (
  SELECT days.d, k.geoid, k.date, count(*) AS num_fires, avg(k.bright_ti4) AS avg_bright, avg(k.frp) AS avg_frp
  FROM days JOIN keys k ON k.first_run <= days.d
  GROUP BY days.d, k.geoid, k.date
),
comb AS (
  SELECT w.d, w.date, w.geoid, w.temp_max_f, w.temp_min_f, w.rain_sum_in, w.wind_speed_max_mph,
         w.wind_gusts_max_mph, w.sunshine_duration_s, f.num_fires, f.avg_bright, f.avg_frp
  FROM w_asof w LEFT JOIN f_asof f ON w.d = f.d AND w.geoid = f.geoid AND w.date = f.date
),
rng AS (
  SELECT d,
         min(temp_max_f) AS a1, max(temp_max_f) AS b1, min(wind_gusts_max_mph) AS a2, max(wind_gusts_max_mph) AS b2,
         min(sunshine_duration_s) AS a3, max(sunshine_duration_s) AS b3,
         min(coalesce(num_fires, 0)) AS a4, max(coalesce(num_fires, 0)) AS b4,
         min(coalesce(avg_frp, 0)) AS a5, max(coalesce(avg_frp, 0)) AS b5,
         min(coalesce(avg_bright, 0)) AS a6, max(coalesce(avg_bright, 0)) AS b6,
         min(rain_sum_in) AS a7, max(rain_sum_in) AS b7, min(temp_min_f) AS a8, max(temp_min_f) AS b8
  FROM comb GROUP BY d
)
SELECT c.date, c.geoid, c.temp_max_f, c.temp_min_f, c.rain_sum_in, c.wind_speed_max_mph, c.wind_gusts_max_mph,
       c.sunshine_duration_s, c.num_fires, c.avg_bright, c.avg_frp,
       CASE WHEN c.num_fires IS NULL OR c.avg_bright IS NULL OR c.avg_frp IS NULL THEN NULL
            ELSE round(0.20 * (c.temp_max_f - a1) / nullif(b1 - a1, 0)
                     + 0.20 * (c.wind_gusts_max_mph - a2) / nullif(b2 - a2, 0)
                     + 0.10 * (c.sunshine_duration_s - a3) / nullif(b3 - a3, 0)
                     + 0.10 * (coalesce(c.num_fires, 0) - a4) / nullif(b4 - a4, 0)
                     + 0.05 * (coalesce(c.avg_frp, 0) - a5) / nullif(b5 - a5, 0)
                     + 0.05 * (coalesce(c.avg_bright, 0) - a6) / nullif(b6 - a6, 0)
                     - 0.20 * (c.rain_sum_in - a7) / nullif(b7 - a7, 0)
                     - 0.10 * (c.temp_min_f - a8) / nullif(b8 - a8, 0), 4)
       END AS risk_index
FROM comb c JOIN rng r ON c.d = r.d
WHERE c.date = c.d
"""
