"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is one DuckDB query over the service's tables, registered as
views under their own names (``quake_rows``, ``lookup_requests`` ...). The
queries are written independently of the Spark jobs, by brute force where
that is simplest (every request against every row), and the tests compare
the two. Timestamps come out as naive UTC values.
"""

from __future__ import annotations

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[12][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"


def _num(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL}') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def _in_range(c: str, low: float, high: float) -> str:
    n = _num(c)
    return f"(CASE WHEN {n} BETWEEN {low} AND {high} THEN {n} END)"


def _time(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_TIME}') THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)"


def _millis_time(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_TIME}') THEN try_strptime(substr({c}, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END)"


def _dist(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(2 * 6371.0 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


_TYPED = f"""
typed AS (
  SELECT *,
    {_time('time')} AS t_event_time,
    {_in_range('latitude', -90, 90)} AS t_latitude,
    {_in_range('longitude', -180, 180)} AS t_longitude,
    string_split(split_part(place, ',', 1), 'of ')[-1] AS t_place,
    {_num('mag')} AS t_magnitude,
    {_num('depth')} AS t_depth_km,
    coalesce({_num('magError')}, 0.0) AS t_mag_error,
    coalesce({_num('depthError')}, 0.0) AS t_depth_error
  FROM quake_rows
),
judged AS (
  SELECT *,
    CASE WHEN t_event_time IS NULL THEN 'time'
         WHEN t_latitude IS NULL OR t_longitude IS NULL THEN 'location'
         WHEN t_magnitude IS NULL OR t_depth_km IS NULL THEN 'magnitude' END AS reason
  FROM typed
),
catalog AS (
  SELECT id, t_event_time AS event_time, t_latitude AS latitude, t_longitude AS longitude, t_place AS place,
         t_magnitude AS magnitude, magType AS mag_type, t_depth_km AS depth_km, t_mag_error AS mag_error,
         t_depth_error AS depth_error, type AS event_type
  FROM judged WHERE reason IS NULL
),
quakes AS (SELECT * FROM catalog WHERE event_type = 'earthquake')"""

_LOOKUP_VALID = """
valid_lookups AS (
  SELECT * FROM lookup_requests
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
    AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)
    AND radius_km > 0 AND NOT isnan(radius_km)
    AND start_date <= end_date AND start_date >= DATE '2010-01-01'
)"""

_FORECAST_VALID = """
valid_forecasts AS (
  SELECT * FROM forecast_requests
  WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
    AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)
    AND radius_km > 0 AND NOT isnan(radius_km)
    AND min_magnitude >= 2.5 AND NOT isnan(min_magnitude)
    AND years >= 1
)"""

_CATALOG_COLS = "id, event_time, latitude, longitude, place, magnitude, mag_type, depth_km, mag_error, depth_error, event_type"

INGEST_EXPORTS_SQL = f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog"

NORMALIZE_TIMES_SQL = f"WITH {_TYPED} SELECT id, time, t_event_time AS event_time FROM typed"

NORMALIZE_LOCATIONS_SQL = (f"WITH {_TYPED} SELECT id, t_latitude AS latitude, t_longitude AS longitude, "
                           f"t_place AS place FROM typed")

NORMALIZE_MAGNITUDES_SQL = (f"WITH {_TYPED} SELECT id, t_magnitude AS magnitude, magType AS mag_type, "
                            f"t_depth_km AS depth_km, t_mag_error AS mag_error, t_depth_error AS depth_error "
                            f"FROM typed")

FILTER_EARTHQUAKES_SQL = f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM quakes"

FILTER_TIME_RANGE_SQL = (f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog "
                         f"WHERE event_time BETWEEN TIMESTAMP '2020-10-19 00:00:00' AND TIMESTAMP '2020-10-26 23:59:59'")

FILTER_DATE_RANGE_SQL = (f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog "
                         f"WHERE event_time >= TIMESTAMP '2020-10-31 00:00:00' AND event_time < TIMESTAMP '2020-11-01 00:00:00'")

FILTER_RADIUS_SQL = (f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog "
                     f"WHERE {_dist('57.318', '-154.902', 'latitude', 'longitude')} <= 50.0")

FILTER_MIN_MAGNITUDE_SQL = f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog WHERE magnitude >= 3.5"

EVENT_DISTANCES_SQL = (f"WITH {_TYPED} SELECT id, event_time, latitude, longitude, "
                       f"{_dist('42.3584', '-71.0598', 'latitude', 'longitude')} AS distance_km FROM catalog")

SORT_BY_MAGNITUDE_SQL = (f"WITH {_TYPED} SELECT {_CATALOG_COLS} FROM catalog "
                         f"ORDER BY magnitude DESC, id, event_time, latitude, longitude, place NULLS LAST, mag_type NULLS LAST")

NEST_EVENTS_SQL = f"""WITH {_TYPED}
SELECT id,
  struct_pack(year := CAST(year(event_time) AS INTEGER), month := CAST(month(event_time) AS INTEGER),
              day := CAST(day(event_time) AS INTEGER), hour := CAST(hour(event_time) AS INTEGER),
              minute := CAST(minute(event_time) AS INTEGER), second := CAST(second(event_time) AS INTEGER)) AS datetime,
  struct_pack(latitude := latitude, longitude := longitude, place := place) AS location,
  struct_pack(magnitude := magnitude, units := mag_type, depth := depth_km, magError := mag_error,
              depthError := depth_error) AS magnitude,
  event_type AS eventtype
FROM catalog"""

FLATTEN_EVENTS_SQL = f"""WITH {_TYPED}
SELECT id, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
  CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour,
  CAST(minute(event_time) AS INTEGER) AS minute, CAST(second(event_time) AS INTEGER) AS second,
  latitude, longitude, place, magnitude AS label, mag_type AS units, depth_km AS depth,
  mag_error AS magError, depth_error AS depthError, event_type AS eventtype
FROM catalog"""

EXPORT_NESTED_JSON_SQL = NEST_EVENTS_SQL

RADIUS_JOIN_SQL = f"""WITH {_TYPED}, {_LOOKUP_VALID}
SELECT r.request_id, c.id, c.event_time, c.latitude, c.longitude, c.magnitude,
       {_dist('r.latitude', 'r.longitude', 'c.latitude', 'c.longitude')} AS distance_km
FROM valid_lookups r, catalog c
WHERE {_dist('r.latitude', 'r.longitude', 'c.latitude', 'c.longitude')} <= r.radius_km"""

HISTORICAL_LOOKUP_SQL = f"""WITH {_TYPED}
SELECT id, event_time, place, latitude, longitude, magnitude, mag_type FROM quakes
WHERE event_time >= TIMESTAMP '2015-01-01 00:00:00' AND event_time < TIMESTAMP '2021-01-01 00:00:00'
  AND {_dist('57.318', '-154.902', 'latitude', 'longitude')} <= 50.0
ORDER BY magnitude DESC, id, event_time, latitude, longitude, place NULLS LAST, mag_type NULLS LAST"""

LOOKUP_SUMMARY_SQL = f"""WITH {_TYPED},
m AS (
  SELECT * FROM quakes
  WHERE event_time >= TIMESTAMP '2015-01-01 00:00:00' AND event_time < TIMESTAMP '2021-01-01 00:00:00'
    AND {_dist('57.318', '-154.902', 'latitude', 'longitude')} <= 50.0
),
best AS (SELECT * FROM m ORDER BY magnitude DESC, id, event_time, latitude, longitude, place NULLS LAST, mag_type NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM m) AS n_matches, b.id, b.place, b.latitude, b.longitude, b.magnitude
FROM (SELECT 1) AS one LEFT JOIN best b ON true"""

_BATCH_MATCHES = f"""
matches AS (
  SELECT r.request_id, q.id, q.event_time, q.place, q.latitude, q.longitude, q.magnitude, q.mag_type,
         {_dist('r.latitude', 'r.longitude', 'q.latitude', 'q.longitude')} AS distance_km
  FROM valid_lookups r, quakes q
  WHERE q.event_time >= CAST(r.start_date AS TIMESTAMP)
    AND q.event_time < CAST(r.end_date + INTERVAL 1 DAY AS TIMESTAMP)
    AND {_dist('r.latitude', 'r.longitude', 'q.latitude', 'q.longitude')} <= r.radius_km
)"""

BATCH_LOOKUP_SQL = f"""WITH {_TYPED}, {_LOOKUP_VALID}, {_BATCH_MATCHES}
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY magnitude DESC, id, event_time, latitude, longitude, place NULLS LAST, mag_type NULLS LAST) AS INTEGER) AS rank,
  id, event_time, place, latitude, longitude, magnitude, mag_type, distance_km
FROM matches"""

CIRCLE_ALERTS_SQL = f"""WITH {_TYPED}, {_LOOKUP_VALID}, {_BATCH_MATCHES}
SELECT request_id, id, event_time, magnitude, distance_km FROM matches"""

BATCH_LOOKUP_SUMMARY_SQL = f"""WITH {_TYPED}, {_LOOKUP_VALID}, {_BATCH_MATCHES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY magnitude DESC, id, event_time, latitude, longitude, place NULLS LAST, mag_type NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM matches
)
SELECT r.request_id, coalesce(k.n, 0) AS n_matches, k.id, k.place, k.latitude, k.longitude, k.magnitude
FROM valid_lookups r LEFT JOIN ranked k ON k.request_id = r.request_id AND k.rn = 1"""

VALIDATE_LOOKUP_REQUESTS_SQL = """
SELECT request_id, latitude, longitude, radius_km, start_date, end_date,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude'
       WHEN radius_km IS NULL OR isnan(radius_km) OR radius_km <= 0 THEN 'radius'
       WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'startDate'
       WHEN start_date < DATE '2010-01-01' THEN 'startDate' END AS error_field,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude value error'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude value error'
       WHEN radius_km IS NULL OR isnan(radius_km) OR radius_km <= 0 THEN 'radius value error'
       WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'start/end date error'
       WHEN start_date < DATE '2010-01-01' THEN 'start date must be after 1/1/2010' END AS error_message
FROM lookup_requests"""

VALIDATE_HOTSPOT_REQUESTS_SQL = """
SELECT request_id, start_date, end_date,
  CASE WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'startDate'
       WHEN start_date < DATE '2010-01-01' THEN 'startDate' END AS error_field,
  CASE WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'start/end date error'
       WHEN start_date < DATE '2010-01-01' THEN 'start date must be after 1/1/2010' END AS error_message
FROM hotspot_requests"""

VALIDATE_FORECAST_REQUESTS_SQL = """
SELECT request_id, latitude, longitude, radius_km, min_magnitude, years,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude'
       WHEN radius_km IS NULL OR isnan(radius_km) OR radius_km <= 0 THEN 'radius'
       WHEN min_magnitude IS NULL OR isnan(min_magnitude) OR min_magnitude < 2.5 THEN 'magnitude'
       WHEN years IS NULL OR years < 1 THEN 'years' END AS error_field,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude value error'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude value error'
       WHEN radius_km IS NULL OR isnan(radius_km) OR radius_km <= 0 THEN 'radius value error'
       WHEN min_magnitude IS NULL OR isnan(min_magnitude) OR min_magnitude < 2.5 THEN 'magnitude value error'
       WHEN years IS NULL OR years < 1 THEN 'years value error' END AS error_message
FROM forecast_requests"""

VALIDATE_MAGNITUDE_POINTS_SQL = """
SELECT request_id, latitude, longitude, depth_km,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude'
       WHEN depth_km IS NULL OR isnan(depth_km) OR depth_km < 0 OR depth_km > 700 THEN 'depth' END AS error_field,
  CASE WHEN latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude value error'
       WHEN longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude value error'
       WHEN depth_km IS NULL OR isnan(depth_km) OR depth_km < 0 OR depth_km > 700 THEN 'depth value error' END AS error_message
FROM magnitude_points"""

COUNT_BY_PLACE_SQL = f"""WITH {_TYPED}
SELECT place, count(*) AS n_events FROM quakes WHERE place IS NOT NULL GROUP BY place"""

TOP_PLACES_SQL = f"""WITH {_TYPED},
c AS (SELECT place, count(*) AS n_events FROM quakes WHERE place IS NOT NULL GROUP BY place)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, place) AS INTEGER) AS rank, place, n_events
FROM c ORDER BY n_events DESC, place LIMIT 10"""

_RANK_CTES = """
c AS (SELECT place, count(*) AS n_events FROM sel WHERE place IS NOT NULL GROUP BY place),
top AS (SELECT *, row_number() OVER (ORDER BY n_events DESC, place) AS rank FROM c QUALIFY rank <= 10),
firsts AS (
  SELECT place, latitude, longitude,
         row_number() OVER (PARTITION BY place ORDER BY event_time, id, latitude, longitude) AS rn
  FROM sel WHERE place IS NOT NULL
)"""

_RANK_SELECT = """
SELECT CAST(t.rank AS INTEGER) AS rank, t.place, f.latitude, f.longitude, t.n_events
FROM top t JOIN firsts f ON f.place = t.place AND f.rn = 1"""

_RANK_HOTSPOTS_BODY = _RANK_CTES + _RANK_SELECT

RANK_HOTSPOTS_SQL = f"WITH {_TYPED}, sel AS (SELECT * FROM quakes), {_RANK_HOTSPOTS_BODY}"

TOP_HOTSPOTS_SQL = (f"WITH {_TYPED}, sel AS (SELECT * FROM quakes WHERE event_time >= TIMESTAMP '2010-01-01 00:00:00' "
                    f"AND event_time < TIMESTAMP '2021-01-01 00:00:00'), {_RANK_HOTSPOTS_BODY}")

HOTSPOT_EVENTS_SQL = f"""WITH {_TYPED},
c AS (SELECT place, count(*) AS n_events FROM quakes WHERE place IS NOT NULL GROUP BY place),
top AS (SELECT place, row_number() OVER (ORDER BY n_events DESC, place) AS rank FROM c QUALIFY rank <= 10)
SELECT CAST(t.rank AS INTEGER) AS rank, q.id, q.event_time, q.latitude, q.longitude, q.place, q.magnitude,
       q.mag_type, q.depth_km, q.mag_error, q.depth_error, q.event_type
FROM quakes q JOIN top t ON q.place = t.place"""

BATCH_HOTSPOTS_SQL = f"""WITH {_TYPED},
valid AS (SELECT * FROM hotspot_requests WHERE start_date <= end_date AND start_date >= DATE '2010-01-01'),
m AS (
  SELECT r.request_id, q.* FROM valid r, quakes q
  WHERE q.place IS NOT NULL AND q.event_time >= CAST(r.start_date AS TIMESTAMP)
    AND q.event_time < CAST(r.end_date + INTERVAL 1 DAY AS TIMESTAMP)
),
c AS (SELECT request_id, place, count(*) AS n_events FROM m GROUP BY request_id, place),
top AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY n_events DESC, place) AS rank FROM c QUALIFY rank <= 10),
firsts AS (
  SELECT request_id, place, latitude, longitude,
         row_number() OVER (PARTITION BY request_id, place ORDER BY event_time, id, latitude, longitude) AS rn
  FROM m
)
SELECT t.request_id, CAST(t.rank AS INTEGER) AS rank, t.place, f.latitude, f.longitude, t.n_events
FROM top t JOIN firsts f ON f.request_id = t.request_id AND f.place = t.place AND f.rn = 1"""

DAILY_PLACE_COUNTS_SQL = f"""WITH {_TYPED}
SELECT CAST(event_time AS DATE) AS day, place, count(*) AS n_events, max(magnitude) AS max_magnitude
FROM quakes WHERE place IS NOT NULL GROUP BY ALL"""

ANNUAL_RATE_SQL = f"WITH {_TYPED} SELECT count(*) AS n_events, count(*) / 11.0 AS annual_rate FROM quakes"

FORECAST_PROBABILITY_SQL = f"""WITH {_TYPED},
n AS (SELECT count(*) AS n_events FROM quakes
      WHERE {_dist('57.318', '-154.902', 'latitude', 'longitude')} <= 50.0 AND magnitude >= 4.0)
SELECT 57.318::DOUBLE AS latitude, -154.902::DOUBLE AS longitude, 50.0::DOUBLE AS radius_km,
       4.0::DOUBLE AS min_magnitude, 5 AS years, n_events, n_events / 11.0 AS annual_rate,
       1 - exp(-(n_events / 11.0) * 5) AS probability
FROM n"""

FORECAST_BY_MAGNITUDE_SQL = f"""WITH {_TYPED},
t AS (SELECT unnest([4.0, 4.5, 5.0, 6.0])::DOUBLE AS min_magnitude),
near AS (SELECT magnitude FROM quakes WHERE {_dist('57.318', '-154.902', 'latitude', 'longitude')} <= 50.0),
n AS (SELECT t.min_magnitude, (SELECT count(*) FROM near WHERE magnitude >= t.min_magnitude) AS n_events FROM t)
SELECT min_magnitude, n_events, n_events / 11.0 AS annual_rate, 1 - exp(-(n_events / 11.0) * 5) AS probability FROM n"""

BATCH_FORECAST_SQL = f"""WITH {_TYPED}, {_FORECAST_VALID},
n AS (
  SELECT r.request_id, r.years,
         (SELECT count(*) FROM quakes q
          WHERE {_dist('r.latitude', 'r.longitude', 'q.latitude', 'q.longitude')} <= r.radius_km
            AND q.magnitude >= r.min_magnitude) AS n_events
  FROM valid_forecasts r
)
SELECT request_id, n_events, n_events / 11.0 AS annual_rate, 1 - exp(-(n_events / 11.0) * years) AS probability FROM n"""

HOTSPOT_FORECAST_SQL = f"""WITH {_TYPED}, sel AS (SELECT * FROM quakes),
{_RANK_CTES},
ranked AS ({_RANK_SELECT}),
n AS (
  SELECT h.*, (SELECT count(*) FROM quakes q
               WHERE {_dist('h.latitude', 'h.longitude', 'q.latitude', 'q.longitude')} <= 50.0
                 AND q.magnitude >= 4.0) AS n FROM ranked h
)
SELECT rank, place, latitude, longitude, n_events AS n_place_events, n AS n_events, n / 11.0 AS annual_rate,
       1 - exp(-(n / 11.0) * 5) AS probability
FROM n"""

FORECAST_GRID_SQL = f"""WITH {_TYPED},
cells AS (
  SELECT DISTINCT CAST(least(floor(latitude), 89) AS INTEGER) AS cell_lat,
                  CAST(least(floor(longitude), 179) AS INTEGER) AS cell_lon
  FROM quakes
),
strong AS (SELECT latitude, longitude FROM quakes WHERE magnitude >= 2.5),
n AS (
  SELECT c.cell_lat, c.cell_lon,
         (SELECT count(*) FROM strong s
          WHERE {_dist('(c.cell_lat + 0.5::DOUBLE)', '(c.cell_lon + 0.5::DOUBLE)', 's.latitude', 's.longitude')} <= 100.0) AS n_events
  FROM cells c
)
SELECT cell_lat, cell_lon, cell_lat + 0.5::DOUBLE AS center_lat, cell_lon + 0.5::DOUBLE AS center_lon, n_events,
       n_events / 11.0 AS annual_rate, 1 - exp(-(n_events / 11.0) * 5) AS probability
FROM n"""

PLACE_EXCEEDANCE_PROBABILITY_SQL = f"""WITH {_TYPED},
n AS (SELECT place, count(*) FILTER (WHERE magnitude >= 4.0) AS n_events FROM quakes
      WHERE place IS NOT NULL GROUP BY place)
SELECT place, n_events, n_events / 11.0 AS annual_rate, 1 - exp(-(n_events / 11.0) * 5) AS probability FROM n"""

MAGNITUDE_FEATURES_SQL = f"WITH {_TYPED} SELECT id, event_time, latitude, longitude, depth_km, magnitude FROM quakes"

TRAIN_TEST_SPLIT_SQL = f"""WITH {_TYPED}
SELECT id, event_time, CASE WHEN substr(md5('42:' || id), 1, 4) < 'b333' THEN 'train' ELSE 'test' END AS side
FROM quakes"""

_PAIRS = """
pairs AS (
  SELECT * FROM (VALUES ('latitude', 'latitude'), ('latitude', 'longitude'), ('latitude', 'depth_km'),
                        ('longitude', 'latitude'), ('longitude', 'longitude'), ('longitude', 'depth_km'),
                        ('depth_km', 'latitude'), ('depth_km', 'longitude'), ('depth_km', 'depth_km')) AS p(feature_a, feature_b)
)"""


def _matrix(source: str) -> str:
    return f"""{_PAIRS},
c AS (
  SELECT corr(latitude, longitude) AS lat_lon, corr(latitude, depth_km) AS lat_depth,
         corr(longitude, depth_km) AS lon_depth
  FROM {source}
)
SELECT feature_a, feature_b,
  CASE WHEN feature_a = feature_b THEN 1.0
       WHEN (feature_a, feature_b) IN (('latitude', 'longitude'), ('longitude', 'latitude')) THEN lat_lon
       WHEN (feature_a, feature_b) IN (('latitude', 'depth_km'), ('depth_km', 'latitude')) THEN lat_depth
       ELSE lon_depth END AS corr
FROM pairs, c"""


PEARSON_MATRIX_SQL = f"WITH {_TYPED}, {_matrix('quakes')}"

SPEARMAN_MATRIX_SQL = f"""WITH {_TYPED},
ranks AS (
  SELECT (rank() OVER (ORDER BY latitude) + (count(*) OVER (PARTITION BY latitude) - 1) / 2.0) AS latitude,
         (rank() OVER (ORDER BY longitude) + (count(*) OVER (PARTITION BY longitude) - 1) / 2.0) AS longitude,
         (rank() OVER (ORDER BY depth_km) + (count(*) OVER (PARTITION BY depth_km) - 1) / 2.0) AS depth_km
  FROM quakes
), {_matrix('ranks')}"""

UPSERT_CATALOG_SQL = f"""WITH {_TYPED},
versions AS (
  SELECT id, t_event_time AS event_time, t_latitude AS latitude, t_longitude AS longitude, t_place AS place,
         t_magnitude AS magnitude, magType AS mag_type, t_depth_km AS depth_km, t_mag_error AS mag_error,
         t_depth_error AS depth_error, type AS event_type, {_millis_time('updated')} AS updated,
         export_file, fetched_at
  FROM judged WHERE reason IS NULL
)
SELECT {_CATALOG_COLS}, updated, export_file, fetched_at FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, fetched_at DESC, export_file DESC,
        event_time NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, place NULLS LAST, magnitude NULLS LAST,
        mag_type NULLS LAST, depth_km NULLS LAST, mag_error NULLS LAST, depth_error NULLS LAST,
        event_type NULLS LAST) = 1"""

_VERSION_ORDER = ("fetched_at DESC, export_file DESC, event_time, latitude, longitude, place NULLS LAST, magnitude, "
                  "mag_type NULLS LAST, depth_km, mag_error, depth_error, event_type NULLS LAST")

EVENT_HISTORY_SQL = UPSERT_CATALOG_SQL.split("SELECT id, event_time")[0] + f""", kept AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY {_VERSION_ORDER}) = 1
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, updated AS valid_from, lead(updated) OVER w AS valid_to,
       event_time, latitude, longitude, place, magnitude, mag_type, depth_km, mag_error, depth_error, event_type
FROM kept WINDOW w AS (PARTITION BY id ORDER BY updated NULLS FIRST)"""

MARK_AFTERSHOCKS_SQL = f"""WITH current AS ({UPSERT_CATALOG_SQL}),
q AS (SELECT id, event_time, latitude, longitude, magnitude FROM current
      WHERE event_type = 'earthquake' AND magnitude >= 2.5),
m AS (SELECT *, pow(10, 0.1238 * magnitude + 0.983) AS km,
             CASE WHEN magnitude < 6.5 THEN pow(10, 0.5409 * magnitude - 0.547) ELSE pow(10, 0.032 * magnitude + 2.7389) END AS days
      FROM q),
pairs AS (
  SELECT q.id, m.id AS mainshock_id, m.magnitude, m.event_time,
         {_dist('m.latitude', 'm.longitude', 'q.latitude', 'q.longitude')} AS distance_km, m.km
  FROM q JOIN m ON m.magnitude >= q.magnitude AND (m.event_time, m.id) < (q.event_time, q.id)
   AND epoch(q.event_time) - epoch(m.event_time) <= m.days * 86400
),
best AS (SELECT * FROM pairs WHERE distance_km <= km
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY magnitude DESC, event_time, mainshock_id) = 1)
SELECT q.*, best.mainshock_id, best.distance_km FROM q LEFT JOIN best USING (id)"""

NEAREST_EARTHQUAKES_SQL = f"""WITH current AS ({UPSERT_CATALOG_SQL}),
p AS (SELECT request_id, latitude, longitude FROM magnitude_points
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND depth_km BETWEEN 0 AND 700),
d AS (SELECT p.request_id, q.id, q.event_time, q.magnitude, q.depth_km,
             round({_dist('p.latitude', 'p.longitude', 'q.latitude', 'q.longitude')}, 3) AS distance_km
      FROM p, current q WHERE q.event_type = 'earthquake')
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, id) AS rank,
       id, event_time, magnitude, depth_km, distance_km FROM d QUALIFY rank <= 5"""

_TOWN_KEY = "trim(regexp_replace(lower(strip_accents({0})), '\\s+', ' ', 'g'))"
FORECAST_BY_ADDRESS_SQL = f"""WITH {_TYPED},
a AS (SELECT address_id, string_split(address, ',') AS parts FROM addresses),
g AS (SELECT place_id, latitude, longitude, {_TOWN_KEY.format('name')} AS town, {_TOWN_KEY.format('region')} AS region FROM gazetteer
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
placed AS (SELECT address_id, min(place_id) AS place_id
           FROM a JOIN g ON {_TOWN_KEY.format('parts[-2]')} = town AND {_TOWN_KEY.format('parts[-1]')} = region
           WHERE len(parts) > 1 GROUP BY address_id HAVING count(*) = 1),
towns AS (SELECT DISTINCT place_id, latitude, longitude FROM placed JOIN g USING (place_id)),
near AS (SELECT place_id, magnitude FROM towns t JOIN quakes q ON q.magnitude >= 4.0
         AND {_dist('t.latitude', 't.longitude', 'q.latitude', 'q.longitude')} <= 50.0),
m AS (SELECT unnest([4.0, 4.5, 5.0, 6.0])::DOUBLE AS min_magnitude),
n AS (SELECT t.place_id, m.min_magnitude, count(near.magnitude) AS n_events
      FROM towns t CROSS JOIN m LEFT JOIN near ON near.place_id = t.place_id AND near.magnitude >= m.min_magnitude GROUP BY ALL)
SELECT address_id, place_id, min_magnitude, n_events, n_events / 11.0 AS annual_rate,
       1 - exp(-(n_events / 11.0) * 5) AS probability FROM placed JOIN n USING (place_id)"""

MAGNITUDE_FREQUENCY_LAW_SQL = f"""WITH {_TYPED},
p AS (SELECT place, count(*) AS n_events, avg(magnitude) AS mean_magnitude, max(magnitude) AS most FROM quakes
      WHERE place IS NOT NULL AND magnitude >= 2.5 GROUP BY place),
b AS (SELECT *, CASE WHEN most > 2.5 THEN log10(exp(1)) / (mean_magnitude - 2.5) END AS b_value FROM p),
a AS (SELECT *, log10(n_events / 11.0) + b_value * 2.5 AS a_value FROM b)
SELECT place, n_events, mean_magnitude, b_value, a_value, pow(10, a_value - b_value * 6.0) AS annual_rate FROM a"""

FORECAST_BACKTEST_SQL = f"""WITH {_TYPED},
early AS (SELECT * FROM quakes WHERE year(event_time) BETWEEN 2010 AND 2015),
late AS (SELECT * FROM quakes WHERE year(event_time) BETWEEN 2016 AND 2020 AND magnitude >= 3.0),
cells AS (SELECT DISTINCT least(floor(latitude), 89) + 0.5 AS lat, least(floor(longitude), 179) + 0.5 AS lon FROM early),
n AS (
  SELECT (SELECT count(*) FROM early e WHERE e.magnitude >= 3.0 AND {_dist('c.lat', 'c.lon', 'e.latitude', 'e.longitude')} <= 100.0) AS n,
         (SELECT count(*) FROM late l WHERE {_dist('c.lat', 'c.lon', 'l.latitude', 'l.longitude')} <= 100.0) AS later
  FROM cells c
),
f AS (SELECT 1 - exp(-(n / 6.0) * 5) AS p, CAST(later > 0 AS INTEGER) AS happened FROM n)
SELECT CAST(least(floor(10 * p), 9) AS INTEGER) AS band, count(*) AS n_cells, avg(p) AS mean_probability,
       avg(happened) AS observed_share, avg(pow(p - happened, 2)) AS brier_score
FROM f GROUP BY band"""

_RAW_COLUMNS = ("time, latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id, updated, place, "
                "type, horizontalError, depthError, magError, magNst, status, locationSource, magSource, "
                "export_file, fetched_at")

INGEST_QUALITY_REPORT_SQL = f"""WITH {_TYPED},
d AS (SELECT export_file, fetched_at, reason, count(*) AS copies FROM judged GROUP BY {_RAW_COLUMNS}, reason)
SELECT export_file, min(fetched_at) AS fetched_at, sum(copies) AS n_rows,
       coalesce(sum(copies) FILTER (WHERE reason IS NULL), 0) AS n_accepted,
       coalesce(sum(copies) FILTER (WHERE reason = 'time'), 0) AS n_bad_time,
       coalesce(sum(copies) FILTER (WHERE reason = 'location'), 0) AS n_bad_location,
       coalesce(sum(copies) FILTER (WHERE reason = 'magnitude'), 0) AS n_bad_magnitude,
       sum(copies) - count(*) AS n_repeated
FROM d GROUP BY export_file"""

QUARANTINE_REPORT_SQL = f"""WITH {_TYPED},
r AS (
  SELECT net, export_file, fetched_at, reason,
         CASE WHEN reason = 'time' THEN 'time' WHEN reason = 'location' AND t_latitude IS NULL THEN 'latitude'
              WHEN reason = 'location' THEN 'longitude' WHEN t_magnitude IS NULL THEN 'mag' ELSE 'depth' END AS field,
         time, latitude, longitude, mag, depth
  FROM judged WHERE reason IS NOT NULL
),
p AS (SELECT *, coalesce(regexp_replace(CASE field WHEN 'time' THEN time WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude
                                        WHEN 'mag' THEN mag ELSE depth END, '[0-9]', '9', 'g'), '<null>') AS pattern FROM r)
SELECT net, field, pattern, reason, count(*) AS n_rows, count(DISTINCT export_file) AS n_files,
       (array_agg(export_file ORDER BY fetched_at, export_file))[1] AS first_file,
       (array_agg(export_file ORDER BY fetched_at DESC, export_file))[1] AS last_file
FROM p GROUP BY net, field, pattern, reason"""

_LINE_TOKENS = r"string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',')"

PARSE_EXPORT_LINES_SQL = f"""WITH tok AS (
  SELECT export_file, line_no, {_LINE_TOKENS} AS t FROM feed_lines
),
f AS (
  SELECT export_file, line_no, len(t) AS n, t[1] AS time, t[2] AS latitude, t[3] AS longitude, t[4] AS depth,
         t[5] AS mag, t[6] AS magType, t[12] AS id, t[14] AS place, t[16] AS type, t[17] AS depthError,
         t[18] AS magError
  FROM tok
),
typed AS (
  SELECT export_file, line_no, n, id,
    {_time('time')} AS event_time,
    {_in_range('latitude', -90, 90)} AS latitude,
    {_in_range('longitude', -180, 180)} AS longitude,
    CASE WHEN strpos(place, 'of ') > 0 THEN string_split(place, 'of ')[-1] ELSE substr(place, 3) END AS place,
    {_num('mag')} AS magnitude, magType AS mag_type, {_num('depth')} AS depth_km,
    coalesce({_num('magError')}, 0.0) AS mag_error, coalesce({_num('depthError')}, 0.0) AS depth_error,
    type AS event_type
  FROM f
)
SELECT export_file, line_no, id, event_time, latitude, longitude, place, magnitude, mag_type, depth_km,
       mag_error, depth_error, event_type
FROM typed
WHERE n >= 18 AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND magnitude IS NOT NULL AND depth_km IS NOT NULL"""


def _cramer(a: str, b: str, c: str, e: str, f: str, i: str, p: str, q: str, t: str) -> tuple[str, str, str]:
    """Solution of the symmetric system [[a,b,c],[b,e,f],[c,f,i]] w = (p,q,t) by Cramer's rule."""
    det = f"(({a})*(({e})*({i})-({f})*({f})) - ({b})*(({b})*({i})-({f})*({c})) + ({c})*(({b})*({f})-({e})*({c})))"
    w1 = f"((({p})*(({e})*({i})-({f})*({f})) - ({b})*(({q})*({i})-({f})*({t})) + ({c})*(({q})*({f})-({e})*({t}))) / {det})"
    w2 = f"((({a})*(({q})*({i})-({f})*({t})) - ({p})*(({b})*({i})-({f})*({c})) + ({c})*(({b})*({t})-({q})*({c}))) / {det})"
    w3 = f"((({a})*(({e})*({t})-({f})*({q})) - ({b})*(({b})*({t})-({q})*({c})) + ({p})*(({b})*({f})-({e})*({c}))) / {det})"
    return w1, w2, w3


# The magnitude model in closed form: elastic net (regularization 0.001, L1 share 0.0001) on
# standardized features, solved once without and once with the L1 term's signs.
_W0 = _cramer("d", "r12", "r13", "d", "r23", "d", "r1", "r2", "r3")
_W = _cramer("d", "r12", "r13", "d", "r23", "d",
             "r1 - lam*0.0001*sign(w01)", "r2 - lam*0.0001*sign(w02)", "r3 - lam*0.0001*sign(w03)")

_MODEL = f"""
split AS (
  SELECT *, substr(md5('42:' || id), 1, 4) < 'b333' AS trains FROM quakes
),
train AS (SELECT latitude AS x1, longitude AS x2, depth_km AS x3, magnitude AS y FROM split WHERE trains),
mom AS (
  SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my,
         sqrt(var_pop(x1)) AS s1, sqrt(var_pop(x2)) AS s2, sqrt(var_pop(x3)) AS s3, sqrt(var_pop(y)) AS sy,
         covar_pop(x1, x2) AS c12, covar_pop(x1, x3) AS c13, covar_pop(x2, x3) AS c23,
         covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, covar_pop(x3, y) AS c3y
  FROM train
),
cor AS (
  SELECT *, c12 / (s1 * s2) AS r12, c13 / (s1 * s3) AS r13, c23 / (s2 * s3) AS r23,
         c1y / (s1 * sy) AS r1, c2y / (s2 * sy) AS r2, c3y / (s3 * sy) AS r3,
         0.001 / sy AS lam, 1 + (0.001 / sy) * (1 - 0.0001) AS d
  FROM mom
),
first_solve AS (SELECT *, {_W0[0]} AS w01, {_W0[1]} AS w02, {_W0[2]} AS w03 FROM cor),
second_solve AS (SELECT *, {_W[0]} AS w1, {_W[1]} AS w2, {_W[2]} AS w3 FROM first_solve),
model AS (
  SELECT n, w1 * sy / s1 AS b1, w2 * sy / s2 AS b2, w3 * sy / s3 AS b3,
         my - (w1 * sy / s1) * m1 - (w2 * sy / s2) * m2 - (w3 * sy / s3) * m3 AS b0
  FROM second_solve
)"""

_PREDICT = "(b0 + b1 * {lat} + b2 * {lon} + b3 * {depth})"

FIT_MAGNITUDE_MODEL_SQL = f"""WITH {_TYPED}, {_MODEL}
SELECT b1 AS coef_latitude, b2 AS coef_longitude, b3 AS coef_depth_km, b0 AS intercept, n AS n_train FROM model"""

PREDICT_MAGNITUDE_SQL = f"""WITH {_TYPED}, {_MODEL}
SELECT 67.5132::DOUBLE AS latitude, -160.9215::DOUBLE AS longitude, 700.0::DOUBLE AS depth_km,
       {_PREDICT.format(lat='67.5132', lon='-160.9215', depth='700.0')} AS prediction
FROM model"""

BATCH_PREDICT_MAGNITUDE_SQL = f"""WITH {_TYPED}, {_MODEL}
SELECT p.request_id, p.latitude, p.longitude, p.depth_km,
       {_PREDICT.format(lat='p.latitude', lon='p.longitude', depth='p.depth_km')} AS prediction
FROM magnitude_points p, model
WHERE p.latitude BETWEEN -90 AND 90 AND NOT isnan(p.latitude)
  AND p.longitude BETWEEN -180 AND 180 AND NOT isnan(p.longitude)
  AND p.depth_km BETWEEN 0 AND 700 AND NOT isnan(p.depth_km)"""

_SCORED = f"""
scored AS (
  SELECT s.id, s.event_time, s.latitude, s.longitude, s.depth_km, s.magnitude,
         {_PREDICT.format(lat='s.latitude', lon='s.longitude', depth='s.depth_km')} AS prediction
  FROM split s, model WHERE NOT s.trains
)"""

SCORE_HOLDOUT_SQL = f"WITH {_TYPED}, {_MODEL}, {_SCORED} SELECT * FROM scored"

HOLDOUT_RESIDUALS_SQL = f"WITH {_TYPED}, {_MODEL}, {_SCORED} SELECT *, magnitude - prediction AS residual FROM scored"

RESIDUAL_BAND_COUNT_SQL = f"""WITH {_TYPED}, {_MODEL}, {_SCORED}
SELECT count(*) AS n_test, count(*) FILTER (WHERE magnitude - prediction < -1.0 OR magnitude - prediction > 1.0) AS n_outside
FROM scored"""

TRAINING_SUMMARY_SQL = f"""WITH {_TYPED}, {_MODEL},
fitted AS (
  SELECT s.magnitude, {_PREDICT.format(lat='s.latitude', lon='s.longitude', depth='s.depth_km')} AS prediction
  FROM split s, model WHERE s.trains
),
agg AS (
  SELECT count(*) AS n, sum((magnitude - prediction) * (magnitude - prediction)) AS sse,
         var_pop(magnitude) * count(*) AS sst
  FROM fitted
)
SELECT n AS n_train, sqrt(sse / n) AS rmse, 1 - sse / sst AS r2,
       1 - (1 - (1 - sse / sst)) * (n - 1) / (n - 4) AS adj_r2
FROM agg"""

RESIDUAL_AUTOCORRELATION_SQL = f"""WITH {_TYPED}, {_MODEL}, {_SCORED},
ordered AS (
  SELECT magnitude - prediction AS e,
         lag(magnitude - prediction) OVER (ORDER BY event_time, id, latitude, longitude, depth_km, magnitude) AS prev
  FROM scored
),
dw AS (SELECT count(*) AS n, sum((e - prev) * (e - prev)) AS num, sum(e * e) AS den FROM ordered)
SELECT n AS n_test, CASE WHEN n >= 2 AND den > 0 THEN num / den END AS durbin_watson,
       CASE WHEN n >= 2 AND den > 0 THEN num / den < 1.5 OR num / den > 2.5 END AS autocorrelated
FROM dw"""


def _pair(matrix_sql: str, a: str, b: str) -> str:
    return f"(SELECT corr FROM ({matrix_sql}) WHERE feature_a = '{a}' AND feature_b = '{b}')"


MODEL_DIAGNOSTICS_SQL = f"""
SELECT t.n_train, d.n_test,
  {_pair(PEARSON_MATRIX_SQL, 'latitude', 'longitude')} AS pearson_lat_lon,
  {_pair(PEARSON_MATRIX_SQL, 'latitude', 'depth_km')} AS pearson_lat_depth,
  {_pair(PEARSON_MATRIX_SQL, 'longitude', 'depth_km')} AS pearson_lon_depth,
  {_pair(SPEARMAN_MATRIX_SQL, 'latitude', 'longitude')} AS spearman_lat_lon,
  {_pair(SPEARMAN_MATRIX_SQL, 'latitude', 'depth_km')} AS spearman_lat_depth,
  {_pair(SPEARMAN_MATRIX_SQL, 'longitude', 'depth_km')} AS spearman_lon_depth,
  m.coef_latitude, m.coef_longitude, m.coef_depth_km, m.intercept,
  t.rmse, t.r2, t.adj_r2, d.durbin_watson
FROM ({TRAINING_SUMMARY_SQL}) t, ({FIT_MAGNITUDE_MODEL_SQL}) m, ({RESIDUAL_AUTOCORRELATION_SQL}) d"""


# Job name -> reference SQL, for the jobs that have one.
REFERENCE_SQL: dict[str, str] = {
    "ingest_exports": INGEST_EXPORTS_SQL,
    "normalize_times": NORMALIZE_TIMES_SQL,
    "normalize_locations": NORMALIZE_LOCATIONS_SQL,
    "normalize_magnitudes": NORMALIZE_MAGNITUDES_SQL,
    "filter_earthquakes": FILTER_EARTHQUAKES_SQL,
    "filter_time_range": FILTER_TIME_RANGE_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "filter_radius": FILTER_RADIUS_SQL,
    "filter_min_magnitude": FILTER_MIN_MAGNITUDE_SQL,
    "event_distances": EVENT_DISTANCES_SQL,
    "sort_by_magnitude": SORT_BY_MAGNITUDE_SQL,
    "nest_events": NEST_EVENTS_SQL,
    "flatten_events": FLATTEN_EVENTS_SQL,
    "export_nested_json": EXPORT_NESTED_JSON_SQL,
    "radius_join": RADIUS_JOIN_SQL,
    "historical_lookup": HISTORICAL_LOOKUP_SQL,
    "lookup_summary": LOOKUP_SUMMARY_SQL,
    "batch_lookup": BATCH_LOOKUP_SQL,
    "batch_lookup_summary": BATCH_LOOKUP_SUMMARY_SQL,
    "validate_lookup_requests": VALIDATE_LOOKUP_REQUESTS_SQL,
    "validate_hotspot_requests": VALIDATE_HOTSPOT_REQUESTS_SQL,
    "validate_forecast_requests": VALIDATE_FORECAST_REQUESTS_SQL,
    "validate_magnitude_points": VALIDATE_MAGNITUDE_POINTS_SQL,
    "count_by_place": COUNT_BY_PLACE_SQL,
    "top_places": TOP_PLACES_SQL,
    "rank_hotspots": RANK_HOTSPOTS_SQL,
    "top_hotspots": TOP_HOTSPOTS_SQL,
    "hotspot_events": HOTSPOT_EVENTS_SQL,
    "batch_hotspots": BATCH_HOTSPOTS_SQL,
    "daily_place_counts_report": DAILY_PLACE_COUNTS_SQL,
    "annual_rate": ANNUAL_RATE_SQL,
    "forecast_probability": FORECAST_PROBABILITY_SQL,
    "forecast_by_magnitude": FORECAST_BY_MAGNITUDE_SQL,
    "batch_forecast": BATCH_FORECAST_SQL,
    "hotspot_forecast": HOTSPOT_FORECAST_SQL,
    "forecast_grid": FORECAST_GRID_SQL,
    "place_exceedance_probability": PLACE_EXCEEDANCE_PROBABILITY_SQL,
    "magnitude_features": MAGNITUDE_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "pearson_matrix": PEARSON_MATRIX_SQL,
    "spearman_matrix": SPEARMAN_MATRIX_SQL,
    "upsert_catalog": UPSERT_CATALOG_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "parse_export_lines": PARSE_EXPORT_LINES_SQL,
    "fit_magnitude_model": FIT_MAGNITUDE_MODEL_SQL,
    "predict_magnitude": PREDICT_MAGNITUDE_SQL,
    "batch_predict_magnitude": BATCH_PREDICT_MAGNITUDE_SQL,
    "score_holdout": SCORE_HOLDOUT_SQL,
    "holdout_residuals": HOLDOUT_RESIDUALS_SQL,
    "residual_band_count": RESIDUAL_BAND_COUNT_SQL,
    "training_summary": TRAINING_SUMMARY_SQL,
    "residual_autocorrelation": RESIDUAL_AUTOCORRELATION_SQL,
    "model_diagnostics": MODEL_DIAGNOSTICS_SQL,
    "event_history": EVENT_HISTORY_SQL,
    "mark_aftershocks": MARK_AFTERSHOCKS_SQL,
    "magnitude_frequency_law": MAGNITUDE_FREQUENCY_LAW_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "nearest_earthquakes": NEAREST_EARTHQUAKES_SQL,
    "forecast_by_address": FORECAST_BY_ADDRESS_SQL,
}
