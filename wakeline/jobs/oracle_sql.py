"""Plain SQL statements of what the jobs compute, for checking them in DuckDB.

Each constant is one query over the tables registered as views under their own
names (``positions``, ``feed_lines``, ``watch_areas``, ``encounter_reviews``).
The statements spell out the definitions directly: the pair query is a plain
band join with no grid, so it checks the blocking of the Spark join
independently. Timestamps are compared as instants (the views hold UTC).
"""

from __future__ import annotations


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km on the 6371.0088 km sphere, as a DuckDB expression."""
    h = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    return f"(2 * 6371.0088 * asin(sqrt(CASE WHEN ({h}) > 1 THEN 1 WHEN ({h}) < 0 THEN 0 ELSE ({h}) END)))"


PERIOD_START = "TIMESTAMPTZ '2021-12-01 00:00:00+00'"
PERIOD_END = "TIMESTAMPTZ '2022-01-01 00:00:00+00'"

POSITION_COLUMNS_SQL = (
    "timestamp, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type"
)

VALID_CONDITION_SQL = (
    "mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND NOT isnan(latitude) AND NOT isnan(longitude) "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

PERIOD_FILTER_SQL = f"SELECT * FROM positions WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}"

VALID_POSITIONS_SQL = f"SELECT * FROM positions WHERE {VALID_CONDITION_SQL}"

DISTANCE_TO_POINT_SQL = (
    f"SELECT *, {haversine_sql('latitude', 'longitude', '55.225', '14.245')} AS distance_to_center_km "
    f"FROM positions WHERE {VALID_CONDITION_SQL}"
)

RADIUS_FILTER_SQL = f"SELECT * FROM ({DISTANCE_TO_POINT_SQL}) WHERE distance_to_center_km <= 92.6"

DEDUPE_ORDER_SQL = (
    "sog ASC NULLS LAST, cog ASC NULLS LAST, heading ASC NULLS LAST, nav_status ASC NULLS LAST, "
    "vessel_name ASC NULLS LAST, ship_type ASC NULLS LAST"
)

DEDUPE_POSITIONS_SQL = f"""
SELECT {POSITION_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY {DEDUPE_ORDER_SQL}) AS rn
  FROM positions
) WHERE rn = 1
"""

LEG_KINEMATICS_SQL = f"""
WITH area AS (
  SELECT {POSITION_COLUMNS_SQL},
         {haversine_sql('latitude', 'longitude', '55.225', '14.245')} AS distance_to_center_km
  FROM positions
  WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END} AND {VALID_CONDITION_SQL}
), inside AS (
  SELECT * FROM area WHERE distance_to_center_km <= 92.6
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY {DEDUPE_ORDER_SQL}) AS rn
    FROM inside
  ) WHERE rn = 1
), prev AS (
  SELECT *,
         lag(timestamp) OVER w AS prev_timestamp,
         lag(latitude) OVER w AS prev_latitude,
         lag(longitude) OVER w AS prev_longitude
  FROM dedup
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)
), legs AS (
  SELECT *,
         CAST(epoch(timestamp) - epoch(prev_timestamp) AS BIGINT) AS seconds_from_prev,
         {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS distance_from_prev_km
  FROM prev
)
SELECT *,
       CASE WHEN seconds_from_prev > 0
            THEN distance_from_prev_km / (seconds_from_prev / 3600.0) / 1.852 END AS implied_speed_knots
FROM legs
"""

JUMP_OK_SQL = (
    "(prev_timestamp IS NULL OR (seconds_from_prev > 0 "
    "AND (implied_speed_knots IS NULL OR implied_speed_knots <= 80)))"
)

MOVING_SQL = (
    "((sog IS NULL OR (sog >= 0 AND sog <= 80)) "
    "AND NOT (lower(coalesce(nav_status, '')) LIKE '%at anchor%' "
    "OR lower(coalesce(nav_status, '')) LIKE '%anchored%' "
    "OR lower(coalesce(nav_status, '')) LIKE '%moored%' "
    "OR lower(coalesce(nav_status, '')) LIKE '%aground%' "
    "OR lower(coalesce(nav_status, '')) LIKE '%not defined%') "
    "AND coalesce(sog >= 0.5 OR (distance_from_prev_km >= 0.05 AND seconds_from_prev <= 1800), false))"
)

GPS_JUMP_FILTER_SQL = f"SELECT * FROM ({LEG_KINEMATICS_SQL}) WHERE {JUMP_OK_SQL}"

MOVING_FILTER_SQL = f"SELECT * FROM ({LEG_KINEMATICS_SQL}) WHERE {MOVING_SQL}"

CLEAN_COLUMNS_SQL = (
    f"{POSITION_COLUMNS_SQL}, distance_to_center_km, prev_timestamp, prev_latitude, prev_longitude, "
    "seconds_from_prev, distance_from_prev_km, implied_speed_knots"
)

CLEAN_TRACKS_SQL = f"SELECT {CLEAN_COLUMNS_SQL} FROM ({LEG_KINEMATICS_SQL}) WHERE {JUMP_OK_SQL} AND {MOVING_SQL}"

SPACE_TIME_CELLS_SQL = f"""
SELECT mmsi, timestamp, time_bucket, x_km, y_km,
       CAST(floor(x_km / 0.1) AS BIGINT) AS x_cell, CAST(floor(y_km / 0.1) AS BIGINT) AS y_cell
FROM (
  SELECT mmsi, timestamp,
         CAST(floor(epoch(timestamp) / 60) AS BIGINT) AS time_bucket,
         (longitude - 14.245) * (111.320 * cos(radians(55.225))) AS x_km,
         (latitude - 55.225) * 110.574 AS y_km
  FROM ({CLEAN_TRACKS_SQL})
)
"""

NEIGHBOR_CELLS_SQL = f"""
SELECT mmsi, timestamp, time_bucket + dt AS join_time_bucket, x_cell + dx AS join_x_cell, y_cell + dy AS join_y_cell
FROM ({SPACE_TIME_CELLS_SQL}),
     (SELECT unnest([-1, 0, 1]) AS dt), (SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy)
"""

PROXIMITY_JOIN_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL})
SELECT a.mmsi AS mmsi_a, a.vessel_name AS vessel_name_a, b.mmsi AS mmsi_b, b.vessel_name AS vessel_name_b,
       least(a.timestamp, b.timestamp) AS event_timestamp, a.timestamp AS timestamp_a, b.timestamp AS timestamp_b,
       CAST(abs(epoch(a.timestamp) - epoch(b.timestamp)) AS BIGINT) AS time_delta_seconds,
       (a.latitude + b.latitude) / 2 AS event_latitude, (a.longitude + b.longitude) / 2 AS event_longitude,
       a.latitude AS latitude_a, a.longitude AS longitude_a, b.latitude AS latitude_b, b.longitude AS longitude_b,
       1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_meters,
       a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b
FROM clean a JOIN clean b
  ON a.mmsi < b.mmsi
 AND b.timestamp >= a.timestamp - INTERVAL 60 SECOND
 AND b.timestamp <= a.timestamp + INTERVAL 60 SECOND
WHERE 1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 100
"""

ENCOUNTER_ORDER_SQL = (
    "distance_meters, time_delta_seconds, event_timestamp, mmsi_a, mmsi_b, timestamp_a, timestamp_b"
)

FIND_ENCOUNTERS_SQL = f"SELECT * FROM ({PROXIMITY_JOIN_SQL}) ORDER BY {ENCOUNTER_ORDER_SQL} LIMIT 50"

RANK_ENCOUNTERS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {ENCOUNTER_ORDER_SQL}) AS rank, * FROM ({PROXIMITY_JOIN_SQL})"
)

NUMBERED_CANDIDATES_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {ENCOUNTER_ORDER_SQL}) AS INTEGER) AS event_id, * "
    f"FROM ({FIND_ENCOUNTERS_SQL})"
)

EVENT_PARTICIPANTS_SQL = f"""
WITH c AS ({NUMBERED_CANDIDATES_SQL})
SELECT event_id, event_timestamp, 'a' AS side, mmsi_a AS mmsi FROM c
UNION ALL
SELECT event_id, event_timestamp, 'b' AS side, mmsi_b AS mmsi FROM c
"""

EVENT_INTERVAL_JOIN_SQL = f"""
WITH p AS ({EVENT_PARTICIPANTS_SQL}), t AS ({CLEAN_TRACKS_SQL})
SELECT p.event_id, p.side, p.mmsi, p.event_timestamp, t.timestamp, t.latitude, t.longitude
FROM p JOIN t ON t.mmsi = p.mmsi
 AND t.timestamp BETWEEN p.event_timestamp - INTERVAL 600 SECOND AND p.event_timestamp + INTERVAL 600 SECOND
"""

TRACK_SUPPORT_SQL = f"""
SELECT event_id, side, count(*) AS points_in_window,
       count(*) FILTER (WHERE timestamp < event_timestamp) AS points_before,
       count(*) FILTER (WHERE timestamp > event_timestamp) AS points_after
FROM ({EVENT_INTERVAL_JOIN_SQL}) GROUP BY event_id, side
"""

ATTACH_SUPPORT_SQL = f"""
WITH c AS ({NUMBERED_CANDIDATES_SQL}), s AS ({TRACK_SUPPORT_SQL}),
w AS (
  SELECT c.*,
    coalesce(sa.points_in_window, 0) AS points_a, coalesce(sa.points_before, 0) AS points_before_a,
    coalesce(sa.points_after, 0) AS points_after_a,
    coalesce(sb.points_in_window, 0) AS points_b, coalesce(sb.points_before, 0) AS points_before_b,
    coalesce(sb.points_after, 0) AS points_after_b
  FROM c
  LEFT JOIN s sa ON sa.event_id = c.event_id AND sa.side = 'a'
  LEFT JOIN s sb ON sb.event_id = c.event_id AND sb.side = 'b'
)
SELECT *, (points_a >= 5 AND points_b >= 5 AND points_before_a >= 2 AND points_after_a >= 2
           AND points_before_b >= 2 AND points_after_b >= 2) AS passes
FROM w
"""

VALIDATE_ENCOUNTERS_SQL = f"""
SELECT * EXCLUDE (passes) FROM ({ATTACH_SUPPORT_SQL}) WHERE passes ORDER BY event_id LIMIT 1
"""

TRAJECTORY_WINDOW_SQL = f"""
WITH e AS ({VALIDATE_ENCOUNTERS_SQL}), t AS ({CLEAN_TRACKS_SQL})
SELECT e.event_id, t.mmsi, t.vessel_name, t.timestamp, t.latitude, t.longitude, t.sog, t.cog
FROM e JOIN t ON (t.mmsi = e.mmsi_a OR t.mmsi = e.mmsi_b)
 AND t.timestamp BETWEEN e.event_timestamp - INTERVAL 600 SECOND AND e.event_timestamp + INTERVAL 600 SECOND
"""

ENCOUNTER_REPORT_FROM_POSITIONS_SQL = f"""
SELECT mmsi_a,
       CASE WHEN vessel_name_a IS NULL OR vessel_name_a = '' THEN 'UNKNOWN' ELSE vessel_name_a END AS name_a,
       mmsi_b,
       CASE WHEN vessel_name_b IS NULL OR vessel_name_b = '' THEN 'UNKNOWN' ELSE vessel_name_b END AS name_b,
       strftime(timezone('UTC', event_timestamp), '%Y-%m-%d %H:%M:%S') AS event_time_utc,
       printf('%.6f', event_latitude) AS event_latitude,
       printf('%.6f', event_longitude) AS event_longitude,
       printf('%.2f', distance_meters) AS distance_meters,
       time_delta_seconds, points_a, points_before_a, points_after_a, points_b, points_before_b, points_after_b
FROM ({VALIDATE_ENCOUNTERS_SQL})
"""

STAGE_FUNNEL_SQL = f"""
WITH p AS ({PERIOD_FILTER_SQL}),
v AS (SELECT * FROM p WHERE {VALID_CONDITION_SQL}),
a AS (SELECT * FROM v WHERE {haversine_sql('latitude', 'longitude', '55.225', '14.245')} <= 92.6),
l AS ({LEG_KINEMATICS_SQL}),
c AS ({CLEAN_TRACKS_SQL}),
pr AS ({PROXIMITY_JOIN_SQL}),
va AS ({VALIDATE_ENCOUNTERS_SQL})
SELECT CAST(1 AS INTEGER) AS stage_order, 'period' AS stage, (SELECT count(*) FROM p) AS rows,
       (SELECT count(DISTINCT mmsi) FROM p) AS vessels
UNION ALL SELECT 2, 'valid', (SELECT count(*) FROM v), NULL
UNION ALL SELECT 3, 'area', (SELECT count(*) FROM a), (SELECT count(DISTINCT mmsi) FROM a)
UNION ALL SELECT 4, 'deduplicated', (SELECT count(*) FROM l), NULL
UNION ALL SELECT 5, 'without_jumps', (SELECT count(*) FROM l WHERE {JUMP_OK_SQL}), NULL
UNION ALL SELECT 6, 'moving', (SELECT count(*) FROM c), (SELECT count(DISTINCT mmsi) FROM c)
UNION ALL SELECT 7, 'pairs', (SELECT count(*) FROM pr), NULL
UNION ALL SELECT 8, 'candidates', (SELECT least(count(*), 50) FROM pr), NULL
UNION ALL SELECT 9, 'validated', (SELECT count(*) FROM va), NULL
"""


def csv_fields_sql(line: str) -> str:
    """The RFC 4180 fields of a line as a DuckDB list: quoted or plain tokens after each comma."""
    tokens = f"regexp_extract_all(',' || ({line}), ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
    unquote = (
        "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END"
    )
    return f"list_transform({tokens}, {unquote})"


CANONICAL_SQL = """CASE raw_header
  WHEN '# Timestamp' THEN 'timestamp' WHEN 'Timestamp' THEN 'timestamp' WHEN 'MMSI' THEN 'mmsi'
  WHEN 'Latitude' THEN 'latitude' WHEN 'Longitude' THEN 'longitude' WHEN 'Navigational status' THEN 'nav_status'
  WHEN 'SOG' THEN 'sog' WHEN 'COG' THEN 'cog' WHEN 'Heading' THEN 'heading' WHEN 'Name' THEN 'vessel_name'
  WHEN 'Ship type' THEN 'ship_type' END"""

NORMALIZE_HEADERS_SQL = f"""
SELECT file_path, CAST(position AS INTEGER) AS position, raw_header, {CANONICAL_SQL} AS canonical
FROM (
  SELECT file_path, generate_subscripts(f, 1) AS position, unnest(f) AS raw_header
  FROM (SELECT file_path, {csv_fields_sql('line')} AS f FROM feed_lines
        WHERE line_no = 1 AND ends_with(file_path, '.csv'))
)
"""

_CANON = ("timestamp", "mmsi", "latitude", "longitude", "nav_status", "sog", "cog", "heading", "vessel_name", "ship_type")

FEED_LAYOUTS_SQL = f"""
SELECT f.file_path,
       CASE WHEN NOT ends_with(f.file_path, '.csv') THEN 'ignored'
            WHEN h.pos_timestamp IS NULL OR h.pos_mmsi IS NULL OR h.pos_latitude IS NULL OR h.pos_longitude IS NULL
            THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN ends_with(f.file_path, '.csv') THEN list_filter(
              [CASE WHEN h.pos_timestamp IS NULL THEN 'timestamp' END, CASE WHEN h.pos_mmsi IS NULL THEN 'mmsi' END,
               CASE WHEN h.pos_latitude IS NULL THEN 'latitude' END, CASE WHEN h.pos_longitude IS NULL THEN 'longitude' END],
              lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS missing_headers,
       CASE WHEN ends_with(f.file_path, '.csv') THEN f.after_first ELSE f.all_lines END AS data_lines,
       {', '.join('h.pos_' + c for c in _CANON)}
FROM (SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS after_first, count(*) AS all_lines
      FROM feed_lines GROUP BY file_path) f
LEFT JOIN (
  SELECT file_path, {', '.join(f"min(position) FILTER (WHERE canonical = '{c}') AS pos_{c}" for c in _CANON)}
  FROM ({NORMALIZE_HEADERS_SQL}) GROUP BY file_path
) h ON h.file_path = f.file_path
"""

FEED_BOUND_SQL = f"""
SELECT d.file_path, d.line_no, d.line, l.status,
       {', '.join(f"nullif(CASE WHEN l.pos_{c} IS NOT NULL THEN d.f[l.pos_{c}] END, '') AS {c}" for c in _CANON)}
FROM (SELECT file_path, line_no, line, {csv_fields_sql('line')} AS f FROM feed_lines
      WHERE line_no > 1 AND line <> '' AND ends_with(file_path, '.csv')) d
JOIN ({FEED_LAYOUTS_SQL}) l ON l.file_path = d.file_path AND l.status <> 'ignored'
"""

CSV_SCAN_SQL = f"SELECT file_path, line_no, {', '.join(_CANON)} FROM ({FEED_BOUND_SQL})"

TIME_SQL = (
    "CASE WHEN regexp_full_match(timestamp, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2}') "
    "THEN CAST(try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS TIMESTAMPTZ) END"
)


def long_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?\\d+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def double_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


PARSE_REPORTS_SQL = f"""
SELECT file_path, line_no, {TIME_SQL} AS timestamp, {long_sql('mmsi')} AS mmsi,
       {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude, nav_status,
       {double_sql('sog')} AS sog, {double_sql('cog')} AS cog, {double_sql('heading')} AS heading,
       vessel_name, ship_type
FROM ({FEED_BOUND_SQL}) WHERE status = 'accepted'
"""

LOAD_POSITIONS_SQL = f"""
SELECT {POSITION_COLUMNS_SQL} FROM ({PARSE_REPORTS_SQL})
WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT file_path, line_no, line, reasons FROM (
  SELECT file_path, line_no, line, list_filter([
      CASE WHEN ({TIME_SQL}) IS NULL THEN 'timestamp' END,
      CASE WHEN ({long_sql('mmsi')}) IS NULL THEN 'mmsi' END,
      CASE WHEN ({double_sql('latitude')}) IS NULL THEN 'latitude' END,
      CASE WHEN ({double_sql('longitude')}) IS NULL THEN 'longitude' END,
      CASE WHEN sog IS NOT NULL AND ({double_sql('sog')}) IS NULL THEN 'sog' END,
      CASE WHEN cog IS NOT NULL AND ({double_sql('cog')}) IS NULL THEN 'cog' END,
      CASE WHEN heading IS NOT NULL AND ({double_sql('heading')}) IS NULL THEN 'heading' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ({FEED_BOUND_SQL}) WHERE status = 'accepted'
) WHERE len(reasons) > 0
"""

FEED_FILE_CHECK_SQL = f"""
SELECT l.file_path, l.status, l.missing_headers, l.data_lines,
       CASE WHEN l.status = 'accepted' THEN coalesce(q.bad, 0) ELSE 0 END AS bad_lines
FROM ({FEED_LAYOUTS_SQL}) l
LEFT JOIN (SELECT file_path, count(*) AS bad FROM ({QUARANTINE_BAD_ROWS_SQL}) GROUP BY file_path) q
  ON q.file_path = l.file_path
"""

ENCOUNTER_REPORT_FROM_TABLE_SQL = ENCOUNTER_REPORT_FROM_POSITIONS_SQL

# The same job on positions loaded from the feed: the CTE stands in for the table.
ENCOUNTER_REPORT_SQL = f"WITH positions AS ({LOAD_POSITIONS_SQL}) {ENCOUNTER_REPORT_FROM_POSITIONS_SQL}"

# ---- analytic jobs -------------------------------------------------------------------------

UTC_DAY_SQL = "CAST(timezone('UTC', {c}) AS DATE)"


def utc_day(c: str) -> str:
    return UTC_DAY_SQL.format(c=c)


VESSEL_PAIR_ENCOUNTERS_SQL = f"""
SELECT mmsi_a, mmsi_b, count(*) AS pair_count, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event, min(distance_meters) AS min_distance_meters,
       arg_min(event_timestamp, (distance_meters, time_delta_seconds, event_timestamp, timestamp_a, timestamp_b))
         AS closest_event_timestamp
FROM ({PROXIMITY_JOIN_SQL}) GROUP BY mmsi_a, mmsi_b
"""

ENCOUNTER_EPISODES_SQL = f"""
WITH p AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY mmsi_a, mmsi_b
             ORDER BY event_timestamp, timestamp_a, timestamp_b) AS prev_event
  FROM ({PROXIMITY_JOIN_SQL})
), s AS (
  SELECT *, sum(CASE WHEN prev_event IS NULL OR epoch(event_timestamp) - epoch(prev_event) > 600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, timestamp_a, timestamp_b
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM p
)
SELECT mmsi_a, mmsi_b, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end,
       count(*) AS pair_count, min(distance_meters) AS min_distance_meters
FROM s GROUP BY mmsi_a, mmsi_b, episode
"""

ENCOUNTER_HEATMAP_SQL = f"""
SELECT CAST(floor(event_latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(event_longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS pair_count, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
       min(distance_meters) AS min_distance_meters
FROM ({PROXIMITY_JOIN_SQL}) GROUP BY 1, 2
"""

ENCOUNTER_TYPE_MATRIX_SQL = f"""
WITH c AS ({CLEAN_TRACKS_SQL}), p AS ({PROXIMITY_JOIN_SQL}),
t AS (
  SELECT p.mmsi_a, p.mmsi_b, coalesce(ca.ship_type, 'unknown') AS ta, coalesce(cb.ship_type, 'unknown') AS tb
  FROM p LEFT JOIN c ca ON ca.mmsi = p.mmsi_a AND ca.timestamp = p.timestamp_a
         LEFT JOIN c cb ON cb.mmsi = p.mmsi_b AND cb.timestamp = p.timestamp_b
)
SELECT least(ta, tb) AS type_1, greatest(ta, tb) AS type_2, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
       count(*) AS report_pairs
FROM t GROUP BY 1, 2
"""

GHOST_REPORTS_SQL = f"""
WITH g AS (SELECT mmsi FROM ({LEG_KINEMATICS_SQL}) GROUP BY mmsi HAVING count(*) <= 2),
p AS (
  SELECT *, mmsi_a IN (SELECT mmsi FROM g) AS ga, mmsi_b IN (SELECT mmsi FROM g) AS gb FROM ({PROXIMITY_JOIN_SQL})
)
SELECT CASE WHEN ga THEN mmsi_a ELSE mmsi_b END AS ghost_mmsi, CASE WHEN ga THEN mmsi_b ELSE mmsi_a END AS host_mmsi,
       CASE WHEN ga THEN timestamp_a ELSE timestamp_b END AS ghost_timestamp,
       CASE WHEN ga THEN timestamp_b ELSE timestamp_a END AS host_timestamp, distance_meters
FROM p WHERE ga <> gb
"""

TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT {utc_day('timestamp')} AS day, CAST(floor(latitude * 100) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * 100) AS BIGINT) AS lon_cell, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM ({CLEAN_TRACKS_SQL}) GROUP BY 1, 2, 3
"""

CLEAN_LEGS_SQL = f"""
SELECT *, CASE WHEN pt IS NOT NULL AND epoch(timestamp) - epoch(pt) <= 1800
               THEN {haversine_sql('plat', 'plon', 'latitude', 'longitude')} END AS leg_km,
          CASE WHEN pt IS NOT NULL AND epoch(timestamp) - epoch(pt) <= 1800 AND epoch(timestamp) > epoch(pt)
               THEN {haversine_sql('plat', 'plon', 'latitude', 'longitude')} / ((epoch(timestamp) - epoch(pt)) / 3600.0)
                    / 1.852 END AS leg_knots
FROM (
  SELECT *, lag(timestamp) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM ({CLEAN_TRACKS_SQL}) WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp)
)
"""

VESSEL_DAILY_DISTANCE_SQL = f"""
SELECT mmsi, {utc_day('timestamp')} AS day, count(*) AS reports, coalesce(sum(leg_km), 0) AS distance_km,
       max(leg_knots) AS max_leg_knots
FROM ({CLEAN_LEGS_SQL}) GROUP BY 1, 2
"""

TOP_VESSELS_BY_DISTANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, mmsi) AS INTEGER) AS rank, mmsi, distance_km
FROM (SELECT mmsi, sum(distance_km) AS distance_km FROM ({VESSEL_DAILY_DISTANCE_SQL}) GROUP BY mmsi)
ORDER BY distance_km DESC, mmsi LIMIT 20
"""

VOYAGE_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT *, sum(CASE WHEN leg_km IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY mmsi ORDER BY timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM ({CLEAN_LEGS_SQL})
)
SELECT mmsi, min(timestamp) AS segment_start, max(timestamp) AS segment_end, count(*) AS reports,
       coalesce(sum(leg_km), 0) AS distance_km
FROM s GROUP BY mmsi, seg
"""

VESSEL_ACTIVITY_SUMMARY_SQL = f"""
WITH c AS (SELECT mmsi, count(*) AS n, min(timestamp) AS f, max(timestamp) AS l FROM ({CLEAN_TRACKS_SQL}) GROUP BY mmsi),
r AS (
  SELECT mmsi, count(*) AS raw_rows,
         count(*) FILTER (WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}) AS period_rows,
         count(*) FILTER (WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END} AND {VALID_CONDITION_SQL}
                          AND {haversine_sql('latitude', 'longitude', '55.225', '14.245')} <= 92.6) AS area_rows
  FROM positions GROUP BY mmsi
)
SELECT r.mmsi, raw_rows, period_rows, area_rows, coalesce(c.n, 0) AS clean_rows, c.f AS first_clean, c.l AS last_clean
FROM r LEFT JOIN c ON c.mmsi = r.mmsi
"""

VESSEL_SPEED_PROFILE_SQL = f"""
SELECT mmsi, count(*) AS reports, avg(sog) AS mean_sog, quantile_disc(sog, 0.5) AS median_sog, max(sog) AS max_sog
FROM ({CLEAN_TRACKS_SQL}) WHERE sog IS NOT NULL GROUP BY mmsi
"""

SHIP_TYPE_MIX_SQL = f"""
SELECT ship_type, count(DISTINCT mmsi) AS vessels, count(*) AS reports, avg(sog) AS avg_sog, max(sog) AS max_sog
FROM ({CLEAN_TRACKS_SQL}) GROUP BY ship_type
"""

HOURLY_TRAFFIC_SQL = f"""
WITH a AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, count(*) AS area_reports,
         count(DISTINCT mmsi) AS area_vessels
  FROM ({RADIUS_FILTER_SQL}) WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END} GROUP BY 1
), c AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, count(*) AS clean_reports
  FROM ({CLEAN_TRACKS_SQL}) GROUP BY 1
)
SELECT timezone('UTC', a.hour) AS hour, area_reports, area_vessels, coalesce(clean_reports, 0) AS clean_reports
FROM a LEFT JOIN c ON c.hour = a.hour
"""

TRACK_GAPS_SQL = f"""
SELECT mmsi, prev_timestamp AS gap_start, timestamp AS gap_end, seconds_from_prev AS gap_seconds,
       distance_from_prev_km AS gap_km
FROM ({LEG_KINEMATICS_SQL}) WHERE seconds_from_prev > 1800
"""

STOP_EPISODES_SQL = f"""
WITH l AS (
  SELECT mmsi, timestamp, latitude, longitude, NOT ({MOVING_SQL}) AS still FROM ({LEG_KINEMATICS_SQL})
), r AS (
  SELECT *, sum(CASE WHEN still AND (ps IS NULL OR NOT ps) THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(still) OVER (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude) AS ps FROM l)
)
SELECT mmsi, min(timestamp) AS stop_start, max(timestamp) AS stop_end, count(*) AS reports,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM r WHERE still GROUP BY mmsi, run
HAVING count(*) >= 2 AND epoch(max(timestamp)) - epoch(min(timestamp)) >= 600
"""

JUMP_COUNTS_SQL = f"""
SELECT mmsi, count(*) AS reports, count(*) FILTER (WHERE NOT {JUMP_OK_SQL}) AS rejected,
       (count(*) FILTER (WHERE NOT {JUMP_OK_SQL})) / count(*) AS rejected_share
FROM ({LEG_KINEMATICS_SQL}) GROUP BY mmsi
"""

DUPLICATE_REPORT_STATS_SQL = """
WITH e AS (SELECT *, count(*) AS n FROM positions GROUP BY ALL),
k AS (SELECT mmsi, timestamp, latitude, longitude, sum(n) AS n, count(*) AS variants FROM e GROUP BY 1, 2, 3, 4),
v AS (SELECT mmsi, sum(n) AS rows, sum(variants) AS dr, count(*) AS dk FROM k GROUP BY mmsi),
c AS (
  SELECT mmsi, count(*) AS conflict_seconds FROM (
    SELECT mmsi, timestamp FROM k WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY mmsi, timestamp HAVING count(*) >= 2
  ) GROUP BY mmsi
)
SELECT v.mmsi, CAST(rows AS BIGINT) AS rows, CAST(rows - dr AS BIGINT) AS exact_copies,
       CAST(rows - dk AS BIGINT) AS key_copies, coalesce(c.conflict_seconds, 0) AS conflict_seconds
FROM v LEFT JOIN c ON c.mmsi = v.mmsi
"""

NAME_SQL = "nullif(ltrim(regexp_replace(vessel_name, '[@ ]+$', '')), '')"


def nan_sql(c: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's isnan misses (by their text form)."""
    return f"(isnan({c}) OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT unnest(['latitude_null', 'latitude_nan', 'latitude_out_of_range', 'longitude_null', 'longitude_out_of_range',
               'zero_point', 'sog_null', 'sog_not_available', 'sog_out_of_range', 'cog_not_available',
               'heading_not_available', 'nav_status_null', 'name_missing', 'before_period', 'after_period',
               'received_before_sent']) AS "check",
       unnest([
         count(*) FILTER (WHERE latitude IS NULL),
         count(*) FILTER (WHERE {nan_sql('latitude')}),
         count(*) FILTER (WHERE NOT {nan_sql('latitude')} AND (latitude < -90 OR latitude > 90)),
         count(*) FILTER (WHERE longitude IS NULL),
         count(*) FILTER (WHERE NOT {nan_sql('longitude')} AND (longitude < -180 OR longitude > 180)),
         count(*) FILTER (WHERE latitude = 0 AND longitude = 0),
         count(*) FILTER (WHERE sog IS NULL),
         count(*) FILTER (WHERE sog = 102.3),
         count(*) FILTER (WHERE NOT {nan_sql('sog')} AND sog <> 102.3 AND (sog < 0 OR sog > 80)),
         count(*) FILTER (WHERE cog = 360),
         count(*) FILTER (WHERE heading = 511),
         count(*) FILTER (WHERE nav_status IS NULL),
         count(*) FILTER (WHERE {NAME_SQL} IS NULL),
         count(*) FILTER (WHERE timestamp < {PERIOD_START}),
         count(*) FILTER (WHERE timestamp >= {PERIOD_END}),
         count(*) FILTER (WHERE received_at < timestamp)
       ]) AS rows
FROM positions
"""

LATE_ARRIVALS_SQL = f"""
SELECT {utc_day('timestamp')} AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch(received_at) - epoch(timestamp) > 300) AS late_5min,
       count(*) FILTER (WHERE epoch(received_at) - epoch(timestamp) > 3600) AS late_1h,
       CAST(max(epoch(received_at) - epoch(timestamp)) AS BIGINT) AS max_delay_seconds
FROM positions GROUP BY 1
"""

VESSEL_NAMES_SQL = f"""
SELECT mmsi, arg_min(name, (-epoch_us(timestamp), name)) AS current_name, count(*) AS named_reports
FROM (SELECT mmsi, timestamp, {NAME_SQL} AS name FROM positions) WHERE name IS NOT NULL GROUP BY mmsi
"""

NAME_HISTORY_SQL = f"""
WITH n AS (SELECT mmsi, timestamp, {NAME_SQL} AS name FROM positions),
r AS (
  SELECT *, sum(CASE WHEN pn IS NULL OR pn <> name THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi ORDER BY timestamp, name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(name) OVER (PARTITION BY mmsi ORDER BY timestamp, name) AS pn FROM n WHERE name IS NOT NULL)
), g AS (SELECT mmsi, run, any_value(name) AS name, min(timestamp) AS valid_from FROM r GROUP BY mmsi, run)
SELECT mmsi, name, valid_from, lead(valid_from) OVER (PARTITION BY mmsi ORDER BY run) AS valid_to FROM g
"""

VALID_DEDUPED_SQL = f"SELECT * FROM ({DEDUPE_POSITIONS_SQL}) WHERE {VALID_CONDITION_SQL}"

AREA_INSIDE_SQL = f"""
SELECT p.*, w.area_id, w.period_start, w.period_end,
       (p.timestamp >= w.period_start AND p.timestamp < w.period_end
        AND {haversine_sql('p.latitude', 'p.longitude', 'w.center_lat', 'w.center_lon')} <= w.radius_km) AS inside
FROM ({VALID_DEDUPED_SQL}) p, watch_areas w
"""

WATCH_AREA_MEMBERSHIP_SQL = f"""
SELECT area_id, mmsi, count(*) AS reports, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({AREA_INSIDE_SQL}) WHERE inside GROUP BY area_id, mmsi
"""

GEOFENCE_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT *, lag(inside) OVER (PARTITION BY area_id, mmsi ORDER BY timestamp, latitude, longitude) AS prev_inside
  FROM ({AREA_INSIDE_SQL}) WHERE timestamp >= period_start AND timestamp < period_end
)
SELECT area_id, mmsi, timestamp, latitude, longitude,
       CASE WHEN inside THEN 'enter' ELSE 'exit' END AS transition
FROM s WHERE (inside AND (prev_inside IS NULL OR NOT prev_inside)) OR (NOT inside AND prev_inside)
"""

REVIEW_LABEL_CONSENSUS_SQL = """
WITH v AS (
  SELECT mmsi_a, mmsi_b, event_time, verdict, count(*) AS n, max(reviewed_at) AS latest
  FROM encounter_reviews WHERE verdict IS NOT NULL GROUP BY ALL
), c AS (
  SELECT mmsi_a, mmsi_b, event_time, arg_min(verdict, (-n, -epoch_us(latest), verdict)) AS consensus,
         count(*) AS kinds
  FROM v GROUP BY ALL
), t AS (SELECT mmsi_a, mmsi_b, event_time, count(*) AS reviews FROM encounter_reviews GROUP BY ALL)
SELECT t.mmsi_a, t.mmsi_b, t.event_time, t.reviews, c.consensus, coalesce(c.kinds, 0) <= 1 AS agreed
FROM t LEFT JOIN c USING (mmsi_a, mmsi_b, event_time)
"""


def _support_join_sql(pairs_sql: str) -> str:
    return f"""
WITH p AS ({pairs_sql}), t AS ({CLEAN_TRACKS_SQL}),
s AS (
  SELECT p.*,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_a AND abs(epoch(t.timestamp) - epoch(p.event_timestamp)) <= 600)
      AS points_a,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_a AND t.timestamp < p.event_timestamp
       AND epoch(p.event_timestamp) - epoch(t.timestamp) <= 600) AS points_before_a,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_a AND t.timestamp > p.event_timestamp
       AND epoch(t.timestamp) - epoch(p.event_timestamp) <= 600) AS points_after_a,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_b AND abs(epoch(t.timestamp) - epoch(p.event_timestamp)) <= 600)
      AS points_b,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_b AND t.timestamp < p.event_timestamp
       AND epoch(p.event_timestamp) - epoch(t.timestamp) <= 600) AS points_before_b,
    (SELECT count(*) FROM t WHERE t.mmsi = p.mmsi_b AND t.timestamp > p.event_timestamp
       AND epoch(t.timestamp) - epoch(p.event_timestamp) <= 600) AS points_after_b
  FROM p
)
SELECT * FROM s WHERE points_a >= 5 AND points_b >= 5 AND points_before_a >= 2 AND points_after_a >= 2
  AND points_before_b >= 2 AND points_after_b >= 2
"""


ALL_VALIDATED_ENCOUNTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {ENCOUNTER_ORDER_SQL}) AS rank, mmsi_a, mmsi_b, timestamp_a, timestamp_b,
       event_timestamp, distance_meters, time_delta_seconds, points_a, points_before_a, points_after_a,
       points_b, points_before_b, points_after_b
FROM ({_support_join_sql(PROXIMITY_JOIN_SQL)})
"""

DAILY_CLOSEST_ENCOUNTERS_SQL = f"""
WITH d AS (
  SELECT *, {utc_day('event_timestamp')} AS day,
         CAST(row_number() OVER (PARTITION BY {utc_day('event_timestamp')} ORDER BY {ENCOUNTER_ORDER_SQL}) AS INTEGER)
           AS rank_in_day
  FROM ({PROXIMITY_JOIN_SQL})
), top AS (SELECT * FROM d WHERE rank_in_day <= 50)
SELECT day, rank_in_day, mmsi_a, mmsi_b, event_timestamp, distance_meters, time_delta_seconds, points_a,
       points_before_a, points_after_a, points_b, points_before_b, points_after_b
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rank_in_day) AS k FROM ({_support_join_sql('SELECT * FROM top')}))
WHERE k = 1
"""

PARTITION_POSITIONS_SQL = f"SELECT {utc_day('timestamp')} AS day, count(*) AS rows FROM positions GROUP BY 1"

POSITIONS_UPSERT_SQL = """
SELECT timestamp, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type, mobile_type,
       received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY received_at DESC,
         sog ASC NULLS LAST, cog ASC NULLS LAST, heading ASC NULLS LAST, nav_status ASC NULLS LAST,
         vessel_name ASC NULLS LAST, ship_type ASC NULLS LAST, mobile_type ASC NULLS LAST) AS rn
  FROM positions WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE rn = 1
"""

RESAMPLED_TRACKS_SQL = f"""
WITH l AS (
  SELECT mmsi, epoch(pt) AS t0, plat AS lat0, plon AS lon0, epoch(timestamp) AS t1, latitude AS lat1,
         longitude AS lon1
  FROM ({CLEAN_LEGS_SQL}) WHERE leg_km IS NOT NULL
), m AS (
  SELECT *, unnest(generate_series(CAST(ceil(t0 / 60) * 60 AS BIGINT), CAST(floor(t1 / 60) * 60 AS BIGINT), 60)) AS ms
  FROM l
)
SELECT DISTINCT mmsi, to_timestamp(ms) AS minute,
  CASE WHEN ms = t0 THEN lat0 WHEN ms = t1 THEN lat1 ELSE lat0 + ((lat1 - lat0) * (ms - t0)) / (t1 - t0) END AS latitude,
  CASE WHEN ms = t0 THEN lon0 WHEN ms = t1 THEN lon1 ELSE lon0 + ((lon1 - lon0) * (ms - t0)) / (t1 - t0) END AS longitude
FROM m
"""


def _minute_pairs_sql(max_m: float) -> str:
    return f"""
WITH r AS ({RESAMPLED_TRACKS_SQL})
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute,
       1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_meters
FROM r a JOIN r b ON a.minute = b.minute AND a.mmsi < b.mmsi
WHERE 1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= {max_m}
"""


INTERPOLATED_ENCOUNTERS_SQL = _minute_pairs_sql(100)

CONVOY_DETECTION_SQL = f"""
WITH j AS ({_minute_pairs_sql(500)}),
r AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR epoch(minute) - epoch(pm) <> 60 THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(minute) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute) AS pm FROM j)
)
SELECT mmsi_a, mmsi_b, min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS minutes,
       max(distance_meters) AS max_distance_meters
FROM r GROUP BY mmsi_a, mmsi_b, run HAVING count(*) >= 10
"""

COLLISION_FORECAST_SQL = f"""
WITH r AS ({RESAMPLED_TRACKS_SQL}),
s AS (
  SELECT n.*, n.latitude - p.latitude AS dlat, n.longitude - p.longitude AS dlon
  FROM r n JOIN r p ON p.mmsi = n.mmsi AND epoch(p.minute) = epoch(n.minute) - 60
), j AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute,
         1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_meters,
         (b.longitude - a.longitude) * 111.320 * cos(radians(a.latitude)) AS x, (b.latitude - a.latitude) * 110.574 AS y,
         (b.dlon - a.dlon) * 111.320 * cos(radians(a.latitude)) AS u, (b.dlat - a.dlat) * 110.574 AS v
  FROM s a JOIN s b ON a.minute = b.minute AND a.mmsi < b.mmsi
), t AS (SELECT *, -(x * u + y * v) / (u * u + v * v) AS m FROM j WHERE distance_meters <= 5000 AND sqrt(u * u + v * v) * 60 / 1.852 >= 0.5)
SELECT mmsi_a, mmsi_b, minute, distance_meters, m AS minutes_to_closest,
       1000 * sqrt(pow(x + m * u, 2) + pow(y + m * v, 2)) AS predicted_distance_meters
FROM t WHERE m > 0 AND m <= 10 AND 1000 * sqrt(pow(x + m * u, 2) + pow(y + m * v, 2)) <= 100
"""

ENCOUNTER_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT mmsi_a AS s, mmsi_b AS d FROM ({PROXIMITY_JOIN_SQL})
  UNION SELECT DISTINCT mmsi_b, mmsi_a FROM ({PROXIMITY_JOIN_SQL})
), reach(node, label) AS (
  SELECT s, s FROM e
  UNION
  SELECT e.d, reach.label FROM reach JOIN e ON e.s = reach.node
), c AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS mmsi, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""

# ---- streaming jobs: their final results, stated over the whole table -----------------------

FIRST_ARRIVAL_ORDER_SQL = (
    "received_at ASC, sog ASC NULLS LAST, cog ASC NULLS LAST, heading ASC NULLS LAST, nav_status ASC NULLS LAST, "
    "vessel_name ASC NULLS LAST, ship_type ASC NULLS LAST, mobile_type ASC NULLS LAST"
)

STREAMING_DEDUPE_STORE_SQL = f"""
SELECT timestamp, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type, mobile_type,
       received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY {FIRST_ARRIVAL_ORDER_SQL}) AS rn
  FROM positions WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE rn = 1
"""

STREAMING_LAST_POSITION_SQL = f"""
SELECT mmsi, timestamp, latitude, longitude, sog, cog, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp DESC, received_at ASC, latitude ASC,
                               longitude ASC, sog ASC NULLS LAST) AS rn
  FROM positions WHERE {VALID_CONDITION_SQL}
) WHERE rn = 1
"""

STREAMING_AREA_ALERTS_SQL = f"""
WITH i AS (
  SELECT p.*, w.area_id FROM positions p, watch_areas w
  WHERE {VALID_CONDITION_SQL.replace('mmsi', 'p.mmsi').replace('timestamp', 'p.timestamp').replace('latitude', 'p.latitude').replace('longitude', 'p.longitude')}
    AND p.timestamp >= w.period_start AND p.timestamp < w.period_end
    AND {haversine_sql('p.latitude', 'p.longitude', 'w.center_lat', 'w.center_lon')} <= w.radius_km
)
SELECT area_id, mmsi, arg_min(timestamp, (timestamp, latitude, longitude)) AS first_timestamp,
       arg_min(latitude, (timestamp, latitude, longitude)) AS latitude,
       arg_min(longitude, (timestamp, latitude, longitude)) AS longitude, min(received_at) AS alerted_at
FROM i GROUP BY area_id, mmsi
"""

ELIGIBLE_REPORTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY {FIRST_ARRIVAL_ORDER_SQL}) AS rn
  FROM ({RADIUS_FILTER_SQL})
  WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END} AND sog >= 0.5 AND sog <= 80
    AND NOT (lower(coalesce(nav_status, '')) LIKE '%at anchor%' OR lower(coalesce(nav_status, '')) LIKE '%anchored%'
             OR lower(coalesce(nav_status, '')) LIKE '%moored%' OR lower(coalesce(nav_status, '')) LIKE '%aground%'
             OR lower(coalesce(nav_status, '')) LIKE '%not defined%')
) WHERE rn = 1
"""

STREAMING_ENCOUNTER_ALERTS_SQL = f"""
WITH e AS ({ELIGIBLE_REPORTS_SQL})
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.timestamp AS timestamp_a, b.timestamp AS timestamp_b,
       1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_meters,
       greatest(a.received_at, b.received_at) AS alerted_at
FROM e a JOIN e b ON a.mmsi < b.mmsi AND b.timestamp >= a.timestamp - INTERVAL 60 SECOND
 AND b.timestamp <= a.timestamp + INTERVAL 60 SECOND
WHERE 1000 * {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 100
"""

STREAMING_TRAFFIC_COUNTS_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(timestamp) / 600) * 600 AS BIGINT)) AS window_start,
       count(DISTINCT (mmsi, timestamp, latitude, longitude)) AS reports, count(DISTINCT mmsi) AS vessels,
       count(*) AS raw_rows
FROM ({RADIUS_FILTER_SQL}) WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}
GROUP BY 1
"""

INCREMENTAL_FEED_INGEST_SQL = f"""
SELECT * FROM ({PARSE_REPORTS_SQL}) WHERE timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}
"""

INCREMENTAL_ENCOUNTER_SCAN_SQL = PROXIMITY_JOIN_SQL

ITERATIVE_JUMP_FILTER_SQL = f"""
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude) AS rn
  FROM (SELECT {POSITION_COLUMNS_SQL}, distance_to_center_km FROM ({LEG_KINEMATICS_SQL}))
), walk(mmsi, rn, kept, k_ts, k_lat, k_lon) AS (
  SELECT mmsi, rn, true, timestamp, latitude, longitude FROM r WHERE rn = 1
  UNION ALL
  SELECT r.mmsi, r.rn, ok, CASE WHEN ok THEN r.timestamp ELSE w.k_ts END,
         CASE WHEN ok THEN r.latitude ELSE w.k_lat END, CASE WHEN ok THEN r.longitude ELSE w.k_lon END
  FROM walk w JOIN r ON r.mmsi = w.mmsi AND r.rn = w.rn + 1,
  LATERAL (SELECT epoch(r.timestamp) > epoch(w.k_ts) AND
                  {haversine_sql('w.k_lat', 'w.k_lon', 'r.latitude', 'r.longitude')}
                  / ((epoch(r.timestamp) - epoch(w.k_ts)) / 3600.0) / 1.852 <= 80 AS ok)
)
SELECT {POSITION_COLUMNS_SQL}, distance_to_center_km FROM r JOIN walk USING (mmsi, rn) WHERE kept
"""

STREAMING_TRACK_CLEANING_SQL = CLEAN_TRACKS_SQL

SILENT_VESSEL_ALERTS_SQL = f"""
WITH v AS ({VALID_POSITIONS_SQL})
SELECT mmsi, timestamp AS last_timestamp, min((latitude, longitude))[1] AS latitude, min((latitude, longitude))[2] AS longitude,
       timestamp + INTERVAL 30 MINUTE AS alerted_at
FROM v WHERE received_at <= timestamp + INTERVAL 30 MINUTE
  AND timestamp + INTERVAL 30 MINUTE <= (SELECT max(received_at) FROM positions)
  AND NOT EXISTS (SELECT 1 FROM v n WHERE n.mmsi = v.mmsi AND n.timestamp > v.timestamp AND n.received_at <= v.timestamp + INTERVAL 30 MINUTE)
GROUP BY mmsi, timestamp
"""

INCIDENT_REPORT_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY {ENCOUNTER_ORDER_SQL}) AS rank FROM ({_support_join_sql(PROXIMITY_JOIN_SQL)})),
p AS (SELECT *, lag(event_timestamp) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, timestamp_a, timestamp_b) AS before FROM v),
r AS (
  SELECT *, sum(CASE WHEN before IS NULL OR epoch(event_timestamp) - epoch(before) > 600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, timestamp_a, timestamp_b) AS episode
  FROM p
), e AS (
  SELECT *, min(event_timestamp) OVER w AS episode_start, max(event_timestamp) OVER w AS episode_end, min(rank) OVER w AS best
  FROM r WINDOW w AS (PARTITION BY mmsi_a, mmsi_b, episode)
), n AS ({VESSEL_NAMES_SQL}), c AS ({REVIEW_LABEL_CONSENSUS_SQL})
SELECT e.mmsi_a, a.current_name AS name_a, e.mmsi_b, b.current_name AS name_b, episode_start, episode_end, event_timestamp,
       event_latitude, event_longitude, distance_meters,
       CASE WHEN cog_a >= 0 AND cog_a < 360 AND cog_b >= 0 AND cog_b < 360
            THEN least(abs(cog_a - cog_b), 360 - abs(cog_a - cog_b)) END AS course_angle,
       (SELECT c.consensus FROM c WHERE c.mmsi_a = e.mmsi_a AND c.mmsi_b = e.mmsi_b
          AND c.event_time BETWEEN episode_start - INTERVAL 120 SECOND AND episode_end + INTERVAL 120 SECOND
        ORDER BY abs(epoch_us(c.event_time) - epoch_us(e.event_timestamp)), c.event_time LIMIT 1) AS verdict
FROM e LEFT JOIN n a ON a.mmsi = e.mmsi_a LEFT JOIN n b ON b.mmsi = e.mmsi_b WHERE rank = best
"""

NEAREST_HELPERS_SQL = f"""
WITH i AS ({INCIDENT_REPORT_SQL}), v AS (SELECT * FROM ({VALID_POSITIONS_SQL}) WHERE mobile_type <> 'Base Station'),
h AS (
  SELECT i.mmsi_a, i.mmsi_b, i.episode_start, i.event_latitude, i.event_longitude, v.mmsi AS helper_mmsi, v.timestamp AS last_report, v.latitude, v.longitude,
         row_number() OVER (PARTITION BY i.mmsi_a, i.mmsi_b, i.episode_start, v.mmsi ORDER BY v.timestamp DESC, v.latitude, v.longitude) AS nth
  FROM i JOIN v ON v.timestamp <= i.event_timestamp AND v.timestamp >= i.event_timestamp - INTERVAL 10 MINUTE AND v.mmsi NOT IN (i.mmsi_a, i.mmsi_b)
), d AS (
  SELECT mmsi_a, mmsi_b, episode_start, helper_mmsi, last_report,
         {haversine_sql('latitude', 'longitude', 'event_latitude', 'event_longitude')} AS distance_km FROM h WHERE nth = 1
), k AS (SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, episode_start ORDER BY distance_km, helper_mmsi) AS rank FROM d)
SELECT mmsi_a, mmsi_b, episode_start, rank, helper_mmsi, distance_km, last_report FROM k WHERE rank <= 5
"""
