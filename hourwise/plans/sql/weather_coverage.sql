-- Per series and local month: hours with load, with lead-2 weather, and the complete share.
WITH placed AS (
    SELECT * FROM load_readings WHERE observed_at IS NOT NULL
),
newest AS (
    SELECT p.*
    FROM placed p
    JOIN (SELECT series_id, observed_at, max(source_fetched_at) AS last_fetch
          FROM placed GROUP BY series_id, observed_at) m
      ON p.series_id = m.series_id AND p.observed_at = m.observed_at
     AND p.source_fetched_at = m.last_fetch
),
latest AS (
    SELECT series_id, observed_at,
           max(source_fetched_at) AS source_fetched_at,
           count(DISTINCT actual_load_mw)
             + max(CASE WHEN actual_load_mw IS NULL THEN 1 ELSE 0 END) AS n_texts,
           max(actual_load_mw) AS text,
           max(area_code) AS area_code,
           max(source) AS source
    FROM newest
    GROUP BY series_id, observed_at
),
store AS (
    SELECT series_id, observed_at,
           CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
                THEN TRY_CAST(trim(text) AS DOUBLE) END AS actual_load_mw,
           area_code, source, source_fetched_at
    FROM latest
    WHERE n_texts = 1
),
bad_series AS (
    SELECT DISTINCT series_id FROM latest WHERE n_texts > 1
),
clean AS (
    SELECT series_id, observed_at, actual_load_mw
    FROM store
    WHERE series_id NOT IN (SELECT series_id FROM bad_series)
),
hours AS (
    SELECT series_id, date_trunc('hour', observed_at) AS observed_at,
           CASE WHEN count(actual_load_mw) > 0
                THEN list_reduce(list_sort(list(actual_load_mw) FILTER (WHERE actual_load_mw IS NOT NULL)),
                                 lambda a, b: a + b) / count(actual_load_mw) END AS actual_load_mw,
           count(actual_load_mw) AS valid_readings
    FROM clean
    GROUP BY 1, 2
),
extent AS (
    SELECT series_id, min(observed_at) AS t0, max(observed_at) AS t1 FROM hours GROUP BY 1
),
hourly AS (
    SELECT s.series_id, s.observed_at, h.actual_load_mw,
           coalesce(h.valid_readings, 0)::INTEGER AS valid_readings
    FROM (SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS observed_at
          FROM extent) s
    LEFT JOIN hours h USING (series_id, observed_at)
),
p AS (
    SELECT payload_id, series_id, requested_start, requested_end, fetched_at,
           json_extract(payload, '$.hourly') AS h, json_extract(payload, '$.hourly_units') AS u
    FROM weather_payloads
),
checked AS (
    SELECT *,
        CASE
          WHEN h IS NULL OR json_type(h) <> 'OBJECT' THEN 'no_hourly'
          WHEN json_type(json_extract(h, '$.time')) IS DISTINCT FROM 'ARRAY'
            OR json_type(json_extract(h, '$.apparent_temperature_previous_day2')) IS DISTINCT FROM 'ARRAY'
            OR json_type(json_extract(h, '$.dew_point_2m_previous_day2')) IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
          WHEN coalesce(json_extract_string(u, '$.apparent_temperature_previous_day2'), '') <> '°C'
            OR coalesce(json_extract_string(u, '$.dew_point_2m_previous_day2'), '') <> '°C' THEN 'bad_unit'
          WHEN json_array_length(json_extract(h, '$.apparent_temperature_previous_day2')) <> json_array_length(json_extract(h, '$.time'))
            OR json_array_length(json_extract(h, '$.dew_point_2m_previous_day2')) <> json_array_length(json_extract(h, '$.time')) THEN 'uneven_arrays'
        END AS reason
    FROM p
),
cells AS (
    SELECT payload_id, series_id, requested_start, requested_end, fetched_at, h,
           unnest(range(CAST(json_array_length(json_extract(h, '$.time')) AS BIGINT))) AS i
    FROM checked WHERE reason IS NULL
),
wrows AS (
    SELECT payload_id, series_id, fetched_at,
           strptime(json_extract_string(h, '$.time[' || i || ']'), '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS observed_at,
           TRY_CAST(json_extract_string(h, '$.apparent_temperature_previous_day2[' || i || ']') AS DOUBLE) AS apparent_temperature,
           TRY_CAST(json_extract_string(h, '$.dew_point_2m_previous_day2[' || i || ']') AS DOUBLE) AS dew_point_2m,
           requested_start, requested_end
    FROM cells
),
weather AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id, observed_at ORDER BY fetched_at DESC, payload_id DESC) AS k
        FROM wrows r
        WHERE observed_at >= CAST(requested_start AS TIMESTAMP) AT TIME ZONE 'UTC'
          AND observed_at < CAST(requested_end + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
    ) WHERE k = 1
),
joined AS (
    SELECT h.series_id, h.observed_at, h.actual_load_mw, w.apparent_temperature, w.dew_point_2m
    FROM hourly h LEFT JOIN weather w USING (series_id, observed_at)
)
SELECT series_id, CAST(date_trunc('month', CAST(observed_at AT TIME ZONE 'Europe/Amsterdam' AS DATE)) AS DATE) AS local_month,
       count(*) AS hours,
       count(*) FILTER (WHERE actual_load_mw IS NOT NULL) AS load_hours,
       count(*) FILTER (WHERE apparent_temperature IS NOT NULL AND dew_point_2m IS NOT NULL) AS weather_hours,
       count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND apparent_temperature IS NOT NULL AND dew_point_2m IS NOT NULL) AS complete_hours,
       count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND apparent_temperature IS NOT NULL AND dew_point_2m IS NOT NULL) / count(*) AS complete_share
FROM joined GROUP BY 1, 2
