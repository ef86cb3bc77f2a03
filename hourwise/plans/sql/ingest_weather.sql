-- Hourly weather store from the lead-2 fields, newest fetch winning.
WITH p AS (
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
)
SELECT series_id, observed_at, apparent_temperature, dew_point_2m, 2 AS lead_days,
       'open_meteo_previous_runs' AS source, payload_id, fetched_at
FROM weather
