-- Payloads the lead-2 ingest rejects, with the first failing reason.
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
)
SELECT payload_id, series_id, reason FROM checked WHERE reason IS NOT NULL
