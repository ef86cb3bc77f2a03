-- Weather payloads as long rows of field, instant, unit and value.
WITH p AS (
    SELECT payload_id, series_id, requested_start, requested_end, fetched_at,
           json_extract(payload, '$.hourly') AS h, json_extract(payload, '$.hourly_units') AS u
    FROM weather_payloads
),
ok AS (
    SELECT * FROM p
    WHERE h IS NOT NULL AND json_type(h) = 'OBJECT' AND json_extract(h, '$.time') IS NOT NULL
),
fields AS (
    SELECT payload_id, series_id, fetched_at, h, u, unnest(json_keys(h)) AS field FROM ok
),
even AS (
    SELECT payload_id FROM fields
    GROUP BY payload_id
    HAVING bool_and(coalesce(json_type(json_extract(h, '$."' || field || '"')) = 'ARRAY'
                    AND json_array_length(json_extract(h, '$."' || field || '"'))
                        = json_array_length(json_extract(h, '$.time')), false))
),
cells AS (
    SELECT f.payload_id, f.series_id, f.fetched_at, f.h, f.u, f.field,
           unnest(range(CAST(json_array_length(json_extract(f.h, '$."' || f.field || '"')) AS BIGINT))) AS i
    FROM fields f JOIN even USING (payload_id)
    WHERE f.field <> 'time'
)
SELECT payload_id, series_id, fetched_at,
       strptime(json_extract_string(h, '$.time[' || i || ']'), '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS observed_at,
       field,
       json_extract_string(u, '$."' || field || '"') AS unit,
       TRY_CAST(json_extract_string(h, '$."' || field || '"[' || i || ']') AS DOUBLE) AS value
FROM cells
