-- Model inputs of each forecast request's local day from its prior seven days.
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
folded AS (
    SELECT series_id, observed_at AT TIME ZONE 'Europe/Amsterdam' AS clock,
           avg(actual_load_mw) AS load, count(actual_load_mw) AS n_values
    FROM hourly
    GROUP BY 1, 2
),
clock_extent AS (
    SELECT series_id, min(clock) AS c0, max(clock) AS c1 FROM folded GROUP BY 1
),
grid AS (
    SELECT g.series_id, g.clock, f.load, coalesce(f.n_values, 0)::INTEGER AS n_values
    FROM (SELECT series_id, unnest(generate_series(c0, c1, INTERVAL 1 HOUR)) AS clock
          FROM clock_extent) g
    LEFT JOIN folded f USING (series_id, clock)
),
filled AS (
    SELECT g.series_id, g.clock,
           CASE WHEN ((g.clock AT TIME ZONE 'Europe/Amsterdam') AT TIME ZONE 'Europe/Amsterdam') <> g.clock
                THEN (p.load + n.load) / 2 ELSE g.load END AS load_filled,
           ((g.clock AT TIME ZONE 'Europe/Amsterdam') AT TIME ZONE 'Europe/Amsterdam') <> g.clock AS filled
    FROM grid g
    LEFT JOIN grid p ON p.series_id = g.series_id AND p.clock = g.clock - INTERVAL 1 HOUR
    LEFT JOIN grid n ON n.series_id = g.series_id AND n.clock = g.clock + INTERVAL 1 HOUR
),
requests AS (SELECT DISTINCT series_id, forecast_date FROM forecast_runs),
req_hours AS (
    SELECT series_id, forecast_date,
           unnest(generate_series((CAST(forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam'), (CAST(forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam') - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS valid_at
    FROM requests
),
target_clock AS (
    SELECT t.*, t.valid_at AT TIME ZONE 'Europe/Amsterdam' AS clock FROM req_hours t
),
target_mean AS (
    SELECT t.series_id, t.valid_at,
           CASE WHEN count(b.load_filled) = 24 THEN avg(b.load_filled) END AS m
    FROM target_clock t
    JOIN filled b ON b.series_id = t.series_id
     AND b.clock BETWEEN t.clock - INTERVAL 47 HOUR AND t.clock - INTERVAL 24 HOUR
    GROUP BY 1, 2
),
target_lags AS (
    SELECT t.*, d1.load_filled AS load_lag_1d_same_clock_hour, d7.load_filled AS load_lag_7d_same_clock_hour,
           m.m AS load_mean_24_clock_hours_ending_1d_ago
    FROM target_clock t
    LEFT JOIN filled d1 ON d1.series_id = t.series_id AND d1.clock = t.clock - INTERVAL 1 DAY
    LEFT JOIN filled d7 ON d7.series_id = t.series_id AND d7.clock = t.clock - INTERVAL 7 DAY
    LEFT JOIN target_mean m ON m.series_id = t.series_id AND m.valid_at = t.valid_at
),
holiday_days AS (
    SELECT holiday_date AS local_date,
           array_to_string(list_sort(list_distinct(list(holiday_name))), '; ') AS holiday_name
    FROM holiday_calendar GROUP BY 1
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
)
SELECT l.series_id, l.valid_at, l.load_lag_1d_same_clock_hour, l.load_lag_7d_same_clock_hour,
       l.load_mean_24_clock_hours_ending_1d_ago,
       CAST(hour((l.valid_at AT TIME ZONE 'Europe/Amsterdam')) AS SMALLINT) AS hour,
       CAST(isodow((l.valid_at AT TIME ZONE 'Europe/Amsterdam')) - 1 AS SMALLINT) AS day_of_week,
       CAST(month((l.valid_at AT TIME ZONE 'Europe/Amsterdam')) AS SMALLINT) AS month,
       CAST(CASE WHEN isodow((l.valid_at AT TIME ZONE 'Europe/Amsterdam')) >= 6 THEN 1 ELSE 0 END AS SMALLINT) AS weekend,
       CAST(CASE WHEN hd.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS SMALLINT) AS is_holiday,
       coalesce(hd.holiday_name, 'none') AS holiday_name,
       w.apparent_temperature, w.dew_point_2m, l.forecast_date
FROM target_lags l
LEFT JOIN holiday_days hd ON hd.local_date = CAST(l.valid_at AT TIME ZONE 'Europe/Amsterdam' AS DATE)
LEFT JOIN weather w ON w.series_id = l.series_id AND w.observed_at = l.valid_at
