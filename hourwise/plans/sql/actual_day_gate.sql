-- Per forecast request, completeness of the forecast day's actuals.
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
present AS (
    SELECT series_id, CAST(observed_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date, count(actual_load_mw) AS present_hours
    FROM hourly GROUP BY 1, 2
),
requests AS (SELECT DISTINCT series_id, forecast_date FROM forecast_runs),
checked AS (
    SELECT r.series_id, r.forecast_date,
           CAST(epoch((CAST(r.forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) - epoch((CAST(r.forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) AS INTEGER) // 3600 AS expected_hours,
           CAST(epoch((CAST(r.forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) - epoch((CAST(r.forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) AS INTEGER) // 3600 - coalesce(p.present_hours, 0) AS missing_hours
    FROM requests r
    LEFT JOIN present p ON p.series_id = r.series_id AND p.local_date = r.forecast_date
)
SELECT series_id, forecast_date, expected_hours::INTEGER AS expected_hours, missing_hours::INTEGER AS missing_hours,
       CASE WHEN missing_hours = 0 THEN 'complete' ELSE 'incomplete' END AS status,
       CASE WHEN missing_hours > 0 THEN forecast_date END AS reload_start,
       CASE WHEN missing_hours > 0 THEN CAST(forecast_date + 1 AS DATE) END AS reload_end
FROM checked
