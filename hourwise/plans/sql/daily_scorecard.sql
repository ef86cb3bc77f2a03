-- Daily scorecard of every stored run against actuals.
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
with_actuals AS (
    SELECT v.*, r.series_id, r.forecast_date, h.actual_load_mw,
           CASE WHEN h.actual_load_mw IS NOT NULL THEN v.valid_at END AS actual_observed_at
    FROM forecast_values v
    LEFT JOIN forecast_runs r USING (run_id)
    LEFT JOIN hourly h ON h.series_id = r.series_id AND h.observed_at = v.valid_at
)
SELECT run_id, forecast_date AS valid_date,
       count(actual_load_mw)::INTEGER AS evaluated_rows,
       avg(abs(actual_load_mw - point_forecast_mw)) AS point_mae_mw,
       CASE WHEN count(*) FILTER (WHERE actual_load_mw = 0) = 0
            THEN 100 * avg(abs(actual_load_mw - point_forecast_mw) / abs(NULLIF(actual_load_mw, 0))) END AS point_mape_percent,
       CASE WHEN count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND q10_forecast_mw IS NULL) = 0
            THEN avg(greatest(0.1 * (actual_load_mw - q10_forecast_mw), -0.9 * (actual_load_mw - q10_forecast_mw))) END AS q10_pinball_loss,
       CASE WHEN count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND q50_forecast_mw IS NULL) = 0
            THEN avg(greatest(0.5 * (actual_load_mw - q50_forecast_mw), -0.5 * (actual_load_mw - q50_forecast_mw))) END AS q50_pinball_loss,
       CASE WHEN count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND q90_forecast_mw IS NULL) = 0
            THEN avg(greatest(0.9 * (actual_load_mw - q90_forecast_mw), -0.1 * (actual_load_mw - q90_forecast_mw))) END AS q90_pinball_loss,
       avg(CASE WHEN actual_load_mw IS NOT NULL THEN
               CASE WHEN actual_load_mw >= q10_forecast_mw AND actual_load_mw <= q90_forecast_mw THEN 1.0 ELSE 0.0 END END) AS interval_coverage
FROM with_actuals
GROUP BY run_id, forecast_date
