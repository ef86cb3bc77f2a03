-- Our point forecasts against the operator's on shared hours of [2026-07-01, 2026-09-16).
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
rival_newest AS (
    SELECT f.series_id, f.valid_at,
           CASE WHEN isfinite(f.forecast_mw) THEN f.forecast_mw END AS v
    FROM operator_forecasts f
    JOIN (SELECT series_id, valid_at, max(published_at) AS p FROM operator_forecasts GROUP BY 1, 2) m
      ON m.series_id = f.series_id AND m.valid_at = f.valid_at AND m.p = f.published_at
),
rival_inst AS (
    SELECT series_id, valid_at, max(v) AS v,
           count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_vals
    FROM rival_newest GROUP BY 1, 2
),
rival_hours AS (
    SELECT series_id, date_trunc('hour', valid_at) AS valid_at, avg(v) AS forecast_mw, count(v) AS n_values
    FROM rival_inst
    WHERE series_id NOT IN (SELECT series_id FROM rival_inst WHERE n_vals > 1)
    GROUP BY 1, 2
),
rival_hourly AS (
    SELECT s.series_id, s.valid_at, h.forecast_mw, coalesce(h.n_values, 0)::INTEGER AS n_values
    FROM (SELECT series_id, unnest(generate_series(min(valid_at), max(valid_at), INTERVAL 1 HOUR)) AS valid_at
          FROM rival_hours GROUP BY series_id) s
    LEFT JOIN rival_hours h USING (series_id, valid_at)
),
newest_runs AS (
    SELECT * FROM (
        SELECT r.*, count(*) OVER (PARTITION BY series_id, forecast_date) AS runs,
               row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM forecast_runs r
    ) WHERE k = 1
),
shared AS (
    SELECT n.series_id, v.valid_at, v.point_forecast_mw AS ours, h.actual_load_mw AS y, r.forecast_mw AS rival
    FROM forecast_values v
    JOIN newest_runs n USING (run_id)
    JOIN hourly h ON h.series_id = n.series_id AND h.observed_at = v.valid_at
    JOIN rival_hourly r ON r.series_id = n.series_id AND r.valid_at = v.valid_at
    WHERE h.actual_load_mw IS NOT NULL AND r.forecast_mw IS NOT NULL
      AND CAST(v.valid_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) >= DATE '2026-07-01' AND CAST(v.valid_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) < DATE '2026-09-16'
),
agg AS (
    SELECT series_id, count(*) AS rows,
           avg(abs(y - ours)) AS our_mae_mw,
           CASE WHEN count(*) FILTER (WHERE y = 0) = 0 THEN 100 * avg(abs(y - ours) / abs(NULLIF(y, 0))) END AS our_mape_percent,
           avg(abs(y - rival)) AS rival_mae_mw,
           CASE WHEN count(*) FILTER (WHERE y = 0) = 0 THEN 100 * avg(abs(y - rival) / abs(NULLIF(y, 0))) END AS rival_mape_percent
    FROM shared GROUP BY 1
)
SELECT series_id, rows, our_mae_mw, our_mape_percent, rival_mae_mw, rival_mape_percent,
       rival_mape_percent - our_mape_percent AS mape_gain_percent
FROM agg
