-- Stored intervals from 2026-10-01 widened by the frozen per-series adjustment.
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
),
newest_runs AS (
    SELECT * FROM (
        SELECT r.*, count(*) OVER (PARTITION BY series_id, forecast_date) AS runs,
               row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM forecast_runs r
    ) WHERE k = 1
),
cal AS (
    SELECT a.series_id, a.actual_load_mw AS y, a.q10_forecast_mw AS lo, a.q90_forecast_mw AS hi,
           greatest(a.q10_forecast_mw - a.actual_load_mw, a.actual_load_mw - a.q90_forecast_mw, 0.0) AS score
    FROM with_actuals a
    JOIN newest_runs n USING (run_id)
    WHERE n.forecast_date >= DATE '2026-08-01' AND n.forecast_date < DATE '2026-10-01'
      AND a.actual_load_mw IS NOT NULL AND a.q10_forecast_mw IS NOT NULL AND a.q90_forecast_mw IS NOT NULL
),
sizes AS (
    SELECT series_id, count(*) AS n,
           least(CAST(ceil((count(*) + 1.0) * 0.8) AS BIGINT), count(*)) AS r
    FROM cal GROUP BY 1
),
adj AS (
    SELECT c.series_id, s.n, c.score AS adjustment
    FROM cal c JOIN sizes s USING (series_id)
    WHERE (SELECT count(*) FROM cal c2 WHERE c2.series_id = c.series_id AND c2.score < c.score) < s.r
      AND (SELECT count(*) FROM cal c2 WHERE c2.series_id = c.series_id AND c2.score <= c.score) >= s.r
    GROUP BY c.series_id, s.n, c.score
)
SELECT v.run_id, v.valid_at, v.point_forecast_mw, v.q50_forecast_mw,
       v.q10_forecast_mw - a.adjustment AS lower_mw,
       v.q90_forecast_mw + a.adjustment AS upper_mw
FROM forecast_values v
JOIN forecast_runs r USING (run_id)
LEFT JOIN adj a ON a.series_id = r.series_id
WHERE r.forecast_date >= DATE '2026-10-01'
