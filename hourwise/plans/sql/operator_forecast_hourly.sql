-- Hourly means of the operator's newest published forecast per series.
WITH rival_newest AS (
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
)
SELECT series_id, valid_at, forecast_mw, n_values FROM rival_hourly
