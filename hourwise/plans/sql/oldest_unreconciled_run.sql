-- Per series the oldest date before 2026-11-15 whose newest run lacks metrics.
WITH newest AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM forecast_runs r WHERE forecast_date < DATE '2026-11-15'
    ) WHERE k = 1
),
pending AS (
    SELECT * FROM newest n WHERE NOT EXISTS (SELECT 1 FROM daily_metrics m WHERE m.run_id = n.run_id)
)
SELECT series_id, run_id, forecast_date, issued_at, model_version FROM (
    SELECT p.*, row_number() OVER (PARTITION BY series_id ORDER BY forecast_date) AS j FROM pending p
) WHERE j = 1
