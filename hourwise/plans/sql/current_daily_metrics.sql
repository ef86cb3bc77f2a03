-- Stored daily metrics of each date's newest recent run.
WITH recent AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id ORDER BY issued_at DESC, run_id DESC) AS rank
        FROM forecast_runs r
    ) WHERE rank <= 365
),
current_runs AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM recent r
    ) WHERE k = 1
),
current_metrics AS (
    SELECT c.series_id, m.run_id, m.valid_date, m.evaluated_rows, m.point_mae_mw, m.point_mape_percent, m.interval_coverage
    FROM daily_metrics m JOIN current_runs c USING (run_id)
)
SELECT * FROM current_metrics
