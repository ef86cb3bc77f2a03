-- Per series the newest run dated 2026-10-25.
SELECT series_id, run_id, model_version, issued_at, horizon_start, horizon_end FROM (
    SELECT r.*, row_number() OVER (PARTITION BY series_id ORDER BY issued_at DESC, run_id DESC) AS k
    FROM forecast_runs r WHERE forecast_date = DATE '2026-10-25'
) WHERE k = 1
