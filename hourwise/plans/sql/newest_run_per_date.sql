-- Newest run per series and forecast date, with the number of runs.
WITH newest_runs AS (
    SELECT * FROM (
        SELECT r.*, count(*) OVER (PARTITION BY series_id, forecast_date) AS runs,
               row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM forecast_runs r
    ) WHERE k = 1
)
SELECT series_id, forecast_date, run_id, issued_at, model_version, runs::INTEGER AS runs FROM newest_runs
