-- Real hourly instants of each forecast request's local day.
WITH requests AS (SELECT DISTINCT series_id, forecast_date FROM forecast_runs),
hours AS (
    SELECT series_id, forecast_date,
           unnest(generate_series((CAST(forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam'), (CAST(forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam') - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS valid_at
    FROM requests
)
SELECT series_id, forecast_date, valid_at, valid_at AT TIME ZONE 'Europe/Amsterdam' AS clock,
       (row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY valid_at) - 1)::INTEGER AS hour_index
FROM hours
