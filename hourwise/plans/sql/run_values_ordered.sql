-- Values of the most recently issued run, by valid time.
SELECT run_id, valid_at, point_forecast_mw, q10_forecast_mw, q50_forecast_mw, q90_forecast_mw
FROM forecast_values
WHERE run_id = (SELECT run_id FROM forecast_runs ORDER BY issued_at DESC, run_id DESC LIMIT 1)
ORDER BY valid_at
