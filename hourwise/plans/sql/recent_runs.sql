-- Each series' 365 most recently issued runs, ranked.
SELECT series_id, rank, run_id, forecast_date, issued_at, model_version FROM (
    SELECT r.*, (row_number() OVER (PARTITION BY series_id ORDER BY issued_at DESC, run_id DESC))::INTEGER AS rank
    FROM forecast_runs r
) WHERE rank <= 365
