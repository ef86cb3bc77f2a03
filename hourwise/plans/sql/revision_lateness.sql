-- Late first arrivals and revisions per series and local day.
WITH inst AS (
    SELECT series_id, observed_at, min(source_fetched_at) AS first_fetch, max(source_fetched_at) AS last_fetch,
           count(DISTINCT source_fetched_at) AS fetches
    FROM load_readings WHERE observed_at IS NOT NULL GROUP BY 1, 2
)
SELECT series_id, CAST(observed_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date,
       count(*) AS instants,
       count(*) FILTER (WHERE epoch(first_fetch) - epoch(observed_at) > 48 * 3600) AS late_instants,
       count(*) FILTER (WHERE fetches > 1) AS revised_instants,
       max((epoch(last_fetch) - epoch(first_fetch)) / 3600.0) FILTER (WHERE fetches > 1) AS max_revision_delay_hours,
       max((epoch(first_fetch) - epoch(observed_at)) / 3600.0) AS max_arrival_delay_hours
FROM inst GROUP BY 1, 2
