-- Stored daily metrics of the 30 days ending 2026-11-15, both ends inclusive.
SELECT * FROM daily_metrics WHERE valid_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15'
