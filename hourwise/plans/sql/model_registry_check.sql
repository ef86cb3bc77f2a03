-- Registry flags of every registered or used model version.
WITH used AS (SELECT model_version, count(*) AS runs FROM forecast_runs GROUP BY 1),
names AS (SELECT model_version FROM model_versions UNION SELECT model_version FROM used)
SELECT n.model_version,
       m.model_version IS NOT NULL AS registered,
       coalesce(u.runs, 0)::BIGINT AS runs,
       coalesce(m.artifact_uri IS NOT NULL, false) AS has_artifact,
       coalesce(m.training_rounds.point > 0 AND m.training_rounds.q10 > 0 AND m.training_rounds.q50 > 0
                AND m.training_rounds.q90 > 0, false) AS rounds_complete,
       coalesce(m.training_start IS NOT NULL AND m.training_end IS NOT NULL, false) AS has_training_dates
FROM names n
LEFT JOIN model_versions m USING (model_version)
LEFT JOIN used u USING (model_version)
