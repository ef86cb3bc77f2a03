-- The newest registered model bundle.
SELECT model_version, trained_at, artifact_uri, training_start, training_end
FROM model_versions ORDER BY trained_at DESC, model_version DESC LIMIT 1
