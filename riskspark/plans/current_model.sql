-- The latest promoted run with coefficients; ties go to the greater run_id.
SELECT run_id, model_type, trained_at, feature_names, intercept, coefficients, run_id AS model_version
FROM model_registry
WHERE status = 'promoted' AND intercept IS NOT NULL AND coefficients IS NOT NULL
ORDER BY trained_at DESC, run_id DESC
LIMIT 1
