-- The logged model with the highest R^2 (its own, else its run's), as version 1 of a fresh registry.
SELECT m.model_id, m.name, m.source_run_id, coalesce(m.r2, r.r2) AS score, CAST(1 AS BIGINT) AS version
FROM logged_models m
LEFT JOIN training_runs r ON m.source_run_id = r.run_id
WHERE coalesce(m.r2, r.r2) IS NOT NULL
ORDER BY score DESC, m.created_at ASC, m.model_id ASC
LIMIT 1
