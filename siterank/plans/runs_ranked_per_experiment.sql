-- Training runs with an R^2, ranked per experiment by R^2 (ties by training order).
SELECT experiment,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY r2 DESC, run_seq ASC) AS INTEGER) AS rank,
       run_id, run_seq, model, r2, rmse, mae, cv_r2_mean
FROM training_runs
WHERE r2 IS NOT NULL
