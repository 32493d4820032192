WITH fitted AS (
    SELECT lower(rtrim(task_name, ' ')) AS task, duration_ms, output_size,
           CASE WHEN count(*) OVER runs >= 3 AND count(DISTINCT output_size) OVER runs >= 2
                THEN regr_slope(duration_ms, output_size) OVER runs END AS slope,
           avg(duration_ms) OVER runs - slope * avg(output_size) OVER runs AS intercept
    FROM task_executions
    WHERE task_name IS NOT NULL AND output_size IS NOT NULL AND duration_ms IS NOT NULL
    WINDOW runs AS (PARTITION BY lower(rtrim(task_name, ' ')))
),
models AS (
    SELECT task, count(*) AS run_count, max(intercept) AS fixed_ms, max(slope) AS ms_per_row,
           sqrt(avg((duration_ms - intercept - slope * output_size) ** 2)) AS rmse_ms
    FROM fitted
    GROUP BY task
)
SELECT task, run_count, CASE WHEN abs(COLUMNS('ms')) <= 1e-6 THEN 0 ELSE COLUMNS('ms') END FROM models
