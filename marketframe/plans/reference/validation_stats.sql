WITH runs AS (SELECT DISTINCT * FROM validation_runs)
SELECT CAST(validation_timestamp AS DATE) AS date,
       count(*) AS runs,
       count(*) FILTER (WHERE validation_success) * 100.0 / count(*) AS validation_pass_rate,
       CAST(sum(warning_count) AS BIGINT) AS total_validation_warnings,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_validation_errors
FROM runs
GROUP BY 1
