SELECT * REPLACE ('FAILED' AS status, 'Abandoned: still running after a later run had completed' AS error_details)
FROM etl_jobs j
WHERE j.status = 'RUNNING' AND start_time < (SELECT max(start_time) FROM etl_jobs WHERE status = 'COMPLETED')
