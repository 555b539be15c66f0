SELECT
    job_id, status, records_processed,
    count(sale_id) AS facts_found,
    count(sale_id) - coalesce(records_processed, 0) AS difference
FROM etl_jobs LEFT JOIN fact_sales ON created_date BETWEEN start_time AND end_time
GROUP BY job_id, status, records_processed
HAVING difference <> 0
