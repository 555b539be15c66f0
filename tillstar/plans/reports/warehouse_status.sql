SELECT
    (SELECT count(*) FROM dim_customers) AS customer_rows,
    (SELECT count(*) FROM dim_products) AS product_rows,
    (SELECT count(*) FROM fact_sales) AS fact_rows,
    (SELECT count(*) FROM staging_sales WHERE NOT processed) AS pending_rows,
    (SELECT count(*) FROM etl_jobs WHERE status = 'FAILED') AS failed_jobs,
    (SELECT count(*) FROM etl_jobs WHERE status = 'COMPLETED') AS completed_jobs
