WITH first_run AS (FROM {{resolved_pending}}),
customers AS (FROM dim_customers UNION ALL BY NAME FROM {{new_customers}}),
products AS (FROM dim_products UNION ALL BY NAME FROM {{new_products}}),
backlog AS (FROM first_run WHERE reject_reason IS NOT NULL UNION ALL BY NAME FROM incoming_sales),
late_customers AS (
    SELECT customer_name, customer_email AS email FROM backlog WHERE customer_name IS NOT NULL
    EXCEPT SELECT customer_name, email FROM customers
), late_products AS (
    SELECT product_name, category FROM backlog WHERE product_name IS NOT NULL
    EXCEPT SELECT product_name, category FROM products
), third_run AS (
    SELECT (
        customer_email IN (SELECT email FROM customers UNION SELECT email FROM late_customers)
        AND product_name IS NOT NULL
        AND sale_date IN (SELECT sale_date FROM {{parsed_dates}})
    ) IS TRUE AS loads
    FROM backlog
), runs(run_no, new_customers, new_products, records_processed, errors_count) AS (
    SELECT
        1, (SELECT count(*) FROM {{new_customers}}), (SELECT count(*) FROM {{new_products}}),
        count(*) - count(reject_reason), count(reject_reason)
    FROM first_run
    UNION ALL
    SELECT 2, 0, 0, 0, count(reject_reason) FROM first_run
    UNION ALL
    SELECT
        3, (SELECT count(*) FROM late_customers), (SELECT count(*) FROM late_products),
        count(*) FILTER (loads), count(*) FILTER (NOT loads)
    FROM third_run
)
SELECT
    run_no, 'COMPLETED' AS status, new_customers, new_products, records_processed, errors_count,
    CAST((SELECT count(*) FROM fact_sales) + sum(records_processed) OVER (ORDER BY run_no) AS BIGINT) AS fact_rows
FROM runs
