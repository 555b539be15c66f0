WITH changes(moment, failures, loads) AS (VALUES ('before', 0, 0), ('after_failure', 1, 0), ('after_restart', 1, 1)),
added AS (
    SELECT
        (SELECT count(*) FROM {{new_customers}}) AS customers,
        (SELECT count(*) FROM {{new_products}}) AS products,
        (SELECT count(*) FROM {{new_facts}}) AS facts
)
SELECT
    moment,
    customer_rows + loads * customers AS customer_rows,
    product_rows + loads * products AS product_rows,
    fact_rows + loads * facts AS fact_rows,
    pending_rows - loads * facts AS pending_rows,
    failed_jobs + failures AS failed_jobs,
    completed_jobs + loads AS completed_jobs
FROM changes, added, {{warehouse_status}}
