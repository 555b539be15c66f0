WITH loaded_customers AS (
    FROM dim_customers
    UNION ALL BY NAME
    SELECT *, current_date AS created_date, current_date AS updated_date FROM {{new_customers}}
), loaded_products AS (
    FROM dim_products
    UNION ALL BY NAME
    SELECT *, current_date AS created_date, current_date AS updated_date FROM {{new_products}}
), loaded_facts AS (
    FROM fact_sales
    UNION ALL BY NAME
    SELECT * EXCLUDE (staging_id), 'new' AS sale_id, now() AS created_date FROM {{new_facts}}
), findings AS (
    SELECT 1 AS check_no, * FROM {{quality_findings}}
    UNION ALL (
        WITH dim_customers AS (FROM loaded_customers),
            dim_products AS (FROM loaded_products),
            fact_sales AS (FROM loaded_facts)
        SELECT 2, * FROM {{quality_findings}}
    )
), shares AS (
    SELECT *, found / nullif(first(found) OVER (PARTITION BY check_no, table_name ORDER BY ordinal), 0) AS share
    FROM findings
    WHERE table_name != 'etl_jobs'
)
SELECT
    * EXCLUDE (check_no),
    found - lag(found) OVER same_check AS found_change,
    share - lag(share) OVER same_check AS share_change
FROM shares
WINDOW same_check AS (PARTITION BY table_name, ordinal ORDER BY check_no)
QUALIFY check_no = 2
