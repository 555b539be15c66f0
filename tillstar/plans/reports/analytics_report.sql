WITH report(section, place, label, detail, sales_count, revenue, avg_order_value, items_sold) AS (
    SELECT 'sales_summary', 1, NULL, NULL, * FROM {{sales_summary}}
    UNION ALL
    SELECT 'top_products', place, product_name, category, sales_count, revenue, NULL, NULL FROM {{top_products}}
    UNION ALL
    SELECT
        'monthly_sales', CAST(row_number() OVER (ORDER BY year, month) AS INT), format('{}-{:02d}', year, month),
        month_name, sales_count, revenue, NULL, NULL
    FROM {{monthly_sales}}
    UNION ALL
    SELECT 'top_customers', place, customer_name, email, order_count, total_spent, avg_order_value, NULL
    FROM {{top_customers}}
)
SELECT * FROM report
