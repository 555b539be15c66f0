WITH totals AS (
    SELECT count(*) AS sales, nullif(count(total_amount), 0) AS n, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
    FROM fact_sales
), mean AS (
    SELECT sign(cents) AS sign, abs(cents) // n AS whole, 2 * (abs(cents) % n) - n AS over_half FROM totals
), lines(section, place, head, cents, tail) AS (
    SELECT 'sales_summary', 2, 'Total Revenue: ', cents, '' FROM totals
    UNION ALL
    SELECT
        'sales_summary', 3, 'Average Order Value: ',
        sign * (whole + CAST(over_half > 0 OR over_half = 0 AND whole % 2 = 1 AS INT)), ''
    FROM mean
    UNION ALL
    SELECT
        'top_products', place, product_name || ' (' || coalesce(category, 'None') || '): ',
        CAST(revenue * 100 AS HUGEINT), ''
    FROM {{top_products}}
    UNION ALL
    SELECT
        'top_customers', place, customer_name || ': ',
        CAST(total_spent * 100 AS HUGEINT), ' (' || order_count || ' orders)'
    FROM {{top_customers}}
)
SELECT
    section, place,
    head || if(cents < 0, '$-', '$') || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100) || tail AS line_text
FROM lines
UNION ALL
SELECT 'sales_summary', 1, 'Total Sales: ' || sales FROM totals
