WITH customers AS (
    SELECT customer_email, min(feed_seq) AS customer_seen FROM incoming_sales WHERE customer_name IS NOT NULL GROUP BY 1
), products AS (
    SELECT product_name, min(feed_seq) AS product_seen FROM incoming_sales GROUP BY 1
), loaded AS (
    FROM incoming_sales
    JOIN customers USING (customer_email)
    JOIN products USING (product_name)
    JOIN {{parsed_dates}} USING (sale_date)
), sections(section, place, label, sales_count, revenue) AS (
    SELECT 'sales_summary', 1, NULL, count(*), sum(total_amount) FROM loaded
    UNION ALL
    SELECT
        'top_products', row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, product_seen) AS place,
        product_name, count(*), sum(total_amount)
    FROM loaded GROUP BY product_name, product_seen QUALIFY place <= 5
    UNION ALL
    SELECT
        'monthly_sales', row_number() OVER (ORDER BY min(full_date)),
        strftime(full_date, '%Y-%m') AS month, count(*), sum(total_amount)
    FROM loaded WHERE year(full_date) IN (2023, 2024) GROUP BY month
    UNION ALL
    SELECT
        'top_customers', row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, customer_seen) AS place,
        customer_email, count(*), sum(total_amount)
    FROM loaded GROUP BY customer_email, customer_seen QUALIFY place <= 10
)
SELECT * REPLACE (CAST(place AS INT) AS place, CAST(revenue AS DECIMAL(28, 2)) AS revenue) FROM sections
