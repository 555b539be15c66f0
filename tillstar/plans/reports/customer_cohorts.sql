WITH purchases AS (
    SELECT customer_id, full_date, total_amount, min(full_date) OVER (PARTITION BY customer_id) AS first_day
    FROM {{dated_facts}} JOIN dim_customers USING (customer_id)
), labelled AS (
    SELECT *, strftime(first_day, '%Y-%m') AS cohort_month FROM purchases
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM labelled GROUP BY ALL
)
SELECT
    cohort_month,
    CAST(date_diff('month', date_trunc('month', first_day), date_trunc('month', full_date)) AS INT) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM labelled JOIN sizes USING (cohort_month)
GROUP BY ALL
