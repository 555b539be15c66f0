WITH described (table_name, column_name, data_type, micros) AS (
    SELECT 'staging_sales', 'created_at', 'timestamp', list(epoch_us(created_at)) FROM staging_sales
    UNION ALL SELECT 'dim_customers', 'created_date', 'date', list(epoch_us(created_date)) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'updated_date', 'date', list(epoch_us(updated_date)) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'created_date', 'date', list(epoch_us(created_date)) FROM dim_products
    UNION ALL SELECT 'dim_products', 'updated_date', 'date', list(epoch_us(updated_date)) FROM dim_products
    UNION ALL SELECT 'fact_sales', 'created_date', 'timestamp', list(epoch_us(created_date)) FROM fact_sales
    UNION ALL SELECT 'etl_jobs', 'start_time', 'timestamp', list(epoch_us(start_time)) FROM etl_jobs
    UNION ALL SELECT 'etl_jobs', 'end_time', 'timestamp', list(epoch_us(end_time)) FROM etl_jobs
), sorted AS (
    SELECT *, list_sort(list_filter(coalesce(micros, []), lambda x: x IS NOT NULL))::HUGEINT[] AS v, len(v) AS n,
           if(data_type = 'date', 86400000000, 1000000) AS unit
    FROM described
), fractions AS (
    -- The three quartiles and the mean, each as a numerator and a denominator.
    SELECT *, list_transform([n - 1, 2 * (n - 1), 3 * (n - 1)], lambda p: [
        v[p // 4 + 1] * (4 - p % 4) + v[(p + 3) // 4 + 1] * (p % 4), 4 * unit
    ]) || [[list_sum(v), n * unit]] AS parts
    FROM sorted
), rounded AS (
    SELECT *, list_transform(
        parts, lambda f: make_timestamp(((f[1] // f[2] - (f[1] % f[2] < 0)::INT) * unit)::BIGINT)
    ) AS t
    FROM fractions
)
SELECT table_name, column_name, data_type, n AS value_count, coalesce(len(micros), 0) - n AS missing_count,
       make_timestamp(v[1]::BIGINT) AS min_value, t[1] AS q1, t[2] AS median, t[4] AS mean, t[3] AS q3,
       make_timestamp(v[-1]::BIGINT) AS max_value
FROM rounded
