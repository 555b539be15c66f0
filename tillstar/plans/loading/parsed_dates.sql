-- Every staged or delivered date text that a load accepts, with its form, day and key.
WITH texts AS (
    SELECT sale_date, regexp_extract(trim(sale_date, ' '), '^[^ T]*') AS head
    FROM (SELECT sale_date FROM staging_sales UNION SELECT sale_date FROM incoming_sales)
), forms AS (
    SELECT *, CASE
        WHEN regexp_full_match(head, '\d{4}-\d\d?-\d\d?') THEN 'yyyy-M-d'
        WHEN regexp_full_match(head, '\d{4}/\d\d?/\d\d?') THEN 'yyyy/M/d'
        WHEN regexp_full_match(head, '\d\d?/\d\d?/\d{4}') THEN 'M/d/yyyy'
        WHEN regexp_full_match(head, '\d{8}') THEN 'yyyyMMdd'
    END AS date_form
    FROM texts
), days AS (
    SELECT *, CAST(try_strptime(head, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d', '%Y%m%d']) AS DATE) AS full_date
    FROM forms
    WHERE date_form IS NOT NULL
)
SELECT sale_date, date_form, full_date, CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key
FROM days
WHERE year(full_date) >= 1
