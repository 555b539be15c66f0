-- The delivered sales as they are appended to staging, without their time of arrival.
SELECT
    (SELECT coalesce(max(id), 0) FROM staging_sales) + row_number() OVER (ORDER BY feed_seq) AS id,
    * EXCLUDE (feed_seq),
    false AS processed
FROM incoming_sales
