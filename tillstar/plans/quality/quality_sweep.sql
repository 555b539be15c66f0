SELECT
    table_name,
    max(found) FILTER (ordinal = 0) AS total_records,
    CAST(count(issue) AS INT) AS issue_count,
    coalesce(string_agg(issue, '; ' ORDER BY ordinal), '') AS issues
FROM {{quality_findings}}
WHERE table_name <> 'etl_jobs'
GROUP BY table_name
