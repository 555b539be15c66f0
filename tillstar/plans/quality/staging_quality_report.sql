SELECT * EXCLUDE (table_name) FROM {{quality_findings}} WHERE table_name = 'staging_sales'
