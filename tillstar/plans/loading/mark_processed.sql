SELECT id, processed OR staging_id IS NOT NULL AS processed, staging_id IS NOT NULL AS newly_processed
FROM staging_sales LEFT JOIN {{new_facts}} ON staging_id = id
