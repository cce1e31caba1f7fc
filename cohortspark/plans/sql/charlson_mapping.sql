SELECT line_no AS priority, category, dx_type, dx, score, dx_clean,
       dx_clean = '#VALUE!' OR ends_with(dx_clean, ' ') AS unusable
FROM charlson_mapping
