WITH cells AS (
    SELECT row_id, sheet_row, field_name, field_type, field_mode,
           CASE field_name WHEN 'url' THEN url WHEN 'num_reviews' THEN num_reviews WHEN 'score' THEN score
                           WHEN 'first_date' THEN first_date WHEN 'last_date' THEN last_date END AS value
    FROM staged_stats
    LEFT JOIN schema_fields ON table_name = regexp_extract(output_table, '[^.]*$') AND sheet_row <> 0
)
SELECT row_id, sheet_row, field_name,
       CASE WHEN sheet_row IS NULL THEN 'unknown_table'
            WHEN value IS NULL THEN if(field_mode = 'REQUIRED', 'missing', NULL)
            WHEN field_type IN ('INTEGER', 'INT64') AND as_integer IS NULL
              OR field_type IN ('FLOAT', 'FLOAT64') AND as_float IS NULL
              OR field_type = 'TIMESTAMP' AND as_timestamp IS NULL THEN 'bad_value' END AS violation
FROM cells LEFT JOIN staged_texts ON text = value
WHERE violation IS NOT NULL
