WITH typed AS (
    SELECT *, coalesce(field_mode, '') AS mode,
           CASE field_type WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint' WHEN 'INT64' THEN 'bigint'
                           WHEN 'FLOAT' THEN 'double' WHEN 'FLOAT64' THEN 'double' WHEN 'BOOL' THEN 'boolean'
                           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BYTES' THEN 'binary' WHEN 'DATE' THEN 'date'
                           WHEN 'DATETIME' THEN 'timestamp_ntz' WHEN 'TIMESTAMP' THEN 'timestamp'
                           WHEN 'NUMERIC' THEN 'decimal(38,9)' END AS base_type
    FROM schema_fields
    WHERE sheet_row <> 0
), checked AS (
    SELECT table_name,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY sheet_row) AS INTEGER) AS field_position,
           field_name, if(mode = 'REPEATED', 'array<' || base_type || '>', base_type) AS column_type,
           mode = 'REQUIRED' AS is_required,
           CASE WHEN NOT regexp_full_match(coalesce(field_name, ''), '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_name'
                WHEN sheet_row > min(sheet_row) OVER (PARTITION BY table_name, lower(field_name)) THEN 'repeated_name'
                WHEN base_type IS NULL THEN 'bad_type'
                WHEN mode NOT IN ('', 'NULLABLE', 'REQUIRED', 'REPEATED') THEN 'bad_mode' END AS problem
    FROM typed
)
SELECT *, count(problem) OVER (PARTITION BY table_name) = 0 AS table_created FROM checked
