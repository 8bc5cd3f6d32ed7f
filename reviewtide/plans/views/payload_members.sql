-- The last value of each key of each distinct payload that is one strict JSON object.
-- An empty object gives one row with a null key. DuckDB alone would accept trailing commas and NaN.
WITH texts AS (
    SELECT payload, try(decode(payload)) AS text
    FROM (SELECT payload FROM review_messages UNION SELECT file_bytes FROM message_files)
), objects AS (
    SELECT payload,
           CASE WHEN json_valid(text)
                 AND regexp_matches(text, '^[ \t\r\n]*\{')
                 AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf')
                THEN text END AS object
    FROM texts
), members AS (
    SELECT payload,
           unnest(json_keys(object)) AS key,
           unnest(json_extract(object, '$.*')) AS value,
           unnest(range(greatest(len(json_keys(object)), 1))) AS position
    FROM objects
    WHERE object IS NOT NULL
)
SELECT payload, key,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS text
FROM members
QUALIFY position = max(position) OVER (PARTITION BY payload, key)
