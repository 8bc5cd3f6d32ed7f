WITH named AS (
    SELECT row_id,
           regexp_extract(output_table, '^(?:([\w-]+):)?(\w+)\.(\w+)$', ['project', 'dataset', 'name']) AS parts,
           coalesce(parts['name'] <> '', false) AS routed
    FROM staged_stats
)
SELECT row_id, routed, if(routed, coalesce(nullif(parts.project, ''), 'demo-main'), NULL) AS project_id,
       nullif(parts.dataset, '') AS dataset_id, nullif(parts.name, '') AS table_id
FROM named
