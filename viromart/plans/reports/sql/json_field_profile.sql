-- Holds for documents without repeated keys.
WITH RECURSIVE visited(votu_id, json_path, content) AS (
    SELECT votu_id, '$', raw_genomad_annotations::JSON
    FROM dim_viral_taxonomy
    WHERE json_valid(raw_genomad_annotations)
    UNION ALL
    SELECT votu_id, json_path || if(json_type(content) = 'ARRAY', '[]', '.' || child.key),
           child.value
    FROM visited, json_each(content) AS child
    WHERE json_type(content) IN ('ARRAY', 'OBJECT')
)
SELECT json_path,
       CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(content), 'null')) END AS value_type,
       count(*) AS value_count, count(DISTINCT votu_id) AS document_count
FROM visited
GROUP BY ALL
