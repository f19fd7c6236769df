-- The type of the values at each field path of each JSON file.
WITH RECURSIVE lines AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_good
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM landing_files WHERE path LIKE '%.json')
    WHERE regexp_matches(line, '\S')
),
documents AS (
    SELECT path, try_cast(line AS JSON) AS document FROM lines WHERE is_good
),
nodes AS (
    SELECT path, NULL::VARCHAR AS field_path, document AS value FROM documents
    UNION ALL
    SELECT path, child.field_path, child.value FROM (
        SELECT path, unnest(CASE
            WHEN json_type(value) = 'OBJECT' THEN [
                {'field_path': concat_ws('.', field_path, member[1]), 'value': member[2]}
                FOR member IN list_zip(json_keys(value), json_extract(value, '$.*'))
            ]
            WHEN json_array_length(value) = 0 THEN [{'field_path': field_path || '[]', 'value': NULL::JSON}]
            ELSE [
                {'field_path': field_path || '[]', 'value': element}
                FOR element IN json_extract(value, '$[*]')
            ]
        END) AS child
        FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
),
typed AS (
    SELECT path, field_path, nullif(json_type(value), 'NULL') AS kind, value::VARCHAR AS text
    FROM nodes WHERE field_path IS NOT NULL
)
SELECT path, field_path,
       CASE WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL)
                FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS n_values
FROM typed GROUP BY path, field_path
