-- The elements of every owned-set document.
WITH lines AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_good
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM landing_files WHERE path LIKE '%.json')
    WHERE regexp_matches(line, '\S')
),
documents AS (
    SELECT path, try_cast(line AS JSON) AS document FROM lines WHERE is_good
),
elements AS (
    SELECT path, generate_subscripts(document -> '$.results[*]', 1)::INT AS position,
           unnest(document -> '$.results[*]') AS element
    FROM documents WHERE regexp_full_match(path, '[^/]*/Users/Sets/[^/]*/[^/]*/[^/]*/sets\.json')
)
SELECT path, position, element ->> '$.set.set_num' AS set_num, element ->> '$.set.name' AS set_name,
       try_cast(element ->> 'quantity' AS INT) AS quantity
FROM elements
