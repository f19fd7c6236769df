-- The Sets dimension of 6 January 2025.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s
    LEFT JOIN (SELECT * FROM theme_drops WHERE drop_date = DATE '2025-01-06') t
        ON t.id = s.theme_id
    WHERE s.drop_date = DATE '2025-01-06'
)
SELECT * FROM sets
