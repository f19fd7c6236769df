-- The Sets dimension of the latest drops.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s
    LEFT JOIN (SELECT * FROM theme_drops WHERE drop_date = (SELECT max(drop_date) FROM theme_drops)) t
        ON t.id = s.theme_id
    WHERE s.drop_date = (SELECT max(drop_date) FROM set_drops)
)
SELECT * FROM sets
