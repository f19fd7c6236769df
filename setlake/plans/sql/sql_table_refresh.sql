-- The catalog of 8 January 2025, with how often that day's pages list each set.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s LEFT JOIN theme_drops t ON t.id = s.theme_id AND t.drop_date = s.drop_date
    WHERE s.drop_date = DATE '2025-01-08'
),
elements AS (
    SELECT unnest(results).set.set_num AS set_num FROM owned_pages WHERE drop_date = DATE '2025-01-08'
)
SELECT SetNumber, SetName, Theme, (SELECT count(*) FROM elements WHERE set_num = SetNumber) AS TimesListed FROM sets
