-- One row per element of every page.
SELECT page_id, drop_date, user_id, position, element.set.set_num AS set_num, element.quantity AS quantity
FROM (
    SELECT *, generate_subscripts(results, 1)::INT AS position, unnest(results) AS element FROM owned_pages
)
