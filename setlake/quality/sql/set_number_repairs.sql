-- The facts' set numbers that the catalog lacks, each with the number that was probably meant.
WITH catalog AS (
    SELECT DISTINCT set_num, lower(trim(set_num, ' ')) AS spelling FROM set_drops
    WHERE drop_date = (SELECT max(drop_date) FROM set_drops) AND set_num IS NOT NULL
),
orphans AS (
    SELECT set_num, lower(trim(set_num, ' ')) AS spelling, count(*) AS n_rows FROM owned_facts
    WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM catalog)
    GROUP BY set_num
),
fits AS (
    SELECT *,
           (SELECT list(c.set_num) FROM catalog c WHERE c.spelling = o.spelling) AS in_full,
           (SELECT list(c.set_num) FROM catalog c WHERE regexp_replace(c.spelling, '-[0-9]+$', '') = o.spelling)
               AS without_version
    FROM orphans o
)
SELECT set_num, n_rows,
       CASE WHEN fitting IS NULL THEN 'unknown' WHEN len(fitting) > 1 THEN 'ambiguous'
            WHEN in_full IS NOT NULL THEN 'miswritten' ELSE 'cut_short' END AS fault,
       CASE WHEN len(fitting) = 1 THEN fitting[1] END AS suggested_set_num
FROM (SELECT *, coalesce(in_full, without_version) AS fitting FROM fits)
