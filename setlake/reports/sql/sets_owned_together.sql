-- Pairs of sets with at least three owners in common, by brute force.
WITH owned AS (
    SELECT DISTINCT profile_id, set_num FROM owned_facts WHERE profile_id IS NOT NULL AND set_num IS NOT NULL
),
sizes AS (
    SELECT set_num, count(*) AS n FROM owned GROUP BY set_num
),
pairs AS (
    SELECT a.set_num AS set_a, b.set_num AS set_b, count(*) AS n_both
    FROM owned a JOIN owned b ON a.profile_id = b.profile_id AND a.set_num < b.set_num
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT set_a, set_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(DISTINCT profile_id) FROM owned) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sizes a ON a.set_num = set_a JOIN sizes b ON b.set_num = set_b
