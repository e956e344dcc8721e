-- The acts with at least a thousandth of the named rows.
-- uses: clean_act_names
SELECT act, count(*) AS approx_count, total
FROM (SELECT act, count(*) OVER () AS total FROM clean_act_names WHERE act IS NOT NULL)
GROUP BY act, total
HAVING 1000 * count(*) >= total
