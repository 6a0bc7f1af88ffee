SELECT l_orderkey, l_linenumber,
       count(*) AS row_count,
       count(*) - 1 AS surplus_rows,
       count(DISTINCT lineitem) AS distinct_rows,
       count(DISTINCT lineitem) > 1 AS conflicting
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1
