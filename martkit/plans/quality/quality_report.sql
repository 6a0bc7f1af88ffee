WITH outcomes(check_name, severity, row_count, violations) AS (
    SELECT 'balance_not_negative', 'warn', count(*), count(*) FILTER (c_acctbal < 0) FROM customer
    UNION ALL
    SELECT 'o_totalprice_not_null', 'error', count(*), count(*) - count(o_totalprice) FROM orders
    UNION ALL
    SELECT 'order_unique', 'error', count(*), count(*) - count(DISTINCT o_orderkey) FROM orders
    UNION ALL
    SELECT 'order_has_customer', 'error', count(*), count(o_custkey) - count(c_custkey)
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'order_has_items', 'warn', count(*), count(o_orderkey) - count(l_orderkey)
    FROM orders LEFT JOIN (SELECT DISTINCT l_orderkey FROM lineitem) ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'item_unique', 'error', count(*), count(*) - count(DISTINCT (l_orderkey, l_linenumber))
    FROM lineitem
    UNION ALL
    SELECT 'item_has_order', 'error', count(*), count(*) - count(o_orderkey)
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'shipped_after_order', 'warn', count(*), count(*) FILTER (l_shipdate < o_orderdate)
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT check_name, severity, row_count::VARCHAR AS observed, violations, violations = 0 AS passed
FROM outcomes
