-- Repeated (l_orderkey, l_linenumber) keys in lineitem.
SELECT l_orderkey, l_linenumber, CAST(count(*) AS BIGINT) AS n_rows
FROM lineitem GROUP BY ALL HAVING count(*) > 1
