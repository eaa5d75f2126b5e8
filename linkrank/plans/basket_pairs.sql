-- Part graph: each order line's part linked to the next line's part.
WITH kept AS (
    SELECT l_orderkey, l_linenumber, l_partkey FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_linenumber IS NOT NULL
),
basket AS (
    SELECT l_orderkey, src, dst FROM (
        SELECT l_orderkey, l_partkey AS src,
               lead(l_partkey) OVER (PARTITION BY l_orderkey
                                     ORDER BY l_linenumber, l_partkey) AS dst
        FROM kept) t
    WHERE dst IS NOT NULL
)
SELECT l_orderkey, src, dst FROM basket
