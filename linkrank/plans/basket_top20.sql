-- The twenty most central parts of the part graph after nine rounds.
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
),
g_deg AS (
    SELECT src, count(*) AS d FROM basket GROUP BY src
),
g_nodes AS (
    SELECT src AS id FROM basket UNION SELECT dst AS id FROM basket
),
r0 AS (
    SELECT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM g_deg
),
r1 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r0 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r2 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r1 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r3 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r2 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r4 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r3 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r5 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r4 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r6 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r5 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r7 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r6 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r8 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r7 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r9 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM basket e JOIN r8 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
)
SELECT CAST(row_number() OVER (ORDER BY round(rank, 10) DESC, id) AS INTEGER) AS rank_position,
       id, rank
FROM r9 ORDER BY round(rank, 10) DESC, id LIMIT 20
