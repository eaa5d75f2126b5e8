-- Per round 1 to 9: how far the ranks still move.
WITH lines AS (
    SELECT DISTINCT ON (file, line_no) file, line_no, line FROM edge_lines
),
heads AS (
    SELECT file, line_no, line,
           regexp_extract(line, '^[ \t\r\n\f]*([^ \t\r\n\f]*)[ \t\r\n\f]*([^ \t\r\n\f]*)', 1) AS t1,
           regexp_extract(line, '^[ \t\r\n\f]*([^ \t\r\n\f]*)[ \t\r\n\f]*([^ \t\r\n\f]*)', 2) AS t2
    FROM lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS dst
    FROM heads
),
classified AS (
    SELECT *,
           CASE WHEN t1 = '' THEN 'blank'
                WHEN starts_with(t1, '#') THEN 'comment'
                WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge'
                ELSE 'malformed' END AS kind
    FROM typed
),
edges AS (
    SELECT file, line_no, src, dst FROM classified WHERE kind = 'edge'
),
g_deg AS (
    SELECT src, count(*) AS d FROM edges GROUP BY src
),
g_nodes AS (
    SELECT src AS id FROM edges UNION SELECT dst AS id FROM edges
),
r0 AS (
    SELECT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM g_deg
),
r1 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r0 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r2 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r1 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r3 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r2 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r4 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r3 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r5 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r4 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r6 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r5 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r7 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r6 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r8 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r7 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r9 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM edges e JOIN r8 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
history AS (
    SELECT 0 AS iteration, id, rank FROM r0
    UNION ALL SELECT 1 AS iteration, id, rank FROM r1
    UNION ALL SELECT 2 AS iteration, id, rank FROM r2
    UNION ALL SELECT 3 AS iteration, id, rank FROM r3
    UNION ALL SELECT 4 AS iteration, id, rank FROM r4
    UNION ALL SELECT 5 AS iteration, id, rank FROM r5
    UNION ALL SELECT 6 AS iteration, id, rank FROM r6
    UNION ALL SELECT 7 AS iteration, id, rank FROM r7
    UNION ALL SELECT 8 AS iteration, id, rank FROM r8
    UNION ALL SELECT 9 AS iteration, id, rank FROM r9
),
changes AS (
    SELECT c.iteration, abs(c.rank - coalesce(p.rank, 0)) AS change
    FROM history c LEFT JOIN history p ON p.iteration = c.iteration - 1 AND p.id = c.id
    WHERE c.iteration >= 1
)
SELECT CAST(iteration AS INTEGER) AS iteration, max(change) AS max_abs_change,
       avg(change) AS mean_abs_change, sum(change) AS total_change
FROM changes GROUP BY iteration
