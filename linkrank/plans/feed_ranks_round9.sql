-- Round-9 rank and links of every node of the link feed's graph.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, src, dst, created, ingested FROM link_feed
),
feed_edges AS (
    SELECT event_id, src, dst, created, ingested FROM events WHERE dst IS NOT NULL
),
g_deg AS (
    SELECT src, count(*) AS d FROM feed_edges GROUP BY src
),
g_nodes AS (
    SELECT src AS id FROM feed_edges UNION SELECT dst AS id FROM feed_edges
),
r0 AS (
    SELECT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM g_deg
),
r1 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r0 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r2 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r1 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r3 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r2 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r4 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r3 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r5 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r4 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r6 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r5 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r7 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r6 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r8 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r7 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r9 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM feed_edges e JOIN r8 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
g_links AS (
    SELECT src AS id, list_sort(list(dst)) AS links FROM feed_edges GROUP BY src
)
SELECT r.id, r.rank, coalesce(l.links, []::BIGINT[]) AS links
FROM r9 r LEFT JOIN g_links l USING (id)
