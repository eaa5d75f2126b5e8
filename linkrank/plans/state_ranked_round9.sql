-- Nine damped rounds over the saved state (rows sharing an id send separately in round 1).
WITH lines AS (
    SELECT DISTINCT ON (file, line_no) file, line_no, line FROM rank_lines
),
toks AS (
    SELECT file, line_no, line, regexp_extract_all(line, '[^ \t\r\n\f]+') AS t FROM lines
),
typed AS (
    SELECT file, line_no, line, len(t) AS n,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[2] AS DOUBLE) END AS rank,
           list_transform(t[3:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+')
                                           THEN TRY_CAST(x AS BIGINT) END) AS links
    FROM toks
),
classified AS (
    SELECT *,
           CASE WHEN n = 0 THEN NULL
                WHEN n = 1 THEN 'one_token'
                WHEN id IS NULL THEN 'bad_id'
                WHEN rank IS NULL THEN 'bad_rank'
                WHEN list_count(links) < len(links) THEN 'bad_link' END AS reason
    FROM typed
),
state AS (
    SELECT file, line_no, id, rank, links FROM classified WHERE n > 0 AND reason IS NULL
),
state_edges AS (SELECT id AS src, unnest(links) AS dst FROM state),
g_deg AS (
    SELECT src, count(*) AS d FROM state_edges GROUP BY src
),
g_nodes AS (
    SELECT src AS id FROM state_edges UNION SELECT dst AS id FROM state_edges
),
r1 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT id, sum(share) AS inbound FROM (
            SELECT unnest(links) AS id, rank / len(links) AS share FROM state
            WHERE len(links) > 0) y
        GROUP BY id
    ) s ON s.id = n.id
),
r2 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r1 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r3 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r2 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r4 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r3 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r5 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r4 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r6 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r5 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r7 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r6 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r8 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r7 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
r9 AS (
    SELECT n.id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s.inbound, 0) AS rank
    FROM g_nodes n LEFT JOIN (
        SELECT e.dst AS id, sum(r.rank / g.d) AS inbound
        FROM state_edges e JOIN r8 r ON r.id = e.src JOIN g_deg g ON g.src = e.src
        GROUP BY e.dst
    ) s ON s.id = n.id
),
g_links AS (
    SELECT src AS id, list_sort(list(dst)) AS links FROM state_edges GROUP BY src
)
SELECT r.id, r.rank, coalesce(l.links, []::BIGINT[]) AS links
FROM r9 r LEFT JOIN g_links l USING (id)
