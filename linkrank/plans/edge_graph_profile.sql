-- One-row profile of the edge-list graph.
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
outs AS (SELECT src AS id, count(*) AS out_n FROM edges GROUP BY src),
ins AS (SELECT dst AS id, count(*) AS in_n FROM edges GROUP BY dst),
nodes AS (
    SELECT coalesce(o.id, i.id) AS id, coalesce(out_n, 0) AS out_n, coalesce(in_n, 0) AS in_n
    FROM outs o FULL OUTER JOIN ins i ON o.id = i.id
)
SELECT (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM nodes) AS nodes,
       (SELECT count(*) FROM nodes WHERE out_n = 0) AS dangling,
       (SELECT count(*) FROM nodes WHERE in_n = 0) AS source_only,
       (SELECT coalesce(max(out_n), 0) FROM nodes) AS max_out_degree,
       (SELECT coalesce(max(in_n), 0) FROM nodes) AS max_in_degree
