-- The twenty sources with the most edges, their share of all edges and their salt count.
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
degrees AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src),
total AS (SELECT sum(out_degree) AS n FROM degrees)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS rank_position,
       id, out_degree, out_degree / (SELECT n FROM total) AS edge_share,
       CAST(greatest(1, ceil(out_degree / greatest(1000000, ceil((SELECT n FROM total) / 100000))))
            AS INTEGER) AS salts
FROM degrees ORDER BY out_degree DESC, id LIMIT 20
