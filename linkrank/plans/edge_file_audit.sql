-- Per edge file: rows, distinct lines by kind, duplicates, sources, last line, landing time.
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
raw AS (
    SELECT file, count(*) AS table_rows, max(landed) AS landed FROM edge_lines GROUP BY file
),
per_file AS (
    SELECT file,
           count(*) AS lines,
           count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
           count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
           count(*) FILTER (WHERE kind = 'edge') AS edge_lines,
           count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
           count(DISTINCT src) FILTER (WHERE kind = 'edge') AS sources,
           max(line_no) AS max_line_no
    FROM classified GROUP BY file
)
SELECT r.file, r.table_rows, p.lines, r.table_rows - p.lines AS duplicate_rows,
       p.blank_lines, p.comment_lines, p.edge_lines, p.malformed_lines, p.sources,
       p.max_line_no, r.landed
FROM raw r JOIN per_file p USING (file)
