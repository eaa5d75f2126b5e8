-- Runs of consecutive edges with the same source, per file in line order, as plain rows.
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
flagged AS (
    SELECT file, line_no, src, dst,
           CASE WHEN lag(src) OVER (PARTITION BY file ORDER BY line_no) = src
                THEN 0 ELSE 1 END AS starts
    FROM edges
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY file ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
),
runs AS (
    SELECT file, min(line_no) AS run_start, any_value(src) AS id,
           list(dst ORDER BY line_no) AS links
    FROM numbered GROUP BY file, run
)
SELECT file, run_start, id, CAST(1.0 AS DOUBLE) AS rank, links,
       CAST(id AS VARCHAR) || ' 1.0 '
           || list_aggregate(list_transform(links, lambda x: CAST(x AS VARCHAR) || ' '),
                             'string_agg', '') AS line
FROM runs
