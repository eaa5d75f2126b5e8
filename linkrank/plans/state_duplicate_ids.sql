-- Ids on more than one saved state row.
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
)
SELECT id, count(*) AS state_rows, count(DISTINCT file) AS files, sum(rank) AS total_rank,
       sum(len(links)) AS total_links
FROM state GROUP BY id HAVING count(*) > 1
