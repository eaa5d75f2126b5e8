-- One damped round over the saved state.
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
shares AS (SELECT unnest(links) AS id, rank / len(links) AS contribution
           FROM state WHERE len(links) > 0),
inbound AS (SELECT id, sum(contribution) AS inbound FROM shares GROUP BY id),
entries AS (SELECT id, unnest(links) AS dst FROM state),
merged AS (SELECT id, list_sort(list(dst)) AS links FROM entries GROUP BY id),
joined AS (
    SELECT coalesce(i.id, m.id) AS id, coalesce(i.inbound, 0) AS inbound,
           coalesce(m.links, []::BIGINT[]) AS links
    FROM inbound i FULL OUTER JOIN merged m ON i.id = m.id
)
SELECT id, CAST(0.2 AS DOUBLE) + CAST(0.85 AS DOUBLE) * inbound AS rank, links FROM joined
