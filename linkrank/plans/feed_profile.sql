-- One-row quality profile of the link feed.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, src, dst, created, ingested FROM link_feed
),
feed_edges AS (
    SELECT event_id, src, dst, created, ingested FROM events WHERE dst IS NOT NULL
)
SELECT (SELECT count(*) FROM link_feed) AS table_rows,
       count(*) AS events,
       (SELECT count(*) FROM link_feed) - count(*) AS redelivered,
       count(*) FILTER (WHERE dst IS NULL) AS null_dst,
       count(*) FILTER (WHERE created IS NULL) AS null_created,
       count(*) FILTER (WHERE epoch_us(ingested) - epoch_us(created) > 86400000000) AS late,
       count(*) FILTER (WHERE src = dst) AS self_loops,
       CAST(floor(max(epoch_us(ingested) - epoch_us(created)) / 1000000) AS BIGINT)
           AS max_delay_seconds
FROM events
