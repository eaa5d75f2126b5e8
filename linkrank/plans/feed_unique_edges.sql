-- Each link event once, events without a target left out.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, src, dst, created, ingested FROM link_feed
),
feed_edges AS (
    SELECT event_id, src, dst, created, ingested FROM events WHERE dst IS NOT NULL
)
SELECT event_id, src, dst, created, ingested FROM feed_edges
