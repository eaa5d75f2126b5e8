-- Adjacency of the link feed: one row per source with its targets ascending.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, src, dst, created, ingested FROM link_feed
),
feed_edges AS (
    SELECT event_id, src, dst, created, ingested FROM events WHERE dst IS NOT NULL
)
SELECT src AS id, list_sort(list(dst)) AS links, count(*) AS out_degree,
       max(ingested) AS last_ingested
FROM feed_edges GROUP BY src
