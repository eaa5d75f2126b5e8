"""Both streams over the link feed, stopped and started again."""

from __future__ import annotations

import datetime
import os

from linkrank.streaming.link_feed import (
    FEED_SCHEMA,
    feed_stream,
    ingest_feed_stream,
    maintain_feed_adjacency,
    read_feed_adjacency,
    read_feed_edges,
)

START = datetime.datetime(2026, 2, 1)


def _land(spark, folder, name, events):
    rows = [(i, src, dst, None, START + datetime.timedelta(hours=i)) for i, src, dst in events]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restarts_neither_lose_nor_repeat_events(spark, scratch):
    landing = f"{scratch}/landing"
    # made-up link events; the second delivery repeats one and has one without a target
    deliveries = [[(1, 1, 2), (2, 1, 2), (3, 5, 1)], [(3, 5, 1), (4, 1, None), (5, 1, 1)], [(2, 1, 2), (6, 7, 5)]]
    seen = {}
    for k, events in enumerate(deliveries):
        _land(spark, landing, str(k), events)
        seen |= {i: (src, dst) for i, src, dst in events if dst}
        ingest_feed_stream(feed_stream(spark, f"{landing}/*"), f"{scratch}/edges", f"{scratch}/rejected", f"{scratch}/c1").awaitTermination()
        maintain_feed_adjacency(feed_stream(spark, f"{landing}/*"), f"{scratch}/table", f"{scratch}/c2").awaitTermination()
        assert {r["event_id"]: (r["src"], r["dst"]) for r in read_feed_edges(spark, f"{scratch}/edges").collect()} == seen
        found = {r["id"]: (list(r["links"]), r["out_degree"], r["last_ingested"]) for r in read_feed_adjacency(spark, f"{scratch}/table").collect()}
        assert found == {
            src: (sorted(d for s, d in seen.values() if s == src), sum(s == src for s, _ in seen.values()),
                  START + datetime.timedelta(hours=max(i for i, (s, _) in seen.items() if s == src)))
            for src, _ in seen.values()
        }
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1
    # a batch that stopped before its end, with the stream's own record of it, is done again
    os.remove(f"{scratch}/table/v=2/_SUCCESS")
    os.remove(f"{scratch}/c2/commits/2")
    if os.path.exists(f"{scratch}/c2/commits/.2.crc"):
        os.remove(f"{scratch}/c2/commits/.2.crc")
    maintain_feed_adjacency(feed_stream(spark, f"{landing}/*"), f"{scratch}/table", f"{scratch}/c2").awaitTermination()
    assert {r["id"] for r in read_feed_adjacency(spark, f"{scratch}/table").collect()} == {1, 5, 7}
