"""A rank history stored as changes gives back every round exactly."""

from __future__ import annotations

import math
import random

from linkrank.plans.history_changes import rebuild_round, write_changes

SCHEMA = "run string, iteration int, id bigint, rank double, links array<bigint>"


def plain(rank, links):
    return "NaN" if rank is not None and math.isnan(rank) else rank, links


def test_changes_rebuild_every_round(spark, scratch):
    draw = random.Random(5)
    # Made-up rounds with gaps, nodes that vanish and return, NaN ranks and null links.
    states = {
        (run, k): {
            i: (draw.choice([1.0, 1.5, float("nan")]), draw.choice([[], [1, None], [1, 2]])) for i in range(12) if draw.random() < 0.7
        }
        for run, rounds in {"a": [0, 1, 2, 5], "b": [3, 4]}.items()
        for k in rounds
    }
    rows = [(run, k, i, *state) for (run, k), nodes in states.items() for i, state in nodes.items()]
    changes = write_changes(spark.createDataFrame(rows + rows[:9], SCHEMA), f"{scratch}/changes")

    want, before = set(), {}
    for (run, k), nodes in sorted(states.items()):
        old = before.get(run, {})
        for i in old.keys() | nodes.keys():
            if i not in nodes:
                want.add((run, k, i, "removed", None, "None"))
            elif i not in old:
                want.add((run, k, i, "added", plain(*nodes[i])[0], str(nodes[i][1])))
            elif plain(*old[i]) != plain(*nodes[i]):
                links = nodes[i][1] if nodes[i][1] != old[i][1] else None
                want.add((run, k, i, "changed", plain(*nodes[i])[0], str(links)))
        before[run] = nodes
    found = [(r["run"], r["iteration"], r["id"], r["change"], plain(r["rank"], 0)[0], str(r["links"])) for r in changes.collect()]
    assert len(found) == len(want) and set(found) == want

    for (run, k), nodes in states.items():
        rebuilt = {r["id"]: plain(r["rank"], r["links"]) for r in rebuild_round(changes, run, k).collect()}
        assert rebuilt == {i: plain(*state) for i, state in nodes.items()}
