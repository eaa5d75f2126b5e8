"""linkrank: rank the nodes of large directed graphs by their links, on Spark.

Edge lists and saved rank states are read from text (or from tables of their lines), turned into
adjacency lists, and ranked with a fixed number of damped rounds.  Every step is a DataFrame-in,
DataFrame-out function built from Spark's own expressions, so plans stay inside the JVM and
Catalyst prunes, pushes down and partitions them.
"""

from linkrank.operators.graph import (
    adjacency_runs,
    adjacency_to_edges,
    build_adjacency,
    init_ranks,
    merge_links,
    out_degree,
    prepare_graph,
)
from linkrank.operators.rank import (
    apply_damping,
    attach_links,
    pagerank_step,
    rank_contributions,
    sum_contributions,
)
from linkrank.plans.pagerank import pagerank, pagerank_edges, pagerank_history
from linkrank.sources.edge_list import edges_from_lines, read_edge_list, validate_edge_lines
from linkrank.sources.lines import read_text_lines
from linkrank.sources.rank_state import read_rank_state, state_from_lines, validate_rank_lines
from linkrank.sources.sinks import (
    append_adjacency,
    sort_by_node,
    write_adjacency,
    write_rank_state,
)

__all__ = [
    "adjacency_runs",
    "adjacency_to_edges",
    "append_adjacency",
    "apply_damping",
    "attach_links",
    "build_adjacency",
    "edges_from_lines",
    "init_ranks",
    "merge_links",
    "out_degree",
    "pagerank",
    "pagerank_edges",
    "pagerank_history",
    "pagerank_step",
    "prepare_graph",
    "rank_contributions",
    "read_edge_list",
    "read_rank_state",
    "read_text_lines",
    "sort_by_node",
    "state_from_lines",
    "sum_contributions",
    "validate_edge_lines",
    "validate_rank_lines",
    "write_adjacency",
    "write_rank_state",
]
