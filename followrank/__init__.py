"""Influence ranking for follower graphs on Spark.

Loads who-follows-whom data from edge-list text or any DataFrame, builds
vertex, degree and adjacency tables, runs damped PageRank for a chosen number
of rounds, saves and reloads per-round snapshots, and reports the top-ranked
users, all as DataFrame plans that Spark optimises and distributes.
"""

from followrank.operators.graph import adjacency_lists, degrees, follow_edges, vertices
from followrank.operators.ranking import pagerank, pagerank_converged, pagerank_history
from followrank.operators.state import initial_state, state_contributions, state_step
from followrank.operators.topk import top_k_per_group, top_ranks
from followrank.plans.jobs import resume_ranking, run_ranking_job, top_influencers
from followrank.sources.edge_text import read_edge_list, read_text_lines
from followrank.sources.snapshots import (
    read_history,
    read_ranks,
    read_state,
    write_legacy_state,
    write_state,
    write_top_ranks,
)

__all__ = [
    "adjacency_lists",
    "degrees",
    "follow_edges",
    "initial_state",
    "pagerank",
    "pagerank_converged",
    "pagerank_history",
    "read_edge_list",
    "read_history",
    "read_ranks",
    "read_state",
    "read_text_lines",
    "resume_ranking",
    "run_ranking_job",
    "state_contributions",
    "state_step",
    "top_influencers",
    "top_k_per_group",
    "top_ranks",
    "vertices",
    "write_legacy_state",
    "write_state",
    "write_top_ranks",
]
