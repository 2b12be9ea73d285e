"""Shortest paths and community detection on an undirected edge list of ``user_a`` and ``user_b``.

Null endpoints and self-loops are ignored, and repeated or reversed edges are deduplicated. Both
algorithms use iterative message passing between neighbours, over edges that are shuffled only once.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.operators.joins import left_join_aggregate
from platework.scratch import materialize, materialize_with_count

# Target partition size in arcs (tens of megabytes), and the number of hub salt buckets that would fill it.
ARCS_PER_PARTITION = 4_000_000
PARTS_PER_PARTITION = 8

# Each hub has more arcs than fit in one salt bucket, so there are fewer hubs than this: safe to broadcast.
MAX_PARTS = 100_000

# Maximum number of message rows (a few numbers each) to broadcast instead of shuffling.
BROADCAST_ROWS = 100_000

# Beyond this depth, the search is following long, narrow chains and starts pruning settled users' arcs.
HOPS_BEFORE_PRUNING = 12


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph with two arcs (``user_id`` to ``neighbour``) per edge, partitioned by ``(user_id, part)``.

    A hub is a user whose degree is high enough to skew a partition. Its arcs are salted into
    ``n_parts`` buckets, identified by ``part``; all other users have only bucket 0.
    """

    arcs: DataFrame
    degrees: DataFrame
    hubs: DataFrame | None
    caches: ExitStack

    def send(self, messages: DataFrame, n_rows: int) -> DataFrame:
        """Replicate each of the ``n_rows`` rows in ``messages`` to every ``neighbour`` of its ``user_id``."""
        strategy = "broadcast" if n_rows <= BROADCAST_ROWS else "merge"
        return (
            self._to_all_parts(messages)
            .hint(strategy)
            .join(self.arcs, ["user_id", "part"])
            .drop("part")
        )

    def without_arcs_from(self, users: DataFrame) -> Self:
        """Return the graph without the outgoing arcs of ``users``. The arcs are not reshuffled."""
        remaining = self.arcs.join(
            self._to_all_parts(users).hint("merge"), ["user_id", "part"], "left_anti"
        )
        return replace(self, arcs=_persist_tracked(remaining, self.caches))

    def _to_all_parts(self, df: DataFrame) -> DataFrame:
        salts = F.expr("explode(sequence(0, n_parts - 1))")
        return (
            _with_part_counts(df, self.hubs).withColumn("part", salts).drop("n_parts")
        )


@contextmanager
def open_network(edges: DataFrame) -> Iterator[PartitionedGraph]:
    """Clean and partition ``edges``, yielding a graph that stays cached until the context exits."""
    a, b = F.col("user_a"), F.col("user_b")
    arc_pair = F.array(
        F.struct(a.alias("user_id"), b.alias("neighbour")),
        F.struct(b.alias("user_id"), a.alias("neighbour")),
    )
    arcs, n_arcs = materialize_with_count(
        edges.filter(a != b).select(F.inline(arc_pair)).distinct(), "arcs"
    )
    degrees = arcs.groupBy("user_id").agg(F.count("*").alias("degree"))

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_arcs / ARCS_PER_PARTITION))
    bucket_size = max(
        math.ceil(n_arcs / min(n_partitions * PARTS_PER_PARTITION, MAX_PARTS)), 1
    )
    n_parts = F.ceil(F.col("degree") / bucket_size).cast("int").alias("n_parts")
    hub_rows, n_hubs = materialize_with_count(
        degrees.select("user_id", n_parts).filter("n_parts > 1"), "hubs"
    )
    hubs = hub_rows if n_hubs else None

    salt = F.pmod(F.hash("neighbour"), F.col("n_parts"))
    salted = _with_part_counts(arcs, hubs).select(
        "user_id", salt.alias("part"), "neighbour"
    )
    partitioned = salted.repartition(n_partitions, "user_id", "part")
    with ExitStack() as caches:
        yield PartitionedGraph(
            _persist_tracked(
                partitioned.sortWithinPartitions("user_id", "part"), caches
            ),
            degrees,
            hubs,
            caches,
        )


def shortest_paths(edges: DataFrame, n_landmarks: int) -> DataFrame:
    """Return each user's ``hops`` and ``next_user`` on the shortest path to every reachable ``landmark``.

    Landmarks are the highest-degree users. Ties in degree or path length are broken by the smallest
    id. The breadth-first search runs until all reachable users have been visited.
    """
    with open_network(edges) as graph:
        landmarks = graph.degrees.orderBy(F.desc("degree"), "user_id").limit(
            n_landmarks
        )
        level = landmarks.select(
            "user_id",
            F.col("user_id").alias("landmark"),
            F.lit(0).alias("hops"),
            F.lit(None).cast("bigint").alias("next_user"),
        )
        levels, next_prune_depth = [], HOPS_BEFORE_PRUNING
        while True:
            frontier, frontier_size = materialize_with_count(level, "level")
            if frontier_size == 0:
                return reduce(DataFrame.unionByName, levels, frontier)
            if len(levels) == next_prune_depth:
                graph = graph.without_arcs_from(settled_users(frontier, levels))
                next_prune_depth *= 2
            levels.append(frontier)
            level = _expand_frontier(graph.send(frontier, frontier_size), levels)


def communities(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each user's ``community`` and ``community_size`` after ``iterations`` of label propagation.

    Each user is initially labelled with their own id. Every iteration synchronously assigns each user the
    most frequent label among themselves and their neighbours, breaking ties by the smallest label.
    """
    if iterations < 0:
        raise ValueError(f"the number of iterations must not be negative: {iterations}")
    with open_network(edges) as graph:
        # Labels start out unique, so all votes tie and iteration 1 picks the smallest own or neighbour id.
        initial_label = (
            F.least(F.min("neighbour"), "user_id") if iterations else F.col("user_id")
        )
        labelled_users = graph.arcs.groupBy("user_id").agg(
            initial_label.alias("community")
        )
        labels, n_users = materialize_with_count(labelled_users, "labels")
        for _ in range(1, iterations):
            labels = materialize(
                _propagate_labels(graph.send(labels, n_users), labels), "labels"
            )
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return left_join_aggregate(labels, sizes, "community").select(
        "user_id", "community", "community_size"
    )


def settled_users(frontier: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the users in earlier ``levels`` that no active search in ``frontier`` has yet to visit.

    A finished search has covered its connected component, so only the landmarks it visited can reach users
    there. Other users are settled once every active search visits them. Only landmark pairs are collected.
    """
    landmark = F.col("landmark")
    visited = reduce(DataFrame.unionByName, levels)
    active_ids = [
        row.landmark for row in frontier.select(landmark).distinct().collect()
    ]
    is_active = landmark.isin(active_ids)
    finished_ids = [
        row.landmark
        for row in visited.filter(
            ~is_active & F.col("user_id").isin(active_ids)
        ).collect()
    ]
    n_active_in_component = F.size(
        F.filter(F.lit(finished_ids).cast("array<bigint>"), lambda x: x == landmark)
    )
    n_expected_visits = F.min(
        F.when(is_active, len(active_ids)).otherwise(n_active_in_component)
    )
    users = visited.groupBy("user_id").agg(
        (F.count_if(is_active) == n_expected_visits).alias("settled")
    )
    return materialize(users.filter("settled").select("user_id"), "settled")


def _persist_tracked(df: DataFrame, caches: ExitStack) -> DataFrame:
    caches.callback(df.unpersist)
    return df.persist()


def _expand_frontier(messages: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the next search level from the ``messages`` sent by the current frontier.

    The graph is undirected, so a neighbour of the frontier is unvisited unless it is in one of the last
    two levels. Earlier levels do not need to be rescanned.
    """
    candidates = messages.selectExpr(
        "neighbour AS user_id", "landmark", "hops + 1 AS hops", "user_id AS next_user"
    )
    return (
        reduce(DataFrame.unionByName, levels[-2:], candidates)
        .groupBy("user_id", "landmark")
        .agg(F.min("hops").alias("hops"), F.min("next_user").alias("next_user"))
        .filter(F.col("hops") == len(levels))
    )


def _propagate_labels(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each user's next label. Both steps use map-side aggregation, so hubs receive few rows."""
    return (
        labels.unionByName(messages.selectExpr("neighbour AS user_id", "community"))
        .groupBy("user_id", "community")
        .agg(F.count("*").alias("votes"))
        .groupBy("user_id")
        .agg(F.expr("min_by(community, struct(-votes, community)) AS community"))
    )


def _with_part_counts(df: DataFrame, hubs: DataFrame | None) -> DataFrame:
    if hubs is None:
        return df.withColumn("n_parts", F.lit(1))
    return df.join(F.broadcast(hubs), "user_id", "left").fillna({"n_parts": 1})
