"""Graph job tests beyond the SQL comparisons: skewed hubs, non-default parameters and forced shuffles."""

from pyspark.sql import functions as F

from platework.operators import graph
from platework.plans import network
from tests.support.compare import assert_equals_sql, final_plan, keyed, settings


def links(spark, pairs):
    return spark.createDataFrame(pairs, "user_a bigint, user_b bigint")


def test_hub_edges_are_distributed_across_partitions(spark):
    star_df = spark.range(1, 4001).select(
        F.lit(0).cast("bigint").alias("user_a"), F.col("id").alias("user_b")
    )
    with graph.open_network(star_df) as star_network:
        messages_df = star_network.send(
            spark.range(1).withColumnRenamed("id", "user_id"), n_rows=1
        )
        partition_sizes = (
            messages_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 4000
    assert max(size for _, size in partition_sizes) <= 2000


def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_equals_sql(
            network.shortest_paths(spark, odd_dir), network.SHORTEST_PATHS_SQL, odd_dir
        )
        assert_equals_sql(
            network.communities(spark, odd_dir), network.COMMUNITIES_SQL, odd_dir
        )


def test_send_shuffles_only_vertex_values(spark):
    ring_df = spark.range(1000).selectExpr("id AS user_a", "(id + 1) % 1000 AS user_b")
    with graph.open_network(ring_df) as ring_network:
        plan = final_plan(
            ring_network.send(spark.range(1000).toDF("user_id"), n_rows=10**9)
        )
    assert "SortMergeJoin" in plan
    assert plan.split("InMemoryTableScan")[0].count("Exchange") == 1


def test_shortest_paths_breaks_ties_by_smallest_id(spark):
    square_df = links(spark, [(4, 3), (3, 1), (4, 2), (2, 1)])
    paths = keyed(graph.shortest_paths(square_df, n_landmarks=1))
    assert paths == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2)}


def test_shortest_paths_handles_fewer_users_than_landmarks(spark):
    paths_df = graph.shortest_paths(links(spark, [(1, 2)]), n_landmarks=3)
    assert keyed(paths_df, 2) == {
        (1, 1): (0, None),
        (2, 1): (1, 1),
        (2, 2): (0, None),
        (1, 2): (1, 2),
    }


def test_users_are_settled_per_connected_component(spark):
    # Searches from landmarks 1 and 10 have finished. Landmark 2 is in the same component as 1; 20 is not.
    visited_by_landmark = {1: [1, 2, 3, 4], 2: [2, 1], 10: [10, 11], 20: [20, 21]}
    schema = "user_id bigint, landmark bigint"
    visited_rows = [
        (user_id, landmark)
        for landmark, users in visited_by_landmark.items()
        for user_id in users
    ]
    frontier_df = spark.createDataFrame([(3, 2), (22, 20)], schema)
    settled_df = graph.settled_users(
        frontier_df, [spark.createDataFrame(visited_rows, schema)]
    )
    assert keyed(settled_df).keys() == {1, 2, 10, 11}


def test_labels_propagate_one_hop_per_iteration(spark):
    chain_df = links(spark, [(1, 2), (2, 3), (3, 4), (4, 5)])
    labels = [
        [row.community for row in sorted(graph.communities(chain_df, n).collect())]
        for n in (0, 1, 2)
    ]
    assert labels == [[1, 2, 3, 4, 5], [1, 1, 2, 3, 4], [1, 1, 1, 2, 3]]
