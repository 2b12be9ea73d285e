"""Graph queries on ``user_links``, the friendship edges of a social network."""

from pyspark.sql import DataFrame, SparkSession

from platework.operators import graph
from platework.sources.tables import load_table

_ARCS_SQL = """
    SELECT user_a AS user_id, user_b AS neighbour FROM user_links WHERE user_a <> user_b
    UNION
    SELECT user_b, user_a FROM user_links WHERE user_a <> user_b
"""


def shortest_paths(
    spark: SparkSession, data_dir: str, n_landmarks: int = 3
) -> DataFrame:
    """Compute each user's distance and next hop to the ``n_landmarks`` highest-degree users."""
    return graph.shortest_paths(load_table(spark, data_dir, "user_links"), n_landmarks)


SHORTEST_PATHS_SQL = f"""
    WITH RECURSIVE arcs AS ({_ARCS_SQL}),
    routes(user_id, landmark, hops, next_user) USING KEY (user_id, landmark) AS (
        (SELECT user_id, user_id, 0, NULL::BIGINT FROM arcs
            GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 3)
        UNION ALL
        SELECT neighbour, landmark, min(hops) + 1, min(user_id)
        FROM routes JOIN arcs USING (user_id)
        WHERE NOT EXISTS (
            SELECT 1 FROM recurring.routes known
            WHERE known.user_id = neighbour AND known.landmark = routes.landmark
        )
        GROUP BY neighbour, landmark
    )
    SELECT * FROM routes
"""


def communities(spark: SparkSession, data_dir: str, iterations: int = 5) -> DataFrame:
    """Detect communities by label propagation and return each user's community and its size."""
    return graph.communities(load_table(spark, data_dir, "user_links"), iterations)


COMMUNITIES_SQL = f"""
    WITH RECURSIVE arcs AS ({_ARCS_SQL}),
    voters AS (SELECT * FROM arcs UNION SELECT user_id, user_id FROM arcs),
    voted(step, user_id, community) AS (
        SELECT DISTINCT 0, user_id, user_id FROM arcs
        UNION ALL
        SELECT step + 1, neighbour, first(community ORDER BY votes DESC, community)
        FROM (
            SELECT step, neighbour, community, count(*) AS votes
            FROM voted JOIN voters USING (user_id)
            WHERE step < 5
            GROUP BY ALL
        )
        GROUP BY step, neighbour
    )
    SELECT user_id, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM voted
    WHERE step = 5
"""
