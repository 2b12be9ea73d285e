"""A join that holds up when one key has a large share of the rows."""

from pyspark.sql import DataFrame

from platework.scratch import materialize


def left_join_aggregate(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Add to ``rows`` the columns of ``per_key``, an aggregate by ``key``; null where it has no match.

    Joined directly, the aggregate would fix the partitioning, and all rows of a frequent key would
    go to one task. Stored first, it is broadcast if its measured size allows, and otherwise adaptive
    execution is free to split that key's rows between tasks.
    """
    return rows.join(materialize(per_key, "lookup"), key, "left")
