"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.scratch import materialize

# Broadcast threshold for lookup tables, measured as the total size of their rows serialized to JSON.
BROADCAST_BYTES = 16 << 20

# Hot keys are split into salt buckets, sized so that this many fill one task.
SALTS_PER_TASK = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_columns(columns: Sequence[str] | None = None) -> Column:
    """Pack ``columns`` (all by default) into a ``row`` struct to avoid clashes with intermediate columns."""
    return F.struct(*(columns or ["*"])).alias("row")


def unpack_columns(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Expand the ``pack_columns`` struct and append ``result_columns``, replacing any of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def skew_safe_left_join(left: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to ``lookup``, which must have one row per ``key``, handling key skew in ``left``.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its row count, and
    its lookup row is replicated for every salt. Salts derive from the partition id, so they are stable
    across task retries.
    """
    lookup = materialize(lookup, "entries")
    lookup_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return left.join(F.broadcast(lookup), key, "left")

    max_salts = SALTS_PER_TASK * get_shuffle_partitions(left)
    rows_per_salt = max(left.count() / max_salts, 1)
    salt_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("salts")
    )
    # Safe to broadcast: fewer than max_salts keys can have more than rows_per_salt rows.
    hot_keys = F.broadcast(
        materialize(salt_counts.filter(F.col("salts") > 1), "frequent")
    )
    n_salts = F.coalesce("salts", F.when(F.isnull(key), max_salts), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")

    replicas = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(left, F.spark_partition_id() % n_salts)
        .join(replicas, [key, "salt"], "left")
        .drop("salt")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of at most ``max_rows`` document ids labelled 0 or 1.

    The ids are sampled by hash and broadcast, so no text is shuffled. Labels with a null id or value
    are ignored, and an id with conflicting labels resolves to 1.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    candidates = valid_labels.filter(
        id_hash < (max_rows << 40) / max(valid_labels.count(), 1)
    )
    sample = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(id_hash, "doc_id")
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(sample.limit(max_rows)), "doc_id"
    )
