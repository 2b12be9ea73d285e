"""Read and write directories of files as rows of a relative ``path`` and its ``content``.

A root is a mounted path, with or without ``file:``, or any URI accessible with the session's Hadoop
configuration, such as ``s3a://bucket/prefix``.
"""

from functools import reduce
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.functions import paths
from platework.jvm import call_java, flat_map_java
from platework.scratch import materialize_with_count

# Limits on how much a task lists from one starting folder before deferring the rest to the next pass.
FOLDERS_PER_WALK = 200
ENTRIES_PER_WALK = 50_000

# Reader options for recursive scans. Mounted paths bypass Hadoop's checksum layer, which
# cannot open a file with a colon in its name.
RECURSIVE_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_ENTRY_SCHEMA = "object_key string, size_bytes bigint, modified_at bigint"


def scan_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively scan matching files, returning ``path``, ``modified_at``, ``length`` and ``content``.

    Uses Spark's built-in file scan, which skips empty files and hidden paths and holds the listing on the
    driver. ``list_objects`` has neither limitation. Files are opened only if ``content`` is used.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, **RECURSIVE_SCAN_OPTIONS
    )
    files = reader.load(storage.escape_glob(root))
    return with_relative_path(files, root).withColumnRenamed(
        "modificationTime", "modified_at"
    )


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List ``object_key``, ``size_bytes`` and ``modified_at`` for files whose key starts with ``prefix``.

    Includes empty and hidden files. The listing is distributed: tasks stream their entries into a table
    and defer unfinished subfolders to the next pass, so no single node holds the full listing.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"no folder at {root}")
    key = F.col("object_key")
    setup = (_broadcast_hadoop_conf(spark),)
    is_folder = key.endswith("/")
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    limits = {"most_folders": FOLDERS_PER_WALK, "most_entries": ENTRIES_PER_WALK}
    listing_args = {
        "root": storage.uri(spark, root),
        "folder": key,
        "prefix": prefix,
        **limits,
    }
    start_folder = F.lit(prefix[: prefix.rfind("/") + 1]).alias("object_key")
    folders = spark.range(1, numPartitions=1).select(start_folder)
    listings = []
    while True:
        requests = folders.select(
            *(F.lit(value).alias(name) for name, value in listing_args.items())
        )
        listing = flat_map_java("Store.Listing", _ENTRY_SCHEMA, requests, setup)
        entries, n_folders = materialize_with_count(listing, "listing", is_folder)
        listings.append(
            entries.filter(~is_folder).withColumn(
                "modified_at", F.timestamp_millis("modified_at")
            )
        )
        if not n_folders:
            return reduce(DataFrame.union, listings)
        folders = entries.filter(is_folder).repartition(min(n_folders, max_tasks))


def with_relative_path(df: DataFrame, root: str) -> DataFrame:
    """Set ``path`` to each row's source file, URL-decoded and relative to ``root``; drop hidden files."""
    root_path = unquote(urlsplit(storage.uri(df.sparkSession, root)).path).rstrip("/")
    encoded_path = F.regexp_replace(
        F.col("_metadata.file_path"), r"\A[^:/]+:(//[^/]*)?", ""
    )
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    with_path = df.withColumn(
        "path", F.substr(absolute_path, F.lit(len(root_path) + 2))
    )
    return with_path.filter(~paths.is_hidden(F.col("path")))


def fetch_file(root: str, key: Column) -> Column:
    """Fetch the file at ``key`` under ``root`` as a struct of ``content`` and ``refusal``; both may be null.

    ``refusal`` reports a non-retryable error: access denied or an invalid key. Other errors fail the task,
    which Spark retries. Files are fetched by key, so the folder is never listed. Assign the result to its
    own column before reading both fields.
    """
    return _call_store("Store.Read", "content binary, refusal string", root, key)


def read_file(root: str, key: Column) -> Column:
    """Return the bytes of the file at ``key`` under ``root``, or null if it is missing or unreadable."""
    return fetch_file(root, key)["content"]


def write_file_group(root: str, keys: Column, contents: Column) -> Column:
    """Return a column that writes a group of files and evaluates to the store's rejection reason or null.

    All folders and name lengths are checked first; if the store rejects any, no file is written. The last
    file is written after all the others, which are written concurrently on high-latency stores.
    """
    return _call_store("Store.WriteAll", "string", root, keys, contents)


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the number of files.

    Creates folders as needed and overwrites existing files, so task retries are idempotent. The
    ``modified_at`` column, if present, sets the modification time. A key that escapes the root or any
    storage error fails the task.
    """
    mtime = (
        F.unix_millis("modified_at")
        if "modified_at" in files.columns
        else F.lit(None).cast("bigint")
    )
    written = _call_store(
        "Store.Write",
        "string",
        root,
        F.col("path"),
        F.col("content").cast("binary"),
        mtime,
    )
    return _execute_and_count(files, written)


def copy_files(
    objects: DataFrame, root: str, target_root: str, target_prefix: str = ""
) -> int:
    """Stream each ``object_key`` from ``root`` to ``target_prefix``, overwriting like ``write_files``."""
    key = F.col("object_key")
    target = F.lit(storage.uri(objects.sparkSession, target_root))
    copied = _call_store(
        "Store.Copy", "string", root, key, target, F.concat(F.lit(target_prefix), key)
    )
    return _execute_and_count(objects, copied)


def _execute_and_count(df: DataFrame, action: Column) -> int:
    return df.select(action.alias("key")).agg(F.count("key")).first()[0]


def _call_store(name: str, return_type: str, root: str, *args: Column) -> Column:
    spark = SparkSession.active()
    root_uri = F.lit(storage.uri(spark, root))
    return call_java(
        name, return_type, root_uri, *args, setup=(_broadcast_hadoop_conf(spark),)
    )


def _broadcast_hadoop_conf(spark: SparkSession) -> JavaObject:
    conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
        storage.hadoop_conf(spark)
    )
    return spark.sparkContext._jsc.broadcast(conf)
