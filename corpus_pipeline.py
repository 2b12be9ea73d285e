"""Five-stage pipeline that turns raw documents into packed training sequences using ``platework.llm``.

Each stage takes the Spark session, the previous stage's output and the table directory. The first four
stages only filter rows and preserve all input columns, regardless of their names. Every stage returns
an empty DataFrame for empty input and processes long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.llm.decontamination import find_contamination
from platework.llm.host_rules import apply_host_rules
from platework.llm.packing import pack_documents
from platework.llm.quality import score_quality
from platework.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    THRESHOLD,
    quality_model,
)
from platework.llm.simhash import drop_near_duplicates
from platework.llm.tables import pack_columns, unpack_columns
from platework.llm.tokens import resolve_tokenizer_path
from platework.scratch import temporary_scratch
from platework.sources.tables import load_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least ``THRESHOLD`` under a model trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Only ``text`` is evaluated, so duplicate rows get the same result.
    """
    scored_df = score_quality(
        docs.select(pack_columns(), "text"), quality_model(spark, sf_dir)
    )
    return unpack_columns(scored_df.filter(F.col("score") >= THRESHOLD))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the base quality rules and the source-level check.

    Null and empty texts are dropped. A null source skips the source-level check, and duplicate rows
    get the same result.
    """
    return unpack_columns(
        apply_host_rules(
            docs.select(pack_columns(), "source", "text"), keep=["row"]
        ).filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest ID in each cluster.

    Documents are linked when the SimHashes of their three-word shingles differ by at most two bits.
    Null and empty texts form one cluster. Duplicate rows and clusters without any ID keep one row each.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, with its parts in any order.

    Null and empty texts are kept. Only ``text`` is evaluated, so duplicate rows get the same result.
    """
    flagged_df = find_contamination(
        docs.select(pack_columns(), "text"), load_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter(~F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token IDs and position.

    A null or empty text yields only the end token. All rows are packed, even with null or duplicate IDs.
    """
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Only the final result is retained; intermediate copies of the corpus are cleaned up.
    """
    docs = load_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with temporary_scratch(spark) as materialize_result:
        for name, stage in filter_stages:
            with temporary_scratch(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)
