"""Queries that run each operator on a directory of tables, as functions of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Tokenizers
are loaded from ``TOKENIZER_DIR``. Large results are reduced to digests and output files are written to
scratch storage; call the operator directly to keep the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.llm.chat import compute_conversation_digests, format_conversations
from platework.llm.decontamination import find_contamination
from platework.llm.host_rules import apply_host_rules
from platework.llm.licenses import scan_licenses
from platework.llm.packing import pack_documents
from platework.llm.quality import QualityModel, score_quality, train_quality_model
from platework.llm.simhash import find_near_duplicates
from platework.llm.token_files import read_token_files, write_token_files
from platework.llm.tokens import resolve_tokenizer_path
from platework.llm.toxicity import score_toxicity, train_toxicity_model
from platework.llm.warc import index_pages, read_archives, write_archives
from platework.scratch import materialize, scratch_path
from platework.sources.tables import load_table

# Minimum score at which a classifier predicts label 1.
THRESHOLD = 0.3

# Holdout folds excluded from training, as (modulus, remainder) of the CRC-32 of doc_id.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
CHAT_TOKENIZER = "byte_bpe_50k.json"


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host-level verdict and ``kept`` flag."""
    return apply_host_rules(load_table(spark, data_dir, "documents"), keep=["doc_id"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id CRC-32."""
    docs = load_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, with the matched benchmark items and their spans."""
    docs = load_table(spark, data_dir, "documents")
    contamination = find_contamination(docs, load_table(spark, data_dir, "benchmark"))
    return contamination.select("doc_id", "contaminated", "coverage", "leaks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, holding out 25% from training."""
    docs = load_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~_in_fold(*TOXICITY_FOLD))
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_FOLD), "passages"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``licenses`` detected in each document, with the coverage and spans of every finding."""
    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "findings"
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back each one's token offset, length and CRC-32."""
    location = scratch_path(spark, "tokens")
    docs = load_table(spark, data_dir, "documents")
    write_token_files(
        docs, location, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return (
        read_token_files(spark, location)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and materialize conversations, and return digests of each one's turns and loss mask."""
    formatted = format_conversations(turns, resolve_tokenizer_path(CHAT_TOKENIZER))
    return compute_conversation_digests(materialize(formatted, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, and read back each one's record metadata and payload digest."""
    archives = write_archives(
        load_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    return index_pages(read_archives(archives)).drop("archive", "offset")


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ),
    compared AS (
        SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS original
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        CASE WHEN page_id > original THEN 'revisit' ELSE 'response' END AS record_type,
        CASE WHEN page_id > original THEN original END AS refers_to
    FROM compared
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, holding out 20% from training."""
    docs = load_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        *_prediction_columns(QUALITY_FOLD)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels = load_table(spark, data_dir, "labels").filter(~_in_fold(*QUALITY_FOLD))
    return train_quality_model(load_table(spark, data_dir, "documents"), labels)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(
        load_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(modulus: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def _prediction_columns(fold: tuple[int, int]) -> list[Column]:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _in_fold(*fold).alias("held_out"),
        F.col("score"),
        predicted,
    ]
