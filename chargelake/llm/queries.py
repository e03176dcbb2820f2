"""Queries that run each operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.embedding_dedup import cluster_embeddings
from chargelake.llm.line_dedup import remove_repeated_lines
from chargelake.llm.packing import (
    SequenceLimits,
    pack,
    tokenize_into_pieces,
    document_parts,
)
from chargelake.llm.pieces import with_piece_ids
from chargelake.llm.quality import classify_quality
from chargelake.llm.rows import text_or_empty
from chargelake.llm.runtime import ensure_parallelism
from chargelake.llm.simhash import SimHashSettings, cluster_by_simhash
from chargelake.llm.suffix_dedup import remove_repeated_substrings
from chargelake.llm.token_counts import with_token_counts
from chargelake.llm.tokenizer import resolve_tokenizer_path
from chargelake.llm.top_k import to_sparse_vectors, top_k_search
from chargelake.llm.warc import read_archive, write_archive
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.tables import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
NEAR_COPIES = SimHashSettings(shingle_words=3, max_distance=2)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    counts = with_token_counts(
        _load_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > SEQUENCE.tokens
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, deduplicating large payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(load_table(spark, data_dir, "pages"), archive_dir, revisit_bytes=1000)
    records = read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    encoded = with_piece_ids(
        _load_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "lossless", "piece_ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return compute_piece_placements(_load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 75% of the labels."""
    scored = classify_quality(
        _load_documents(spark, data_dir), load_training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal counts and remaining text per document.

    In ``text``, partially removed characters become U+FFFD. Counts and digest use the raw bytes.
    """
    deduplicated = remove_repeated_substrings(
        _load_documents(spark, data_dir), window=400
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors per label at a cosine threshold of 0.98, marking one per cluster as ``kept``."""
    clustered = cluster_embeddings(
        load_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within Hamming distance 2."""
    clustered = cluster_by_simhash(_load_documents(spark, data_dir), NEAR_COPIES)
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and return the cleaned documents."""
    cleaned = remove_repeated_lines(_load_documents(spark, data_dir), max_edits=2)
    n_removed = F.size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 vectors by inner product, using every 50th vector as a query."""
    corpus = to_sparse_vectors(load_table(spark, data_dir, "embeddings"), scale=256)
    neighbours = top_k_search(corpus.filter(F.col("id") % 50 == 0), corpus, k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the 25% held out to measure accuracy."""
    return load_table(spark, data_dir, "labels").filter(~_is_held_out())


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Return the sequence id, offset and token id checksum of each document piece."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, "doc_id", document_parts(), tokenizer_path, SEQUENCE, end_id=0
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop(
        "ids", "loss_mask"
    )
    return pack(checksummed, SEQUENCE).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        "ids_crc32",
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
