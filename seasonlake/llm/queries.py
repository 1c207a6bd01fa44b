"""Queries that run each operator with its production settings on a full corpus table under ``root``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import new_scratch_path, ensure_parallelism
from seasonlake.llm import (
    neighbours,
    packing,
    quality,
    repeats,
    sentence_pieces,
    token_counts,
    warc,
)
from seasonlake.llm.inputs import read_table
from seasonlake.llm.minhash import MinHash
from seasonlake.llm.near_duplicates import group_near_duplicates


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position and token ID checksum."""
    pieces_df = packing.tokenize_pieces(_read_documents(spark, root))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage and read the records back."""
    archive_dir = new_scratch_path(spark, "warc")
    index_df = warc.write_archives(read_table(spark, root, "pages"), archive_dir)
    records_df = warc.read_records(index_df, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's piece IDs under 10% BPE dropout, and whether they decode to the original text."""
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(_read_documents(spark, root), dropout=0.1)
    )
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(array_size(ids)) AS n_pieces",
        "ids",
        "decoded <=> text AS lossless",
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Count each document's bytes in substrings of 50+ bytes found in an earlier document, and hash the remainder."""
    return repeats.find_repeats(
        read_table(spark, root, "documents").select("doc_id", "text"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return quality.assess_quality(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    embeddings_df = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20
    )


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens in each document's lead sentence, body and footer."""
    return token_counts.count_by_section(
        _read_documents(spark, root), token_counts.split_prose_sections()
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity >= 0.85 on three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, root), MinHash(words=3, threshold=0.85)
    )


def _read_documents(spark: SparkSession, root: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, root, "documents").select("doc_id", "text")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
