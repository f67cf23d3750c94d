"""The operators applied to whole tables; each job takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir, read_table, write_table
from .collision_search import nearest_vectors
from .feistel_shards import written_shards
from .filter_audit import audited_filters
from .leaked_passages import leaked_passages
from .lexical_ranking import ranked_documents
from .main_text import main_texts
from .packing import packed_sequences, sequence_pieces
from .perplexity_filter import judged_documents
from .shingle_links import similar_documents
from .signature_copies import near_copy_groups
from .unigram_counts import token_counts
from .warc_archives import read_records, written_archives

SHARDS = 16


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, then list the pieces read back from them."""
    sequences = packed_sequences(read_table(spark, root, "documents"))
    return sequence_pieces(write_table(sequences, new_output_dir(spark, "sequences"), compression="zstd"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into shuffled shards equal in rows, then list what the shards hold.

    ``size`` is the UTF-8 bytes plus one of the text read back and
    ``text_crc32`` its checksum, so that shards can be checked against the
    corpus. The shard count is part of the shuffle, hence no ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    return written_shards(read_table(spark, root, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archives."""
    archives = write_table(written_archives(read_table(spark, root, "pages")), new_output_dir(spark, "archives"))
    return read_records(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with the edit distance of the closest match."""
    return leaked_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts(read_table(spark, root, "documents"))


def main_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return similar_documents(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether its language's threshold accepts it."""
    judged = judged_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "lang", "perplexity", "threshold", "accepted")


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes from every language, in every order of applying them."""
    return audited_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies by word pairs that every document belongs to, and which document of it to keep."""
    return near_copy_groups(read_table(spark, root, "documents"))
