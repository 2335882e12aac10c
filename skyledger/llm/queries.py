"""Ready-to-run corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.chats import format_chats
from skyledger.llm.encoding import encode_texts
from skyledger.llm.leaks import find_leaks
from skyledger.llm.manifest import prove_rows
from skyledger.llm.packing import pack_texts
from skyledger.llm.quality import judge_documents
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.scoring import score_texts
from skyledger.llm.search import search_items
from skyledger.llm.secrets import KINDS, describe, find_secrets
from skyledger.llm.similar import group_similar
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.warc import archive_pages
from skyledger.sources.tables import read_table


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_table(spark, "documents", root=tables))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    encoded = encode_texts(read_table(spark, "documents", root=tables))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    return archive_pages(read_table(spark, "pages", root=tables), payloads=False).drop("payload", "url")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_documents(read_table(spark, "documents", root=tables), read_table(spark, "labels", root=tables))


def model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, "documents", root=tables), held_out)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets stand in every document, with digests of the certain ones."""
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_secrets(read_table(spark, "documents", root=tables).select("doc_id", "text")).select(
        "doc.doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(describe("sure"), 256).alias("base_sha256"), describe("spans").alias("spans"))


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every maximal logged conversation as one text."""
    return format_chats(read_table(spark, "conversations", root=tables))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it."""
    return find_leaks(read_table(spark, "documents", root=tables), read_table(spark, "benchmark", root=tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_similar(read_table(spark, "documents", root=tables))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document also occurs elsewhere, and the digest of what remains without it."""
    left = remove_repeats(read_table(spark, "documents", root=tables))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof in the dataset's Merkle tree, and whether it still holds when line breaks got lost in half of them."""
    docs = read_table(spark, "documents", root=tables)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return prove_rows(docs, {"text": text}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of every piece."""
    return pack_texts(read_table(spark, "documents", root=tables)).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_items(read_table(spark, "documents", root=tables), read_table(spark, "benchmark", root=tables))
