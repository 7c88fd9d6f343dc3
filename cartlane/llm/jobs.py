"""Named jobs of ``(spark, source_dir)`` that apply the corpus operators to stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from .byte_pairs import decode, encode, read_ranks
from .contamination import find_contamination
from .filter_audit import audit_filters
from .licenses import scan_licenses
from .main_text import extract_main_text
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .repeats import remove_repeats
from .shards import assign_shards
from .storage import saved
from .toxicity import held_out, score_toxicity, train_toxicity
from .url_rules import judge_urls
from .vector_codes import encode_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(_table(spark, source_dir, "documents"), words=2, percent=80).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier."""
    return remove_repeats(_table(spark, source_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from training."""
    documents = _table(spark, source_dir, "documents")
    scored = score_toxicity(documents, train_toxicity(documents, _table(spark, source_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    ranks = read_ranks()
    decoded = decode(encode(_table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


#: Hosts and paths that are blocked or allowed; the longest one that fits a URL decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, source_dir, "pages"), rules, default="allow")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the labels they stand for.

    Words that resemble several notices count for the one they fit best. The score is 1
    where a phrase stands, else the largest share of a notice that is held.
    """
    found = scan_licenses(_table(spark, source_dir, "documents"), containment=0.8)
    labels = F.array_sort(F.array_union("base_labels", "notice_labels"))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), score.alias("score"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, count=10)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, source_dir, "pages"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards with equal row counts, in which equal texts stay together."""
    return assign_shards(_table(spark, source_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove in each order in which they can be applied, by language."""
    return audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents in token sequences of length 2048, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, their errors, and a digest of the codebooks."""
    coded, books = encode_vectors(_table(spark, source_dir, "embeddings"), keep=("label",))
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = saved(coded.select("vec_id", "code", "error", label.alias("label")))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book.tolist() for x in entry).encode()).hexdigest()
    return join_dimension(coded, totals, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
