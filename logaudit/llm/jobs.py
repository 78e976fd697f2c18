"""The operators of this subpackage over the tables of a folder, each job (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from . import (exact_dedup, html_extract, lexical, mixing, near_dedup, nearest, packing, phrases, repeated_text, secret_scan, toxicity,
               url_filter, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences: where each piece begins in its document and in its sequence."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), packing.default_tokenizer_file(), capacity=1024, end_id=2)
    return packing.pack(pieces, capacity=1024)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url and its aliases."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = repeated_text.repeated_passages(_table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), fresh_path(spark, "secret-ledger"))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(text.cast("binary"), 256).alias("base_sha256"), text.alias("spans"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return html_extract.extract_text(pages, html_extract.fit_trees(pages)).withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels; the others are held out to test it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words stick together most."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), longest=3, threshold=10, cover_percent=50, top=2000)


def search_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark text."""
    return lexical.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive, written and read back."""
    archives = fresh_path(spark, "web-archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
