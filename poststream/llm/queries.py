"""Named queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from poststream.llm.batches import text_of
from poststream.llm.decontaminate import contained_items
from poststream.llm.html_template import extract_main_text
from poststream.llm.lexical_search import search
from poststream.llm.license_scan import scan_licenses
from poststream.llm.line_dedup import dedup_lines
from poststream.llm.phrases import mine_phrases
from poststream.llm.quality import score_quality
from poststream.llm.sentencepiece_codec import encode_texts
from poststream.llm.shard_tree import assign_shards, even_tree, grown, shard_of
from poststream.llm.simhash import near_duplicates
from poststream.llm.spotsigs import as_text, compare_edited
from poststream.llm.substring_dedup import remove_repeats
from poststream.llm.token_counts import count_tokens


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document; returns the count of ids and digests of ids and decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, model, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length(text_of(counted, "text")).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates(table(spark, root, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles that stand there."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness to each other and the next document."""
    compared = compare_edited(table(spark, root, "documents"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines that stay after fuzzy line deduplication."""
    return dedup_lines(table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page and its length."""
    pages = extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in a document, with its coverage and place."""
    scanned = scan_licenses(table(spark, root, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", F.inline("licenses"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document after removal of the bytes that an earlier document has too, as counts and a digest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.octet_length(text_of(docs, "text")).cast("long"))
    return remove_repeats(sized).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard after one more is added."""
    docs, tree = table(spark, root, "documents"), even_tree(regions=4, racks=2, shards=5)
    text = F.encode(text_of(docs, "text"), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                             shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"))


def ranked_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, root, "documents"))
