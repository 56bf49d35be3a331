"""The text, page and vector operators over the tables of a capture folder, with compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.llm import (lexical_search, ngram_join, packing, personal_data, piece_encoding, quality_rules, quality_votes,
                            secret_scan, sharding, substring_dedup, vector_search, web_archives)
from feedtrends.session import scratch_path
from feedtrends.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that 50-word passages of earlier documents already hold, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (substring_dedup.repeated_passages(docs, with_text=False)
            .select("row.doc_id", "n_words", "n_removed", "kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return (ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts, a digest of the known forms, and all spans."""
    found = secret_scan.secret_spans(read_table(spark, data_dir, "documents"))
    known = secret_scan.KINDS[:3]

    def order(s: Column) -> Column:
        return F.struct(s["start"], _place(s["kind"], secret_scan.KINDS), s["end"], s["kind"])

    return found.select(F.col("id").alias("doc_id"), *_counts(known),
                        F.sha2(_listed(order, known), 256).alias("base_sha256"),
                        _listed(order, secret_scan.KINDS).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the known forms, and all spans."""
    found = personal_data.personal_spans(read_table(spark, data_dir, "documents"))
    known = personal_data.KINDS[:4]

    def order(s: Column) -> Column:
        return F.struct(_place(s["kind"], personal_data.KINDS), s["start"], s["end"], s["kind"])

    return found.select(F.col("id").alias("doc_id"), *_counts(known),
                        F.sha2(_listed(order, known), 256).alias("base_sha256"),
                        _listed(order, personal_data.KINDS).alias("spans"))


def _place(kind: Column, kinds: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*map(F.lit, kinds)), kind)


def _counts(kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(_of(k)).cast("long").alias(f"n_{k}") for k in kinds]


def _of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(order, kinds: tuple[str, ...]) -> Column:
    """Spans of the given kinds as ``kind:start:end``, comma-separated and sorted by ``order``."""
    texts = F.transform(F.array_sort(F.transform(_of(*kinds), order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(texts, ",")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in each document, and whether it is worth keeping."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.quality_verdicts(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                       "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document among 16 shards, and its shard if a seventeenth joins them."""
    tree = sharding.even_tree(16)
    placed = sharding.sharded(read_table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree, 16))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records that are read back."""
    path = scratch_path(spark, "archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), path)
    return (web_archives.read_archives(spark, path).filter("record_type != 'gap'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    return (vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"))
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text decoded from them."""
    return (piece_encoding.encoded_texts(read_table(spark, data_dir, "documents"), with_ids=False).drop("ids")
            .withColumnRenamed("id", "doc_id"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def voted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels; the rest is held out for measuring."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_votes.quality_scores(docs, quality_votes.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
