"""Turn raw documents into packed training sequences, one stored table per stage.

Quality rules drop junk, the n-gram join leaves one document of each group of
near duplicates, substring deduplication cuts passages that earlier documents
hold, personal data is masked, and what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.llm import ngram_join, packing, personal_data, quality_rules, substring_dedup
from feedtrends.llm.texts import stored
from feedtrends.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.quality_verdicts(docs).filter("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, whether or not ids are null or repeated."""
    # Texts without words belong to no group and stay.
    versions = (ngram_join.near_duplicates(docs, with_first=True).filter("n_shingles > 0")
                .groupBy("version").agg(F.first("first").alias("first"), F.count("*").alias("n")))
    several = stored(versions.filter("not first or n > 1"), "several-copies")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("version"))
    # Rows that repeat both id and text share a version, of which one row stays.
    repeated = rows.join(several.filter("first"), "version", "left_semi").dropDuplicates(["version"])
    return rows.join(several, "version", "left_anti").unionByName(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go."""
    cut = substring_dedup.repeated_passages(docs).filter("n_words = 0 or n_removed < n_words").select("row.*")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``<kind>`` in place of personal data."""
    found = (personal_data.personal_spans(docs).filter(F.size("spans") > 0)
             .select("id", "version", "spans").dropDuplicates(["id", "version"]))
    # Rows travel whole, so their columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"), F.xxhash64("text").alias("row_version"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")), "left")
    # The part before each span, its mask, and the rest after the last one; overlapping spans count as one.
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def mask(done, s):
        before = F.substring("text", (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        new = F.when(s["start"] >= done["at"], F.concat(before, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(done["text"], new).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    masked = F.aggregate(spans, start, mask, lambda d: F.concat(
        d["text"], F.substring("text", (d["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked)
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return joined.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing.packed_sequences(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
