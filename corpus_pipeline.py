"""Turn raw documents into a clean, mixed training corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.llm.decontamination import benchmark_matches
from roadwatch.llm.mixing import mix_sources
from roadwatch.llm.quality import quality_verdicts, trusted_documents
from roadwatch.llm.similar import similar_documents
from roadwatch.llm.suffixes import strip_repeats
from roadwatch.session import fresh_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = quality_verdicts(docs, trusted_documents(docs, labels))
    # Grouping keeps the filter from being pushed below the counts, which would copy them many times over.
    good = judged.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("kept")
    return docs.join(good, "doc_id", "left_semi").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once."""
    first = similar_documents(docs.select("doc_id", "text"), size=5, percent=80).filter("doc_id = component_id")
    return docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document left without words goes."""
    # A cut may split a character; what is left of it is dropped. U+FFFD marks such
    # places, so one that the text itself held is set aside as a code that no text uses.
    held = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    text = F.translate(F.make_valid_utf8(held), "\ufdd0\ufffd", "\ufffd")
    cut = strip_repeats(docs).select("doc_id", text.alias("text"))
    rest = docs.drop("text", "n_chars").join(cut, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return rest.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.filter(F.size("item_ids") > 0), "doc_id", "left_anti").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in the mixed order."""
    return docs.drop("source").join(mix_sources(docs), "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
