"""From raw documents to packed training sequences, in stages that each build on what the last one kept.

Every stage is written as Parquet and read again, so that a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.llm import line_dedup, packing, quality_classifier, quality_rules, simhash
from oreline.llm.jobs import table
from oreline.llm.tokens import vocabulary_path
from oreline.session import run_folder

#: The least probability of good quality with which a document stays.
MIN_QUALITY = 0.3


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the boosted rules."""
    judged = quality_rules.apply_rules(docs, table(spark, sf_dir, "labels"), examples=table(spark, sf_dir, "documents"))
    return judged.where("kept").select(docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the discriminant classifier takes for good ones."""
    scored = quality_classifier.score_quality(docs, table(spark, sf_dir, "labels"), name="quality_score", examples=table(spark, sf_dir, "documents"))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line of the corpus."""
    left = line_dedup.remove_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
