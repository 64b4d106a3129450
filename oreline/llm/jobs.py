"""Jobs that apply each operator to the tables of a source folder, whole.

``vocabularies`` names the folder of tokenizer files; without it the environment variable TOKENIZER_DIR
does.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm import byte_bpe, html_text, language_model, line_dedup, packing, phrases, quality_classifier, quality_rules
from oreline.llm import simhash, token_files, vector_search, whitening
from oreline.llm.statistics import COUNTS
from oreline.llm.tokens import vocabulary_path
from oreline.session import run_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, source_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens from all documents, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, source_dir, "documents"), vocabulary_path(folder=vocabularies))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_document_tokens(spark: SparkSession, source_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and report length and checksum of each."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, source_dir, "documents"), folder, vocabulary_path(folder=vocabularies))
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    found = html_text.extract_text(table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


@F.pandas_udf(T.StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest())


def encode_documents(spark: SparkSession, source_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE, decode them again and report digests of both."""
    ranks = vocabulary_path("byte_bpe_50k.tiktoken", vocabularies)
    encoded = byte_bpe.encode(table(spark, source_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality_rules.apply_rules(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept")


def score_document_quality(spark: SparkSession, source_dir: str, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents by a classifier that never saw the labels of one fold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def link_near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) of every document and the group of near-duplicates it is in."""
    found = simhash.link_near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier one, and the numbers of those lines."""
    return line_dedup.remove_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def score_document_language(spark: SparkSession, source_dir: str, folds: int = 7, held_out: int = 2, tune: int = 3) -> DataFrame:
    """Language-model scores of all documents; one fold is never learned from, one only sets the weights."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    role = F.when(fold == held_out, language_model.HELD_OUT).when(fold == tune, language_model.TUNE).otherwise(language_model.TRAIN)
    scored = language_model.score_texts(docs.withColumn("role", role), "role")
    return scored.select("doc_id", (F.col("role") == language_model.HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def find_document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often for their number."""
    return phrases.find_phrases(table(spark, source_dir, "documents"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings in whitened coordinates along their four principal directions."""
    return whitening.whiten(table(spark, source_dir, "embeddings"))


def find_similar_embeddings(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is a multiple of ``every``."""
    embeddings = table(spark, source_dir, "embeddings")
    return vector_search.best_products(embeddings, embeddings.where(F.col("vec_id") % every == 0))
