"""The operations of this package on the tables of a folder, each as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipline.llm import (
    bpe, decontaminate, divergence, language, main_text, near_duplicates, packed_ids, quality, top_k, toxicity, variants, warc)
from flipline.session import checkpoint_dir
from flipline.sources.tables import read_table


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumn("items", F.sha2(F.array_join("items", ","), 256)).withColumnRenamed("items", "items_sha256")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids in the packed format and summarise them as read back."""
    path = f"{checkpoint_dir(spark)}/packed-ids-{uuid.uuid4().hex}"
    packed_ids.write_packed_ids(read_table(spark, tables_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return packed_ids.read_packed_ids(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    definition = tokenizer("byte_bpe_50k.json")
    decoded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), definition)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(language.training_samples(docs.where(~held_out)))
    return language.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents importance resampling towards the well-rated ones keeps."""
    return quality.select_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).drop("text_hash")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, toxicity.labelled_texts(docs, labels.where(~held_out)))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "toxic_words")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    rows = read_table(spark, tables_dir, "embeddings").where(top_k.usable(F.col("embedding")))
    vectors = rows.select("vec_id", top_k.quantized(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive that stores equal payloads once, and summarise its records as read back."""
    path = f"{checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.payload_digests(warc.read_archive(spark, path))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent word that it may be a variant of."""
    return variants.spelling_variants(read_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words they stand out."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
