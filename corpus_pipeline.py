"""From raw documents to token ids for training: five stages, each over all that the one before kept.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``.  ``tables_dir`` also holds the labels
and benchmark items that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipline.llm import bpe, decontaminate, language, near_duplicates, quality
from flipline.llm.queries import tokenizer
from flipline.sources.tables import materialize, read_table

#: Least share of a document's words in its main language; below it the text is in no language in particular.
LANGUAGE_SHARE = 0.4


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words belong to no language in the main."""
    model = language.fit(language.training_samples(docs))
    predicted = language.predict_language(docs, model)
    return predicted.where((F.col("lang_pred") != language.NO_LANGUAGE) & (F.col("score") >= LANGUAGE_SHARE)).select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards well-rated ones leaves out."""
    return quality.keep_quality(docs, read_table(spark, tables_dir, "labels"))


def once_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much text of benchmark items."""
    return decontaminate.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents; a digest of the text decoded from the ids goes with them."""
    definition = tokenizer("byte_bpe_50k.json")
    decoded = bpe.encode_and_decode(docs, definition)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language", in_a_language),
    ("quality", of_good_quality),
    ("near duplicates", once_each),
    ("decontamination", without_benchmark),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
