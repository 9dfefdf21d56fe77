"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import jaccard, language, line_dedup, packing, secrets
from tidepool.llm.byte_bpe import tokenizer_file
from tidepool.llm.scratch import save

#: Documents stay if their most likely language has at least this probability.
MIN_LANGUAGE_SCORE = 0.5


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the number of characters brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: null, without letters, or undecided.

    If no text has a language to learn from, every document with letters stays."""
    model = language.fit(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predictor(spark, model)("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents that were nothing else."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    return with_text(left, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    numbered = save(docs.withColumn("__row", F.monotonically_increasing_id()))
    kept = jaccard.near_duplicates(numbered, id_col="__row").where("kept").select("__row")
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return with_text(secrets.redact(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens in the proportions of their sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if name != STAGES[-1][0]:
            docs = save(docs)
    return docs
