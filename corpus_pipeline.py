"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents and the input table directory. Its
result is written to Parquet and read back for the next stage, so a lost executor costs at most part of a stage.
All stages but the last preserve their input columns, regardless of name. Each stage handles texts of any length
without truncation and returns an empty DataFrame for empty input.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cellweave.functions.storage import resolve_output_dir
from cellweave.llm.credentials import redact_credentials
from cellweave.llm.decontamination import remove_benchmark_passages
from cellweave.llm.language import filter_known_languages, train_language_models
from cellweave.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cellweave.llm.packing import pack_documents

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, and the operators process only a megabyte at a time anyway.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the ``lang`` labels and drop texts that match no language or contain no letters.

    Null and empty texts are dropped, and duplicate rows get the same result. A language's only text is retained. If
    no row has a ``lang``, there are no models to score against, so every text containing a letter is retained.
    """
    _limit_arrow_batch_size(spark)
    return filter_known_languages(docs, train_language_models(docs), out_of_fold=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates.

    Null texts count as duplicates of the empty string. One row is kept per id, and all rows with a null id are kept.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that consist mostly of such passages.

    Rows with no match, including null and empty texts, are unchanged. Duplicate rows get the same result.
    """
    _limit_arrow_batch_size(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    cleaned = remove_benchmark_passages(docs, benchmark)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and their linked values. No rows are dropped, and null or empty texts are unchanged."""
    _limit_arrow_batch_size(spark)
    redacted = redact_credentials(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts, pack them into 4,096-token sequences, and return each segment with its token ids."""
    _limit_arrow_batch_size(spark)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer_path, end_id=2).withColumn(
        "ids_crc32", crc32("token_bytes")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed segments.

    Each stage's output is written to a subdirectory named after it in ``output_dir``, which should be a new
    directory. If ``output_dir`` is omitted, the outputs are written to checkpoint storage.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
