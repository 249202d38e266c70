"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, and empty input produces empty output. Only
``doc_id``, ``text`` and ``lang`` (as training labels) are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct

from hingeline.llm.checkpoints import checkpoint
from hingeline.llm.exact_duplicates import drop_exact_duplicates
from hingeline.llm.language import filter_by_language_confidence, fit_language_profiles
from hingeline.llm.minhash import drop_near_duplicates
from hingeline.llm.packing import pack_documents
from hingeline.llm.queries import PACKING_END_ID, TOKENIZER_FILE
from hingeline.llm.secret_scan import fit_secret_tagger, redact_secrets
from hingeline.llm.tokenizer import load_encoder, resolve_vocabulary_path
from hingeline.operators.distribution import spread
from hingeline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles and drop texts that are null, have no letters or match no profile."""
    docs = spread(docs)
    return filter_by_language_confidence(docs, fit_language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. The output has one row per non-null id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(spread(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    docs = spread(docs)
    row = col("row")
    original_text = col("row.text")
    redacted_text = col("redacted")
    updated_row = row.withField("text", redacted_text)
    if "n_chars" in docs.columns:
        length_delta = coalesce(length(redacted_text) - length(original_text), lit(0))
        updated_row = updated_row.withField("n_chars", row["n_chars"] + length_delta)
    struct_df = docs.select(struct("*").alias("row"))
    redacted_df = struct_df.withColumn(
        "redacted", redact_secrets(fit_secret_tagger(docs), original_text)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, checksum and sequence position."""
    encoder = load_encoder(spark, resolve_vocabulary_path(TOKENIZER_FILE))
    packed_df = pack_documents(docs, encoder, PACKING_END_ID)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
