"""Predefined queries that each apply one operator to the ``documents`` or ``embeddings`` table.

Each query returns one row per document, vector or chunk. Large outputs, such as token ids and
edited texts, are hashed so that two runs or two implementations can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from hingeline.llm.byte_pairs import BytePairCodec, read_ranks
from hingeline.llm.documents import to_bytes, select_texts_by_id
from hingeline.llm.embeddings import find_embedding_duplicates
from hingeline.llm.exact_duplicates import exact_duplicates
from hingeline.llm.language import identify_language, fit_language_profiles
from hingeline.llm.license_templates import PHRASES
from hingeline.llm.licenses import count_words, find_licenses
from hingeline.llm.minhash import find_near_duplicates
from hingeline.llm.packing import pack_documents
from hingeline.llm.repeats import find_repeats
from hingeline.llm.secret_rules import RULES
from hingeline.llm.secret_scan import CRF_SPAN_KIND, find_secrets, fit_secret_tagger
from hingeline.llm.token_files import read_token_files, write_token_files
from hingeline.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    load_encoder,
    resolve_vocabulary_path,
)
from hingeline.operators.distribution import spread
from hingeline.sources.tables import read_table
from hingeline.sources.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
FILE_END_ID = 0
PACKING_END_ID = 1


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = identify_language(fit_language_profiles(docs.where(~held_out)), "text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, read it back and checksum each document's token ids."""
    path = new_scratch_path(spark, "token-files")
    encoder = load_encoder(spark, resolve_vocabulary_path(TOKENIZER_FILE))
    write_token_files(
        read_table(spark, sf_dir, "documents"), path, encoder, FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, path))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte windows and hash the remainder."""
    docs = _read_documents(spark, sf_dir)
    original_stats = select_texts_by_id(docs, "doc_id", "text").select(
        "doc_id",
        length(to_bytes("text")).cast("long").alias("n_bytes"),
        sha2(to_bytes("text"), 256).alias("whole_sha256"),
    )
    edits = find_repeats(docs).selectExpr(
        "doc_id",
        "length(kept) AS n_kept",
        "size(spans) AS n_spans",
        "sha2(kept, 256) AS sha256",
    )
    return original_stats.join(edits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_bytes",
        "coalesce(n_bytes - n_kept, 0) AS n_removed",
        "coalesce(n_spans, 0L) AS n_spans",
        "coalesce(sha256, whole_sha256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its rule spans, and all its spans."""

    def format_spans(condition: str) -> Column:
        filtered = f"filter(found, span -> {condition})"
        entries = f"transform({filtered}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return array_join(expr(entries), ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("found", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    docs = _read_documents(spark, sf_dir)
    return docs.select(
        "doc_id", find_secrets(fit_secret_tagger(docs), "text").alias("found")
    ).select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(format_spans(f"span.kind != '{CRF_SPAN_KIND}'"), 256).alias("base_sha256"),
        format_spans("true").alias("spans"),
        count_spans(CRF_SPAN_KIND),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    encoder = load_encoder(spark, resolve_vocabulary_path(TOKENIZER_FILE))
    docs = read_table(spark, sf_dir, "documents")
    return _with_checksum(pack_documents(docs, encoder, PACKING_END_ID))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return license labels per document. ``base`` columns cover only the three short phrases."""

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    docs = select_texts_by_id(_read_documents(spark, sf_dir), "doc_id", "text")
    is_phrase = col("template") < len(PHRASES)
    phrase_position = when(is_phrase, col("first_word"))
    matches = find_licenses(docs)
    findings = matches.groupBy("doc_id").agg(
        count(phrase_position).alias("n_base"),
        F.min(phrase_position).alias("first_word"),
        F.max(phrase_position).alias("last_word"),
        concat_distinct(when(is_phrase, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = docs.select("doc_id", count_words("text").alias("n_words"))
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(findings, "doc_id", "left").fillna(defaults)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, read_ranks(resolve_vocabulary_path(RANK_FILE)))
    results = _read_documents(spark, sf_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return results.select("doc_id", "trip.*").select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(_read_documents(spark, sf_dir))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and duplicate cluster at cosine similarity >= 0.9."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_duplicates(_read_documents(spark, sf_dir), keep="largest")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
