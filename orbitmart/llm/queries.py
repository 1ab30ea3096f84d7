"""Queries that run each operator with default settings on a folder of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitmart.llm.decontamination import find_contamination
from orbitmart.llm.extraction import extract_main_text, train_block_labeller
from orbitmart.llm.language_id import identify_languages, train_language_models
from orbitmart.llm.licenses import scan_licenses
from orbitmart.llm.near_duplicates import find_near_duplicates
from orbitmart.llm.packing import pack_pieces
from orbitmart.llm.perplexity import score_documents, train_word_model
from orbitmart.llm.quality_rules import assess_quality
from orbitmart.llm.repeated_bytes import remove_repeated_bytes
from orbitmart.llm.repeated_units import remove_repeated_units
from orbitmart.llm.tokenization import tokenize_and_chunk
from orbitmart.session import configure
from orbitmart.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table without enforcing a schema."""
    return configure(spark).read.parquet(table_path(folder, name))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and long passages that occur earlier in the corpus from each document."""
    return remove_repeated_units(_read_texts(spark, folder))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(_read_texts(spark, folder))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, dropping the surrounding boilerplate."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_labeller(pages)).drop("html")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(_read_texts(spark, folder))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(_read_texts(spark, folder))
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, and which."""
    return find_contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return removal counts and a hash of the kept bytes."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts, baseline length/repetition check and full rule results."""
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return assess_quality(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "broken_rules",
    )


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    texts = _read_texts(spark, folder).withColumn("held_out", _is_held_out(folds=7))
    model = train_word_model(texts.where("NOT held_out"))
    return score_documents(texts, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4).alias("held_out")
    )
    models = train_language_models(documents.where("NOT held_out"))
    return identify_languages(documents, models).select(
        "doc_id",
        "held_out",
        F.col("closest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the third of ``folds`` folds. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
