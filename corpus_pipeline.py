"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the columns of ``docs``. Nulls, duplicate rows and extra columns are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitmart.llm.decontamination import drop_contaminated
from orbitmart.llm.frames import checkpoint_to_storage
from orbitmart.llm.near_duplicates import drop_near_duplicates
from orbitmart.llm.packing import pack_pieces
from orbitmart.llm.quality_rules import drop_low_quality
from orbitmart.llm.queries import read_corpus_table
from orbitmart.llm.repeated_units import remove_repeated_units
from orbitmart.llm.tokenization import tokenize_and_chunk


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that become blank as a result.

    If an ``n_chars`` column is present, it is recomputed for modified texts.
    """
    known_cols = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in known_cols else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    deduped = remove_repeated_units(docs.toDF(*aliases))
    deduped = deduped.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in aliases:
        deduped = deduped.withColumn(
            "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
        )
    return deduped.select(*aliases).toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into training sequences."""
    chunks = tokenize_and_chunk(docs)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing intermediate results to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
