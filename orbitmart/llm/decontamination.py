"""Find documents that hold benchmark items, word for word or with other numbers, names or units."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.frames import (
    quoted_col,
    configure_arrow_batch_size,
    checkpoint_to_storage,
    text_or_empty,
)
from orbitmart.llm.templates import MIN_LITERAL_WORDS, NAME, WINDOW_SCHEMA, find_windows
from orbitmart.llm.words import strings
from orbitmart.operators.joins import salted_join

# The prefilter bitmap is fixed at 2**20 64-bit words, indexed by the top bits of a hash.
_BITMAP_WORD_SHIFT = 44


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Windows of ``window`` tokens are compared, ignoring case and punctuation. A shorter item forms a
    single window, and items under four words never match. Matching windows must cover ``min_words``
    of the item's words, or all of a shorter item. A template window that is dense in numbers, names
    and units is widened until it contains four literal words.

    Template windows at the same alignment count only if at least ``min_consistency`` of their slots
    are bound consistently: a value that repeats in the item repeats in the document, and distinct
    names stay distinct. This separates re-parameterised questions from similarly worded ones.
    """

    window: int = 8
    min_words: int = 13
    min_consistency: float = 0.9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag and the number of matched items, ``n_items``.

    ``benchmark`` has ``item_id`` and ``text`` and is deduplicated by text, keeping the smallest id.
    The output ``item_id`` is the item with the most ``matched_words`` (smallest id on ties), and
    ``reparameterised`` is true if template matching covers more words than literal matching alone.
    Null and empty texts never match on either side, and duplicate rows get the same result.
    """
    keys_df = documents.select(
        quoted_col(id_column), _row_key(id_column, text_column)
    ).toDF("id", "key")
    matches_df = _find_benchmark_matches(
        documents, benchmark, config, id_column, text_column
    )
    return keys_df.join(matches_df, "key", "left").select(
        F.col("id").alias(id_column),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_words", F.lit(0)).alias("matched_words"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    matches_df = _find_benchmark_matches(
        documents, benchmark, config, id_column, text_column
    ).select("key")
    temp_columns = [f"column_{i}" for i in range(len(documents.columns))]
    keyed_df = documents.select(_row_key(id_column, text_column), "*").toDF(
        "key", *temp_columns
    )
    return (
        keyed_df.join(matches_df, "key", "left_anti")
        .select(*temp_columns)
        .toDF(*documents.columns)
    )


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(quoted_col(id_column), text_or_empty(text_column))


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the ``key``, ``n_items`` and ``best`` match of each contaminated document."""
    configure_arrow_batch_size(documents.sparkSession)
    item_windows_df = _item_windows(benchmark, config.window)
    texts_df = documents.select(
        _row_key(id_column, text_column), text_or_empty(text_column)
    )
    candidates_df = checkpoint_to_storage(
        _prefilter_windows(texts_df.toDF("key", "text"), item_windows_df)
    )
    matches_df = salted_join(
        candidates_df, item_windows_df, ["window"], spread_by="key", how="inner"
    )

    bindings = F.zip_with(
        "slots", "values", lambda slot, value: slot.withField("found", value)
    )
    aligned_df = matches_df.groupBy(
        "key",
        "item",
        "item_id",
        "n_words",
        (F.size("slots") == 0).alias("literal"),
        F.col("found_at") - F.col("place"),
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(bindings))).alias("fillings"),
        F.flatten(F.collect_set(F.sequence("first_word", "last_word"))).alias("words"),
    )
    coverage_df = (
        aligned_df.where(_slot_consistency(F.col("fillings")) >= config.min_consistency)
        .withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy("key", "item", "item_id", "n_words")
        .agg(
            F.expr("bigint(size(collect_set(word))) AS matched_words"),
            F.expr("size(collect_set(if(literal, word, NULL))) AS literal_words"),
        )
        .where(F.col("matched_words") >= F.least("n_words", F.lit(config.min_words)))
        .withColumn("reparameterised", F.expr("matched_words > literal_words"))
    )
    match = F.struct("item_id", "matched_words", "reparameterised")
    best_match = F.min_by(match, F.struct(-F.col("matched_words"), match)).alias("best")
    return checkpoint_to_storage(
        coverage_df.groupBy("key").agg(F.count("*").alias("n_items"), best_match)
    )


def _slot_consistency(bindings: Column) -> Column:
    """Return 1 minus the fraction of slot bindings that conflict.

    A conflict maps one item value to several document values, or several item names to one.
    """

    def count_distinct(slots: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(F.arrays_zip(*(slots[field] for field in fields)))
        )

    name_bindings = F.filter(bindings, lambda slot: slot["kind"] == NAME)
    one_to_many = count_distinct(bindings, "value", "found") - count_distinct(
        bindings, "value"
    )
    many_to_one = count_distinct(name_bindings, "value", "found") - count_distinct(
        name_bindings, "found"
    )
    return 1 - (one_to_many + many_to_one) / F.greatest(F.size(bindings), F.lit(1))


def _item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    widths = range(MIN_LITERAL_WORDS, window_size + 1)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, columns in find_windows(
                strings(batch["text"]), widths, wanted=None
            ):
                item_columns = {
                    name: batch[name].take(row_indices) for name in ("item", "item_id")
                }
                yield pa.record_batch(item_columns | columns)

    items_df = benchmark.groupBy("text").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    items_df = items_df.withColumn("item", F.xxhash64("text"))
    return checkpoint_to_storage(
        items_df.mapInArrow(
            extract_windows, f"item bigint, item_id bigint, {WINDOW_SCHEMA}"
        )
    )


def _prefilter_windows(texts_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Return the document windows that may match an item, so the rest are never shuffled.

    The filter is a bitmap of the items' window hashes. Its size is fixed, so it is safe to
    broadcast; a larger benchmark only lets more windows through to the join.
    """
    word_index = F.shiftrightunsigned("window", _BITMAP_WORD_SHIFT).alias("word")
    bitmap_df = item_windows_df.groupBy(word_index).agg(
        F.expr("bit_or(shiftleft(1L, int(window & 63))) AS bits"),
        F.expr("bit_or(shiftleft(1L, width)) AS widths"),
        F.expr("max(last_word - first_word + 1) AS length"),
    )
    word_indices, bits, width_bits, lengths = (
        column.to_numpy() for column in bitmap_df.toArrow().columns
    )
    max_length = int(lengths.max(initial=0))
    widths = [
        width for width in range(63) if np.bitwise_or.reduce(width_bits) >> width & 1
    ]
    bitmap_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (word_indices, bits.view(np.uint64))
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(1 << 64 - _BITMAP_WORD_SHIFT, np.uint64)
        bitmap.put(*bitmap_broadcast.value)

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            return (
                bitmap.take((hashes >> _BITMAP_WORD_SHIFT).view(np.int64))
                >> (hashes & 63)
                & 1
            )

        for batch in batches:
            for row_indices, columns in find_windows(
                strings(batch["text"]), widths, might_contain, max_length
            ):
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), **columns}
                )

    return texts_df.mapInArrow(
        extract_candidates, f"key bigint, {WINDOW_SCHEMA}"
    ).selectExpr("key", "window", "place AS found_at", "slots.value AS values")
