"""Language identification with one Kneser-Ney character model per language."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.arrays import factorize, window_hashes
from orbitmart.llm.frames import (
    resolve_model_folder,
    quoted_col,
    configure_arrow_batch_size,
    checkpoint_to_storage,
    text_or_empty,
    map_text_batches,
)
from orbitmart.llm.hash_arrays import symbol_hashes
from orbitmart.llm.kneser_ney import START_SYMBOL, KneserNeyModel, fit_kneser_ney
from orbitmart.llm.words import (
    character_table,
    code_points,
    batch_texts,
    strings,
    text_bounds,
)

UNDETERMINED = "und"

_SPACE, _END = START_SYMBOL + 1, START_SYMBOL + 2
_ALPHABET_SIZE = 1 << 16
_CHUNK_CHARACTERS = 1 << 21
_SHARD_BYTES = 8 << 20
# Minimum number of texts a language needs before 20% are held out for calibration.
_MIN_TEXTS_TO_CALIBRATE = 20
# Above roughly this many characters, stylistic variation outweighs sampling noise.
_STYLE_CHARACTERS = 256
_PREDICTION_SCHEMA = (
    "language string, closest_language string, confidence double, cross_entropy double,"
    " rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Character n-gram models for ``languages`` and their calibration parameters.

    ``sharpness`` is the inverse temperature of the softmax over cross-entropy differences. A text
    is rejected if its cross-entropy exceeds the ``typical`` value for its closest language by more
    than ``tolerance``, after a length normalisation that is stricter for longer texts.
    """

    languages: list[str]
    ngrams: KneserNeyModel
    typical: np.ndarray
    sharpness: float = 1.0
    tolerance: float = math.inf

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each language, and its character count."""
        chunk_scores = [
            self._bits(chunk) for chunk in batch_texts(texts, _CHUNK_CHARACTERS)
        ]
        bits, lengths = map(np.concatenate, zip(*chunk_scores))
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def predict(self, texts: list[str]) -> dict:
        """Return the prediction columns that ``identify_languages`` adds."""
        entropies, lengths = self.cross_entropies(texts)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        closest = np.array(self.languages, object)[best_index]
        unknown = (lengths == 0) | (self.languages == [UNDETERMINED])
        rejected = unknown | (
            _normalize_excess_entropy(min_entropy - self.typical[best_index], lengths)
            > self.tolerance
        )
        confidence = _posteriors(entropies, lengths, self.sharpness).max(axis=1)
        return {
            "language": pa.array(
                np.where(rejected, UNDETERMINED, closest), pa.string()
            ),
            "closest_language": pa.array(
                np.where(unknown, UNDETERMINED, closest), pa.string()
            ),
            "confidence": np.where(unknown, 0.0, confidence),
            "cross_entropy": pa.array(min_entropy, mask=unknown),
            "rejected": rejected,
        }

    def _bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return total bits and text lengths, scoring each distinct n-gram once per language."""
        order = self.ngrams.order
        n_languages = len(self.languages)
        symbols, targets, bounds = _encode_characters(texts, order)
        first_indices, inverse = factorize(
            window_hashes(symbol_hashes(symbols), order)[targets - order + 1]
        )
        ngrams = symbols[targets[first_indices, None] + np.arange(1 - order, 1)].ravel()
        ends = np.arange(order - 1, len(ngrams), order)
        lengths = np.diff(bounds)
        bits = np.zeros((len(texts), n_languages))
        for model in range(n_languages):
            model_ngrams = ngrams * n_languages + model
            surprisal = -np.log2(
                self.ngrams.probabilities(model_ngrams, ends, _ALPHABET_SIZE, model)
            )
            bits[lengths > 0, model] = np.add.reduceat(
                surprisal[inverse], bounds[:-1][lengths > 0]
            )
        return bits, lengths


def train_language_models(
    documents: DataFrame,
    order: int = 4,
    sample_texts: int = 8000,
    false_rejection_rate: float = 0.002,
    text_column: str = "text",
    language_column: str = "lang",
    folder: str | None = None,
) -> LanguageModels:
    """Fit and calibrate the models on at most ``sample_texts`` full, distinct, labelled texts.

    Sampling is hash-based and roughly balanced across languages. 20% of the sample is held out to
    calibrate the confidences and to set a threshold that rejects about ``false_rejection_rate`` of
    the texts in known languages. Rows with a null language or no letters are ignored. If no rows
    remain, every prediction is ``und``.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    labelled = documents.select(
        quoted_col(language_column).cast("string"), text_or_empty(text_column)
    )
    sample = checkpoint_to_storage(
        _balanced_sample(labelled.toDF("language", "text"), sample_texts)
    )
    training = sample.where("NOT spare")
    bytes_by_language = dict(
        training.groupBy("language").agg(F.sum(F.octet_length("text"))).collect()
    )
    languages = sorted(bytes_by_language) or [UNDETERMINED]

    def encode_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(
                    batch["language"].to_numpy(False) == language
                )
                for chunk in batch_texts(strings(texts), _CHUNK_CHARACTERS // 4):
                    symbols, _, _ = _encode_characters(chunk, order)
                    targets = np.flatnonzero(symbols != START_SYMBOL)
                    yield symbols * len(languages) + languages.index(language), targets

    n_shards = 1 + sum(bytes_by_language.values()) // _SHARD_BYTES
    folder = resolve_model_folder(spark, folder)
    ngrams = fit_kneser_ney(
        training, encode_batches, order, n_shards, folder, len(languages)
    )
    models = LanguageModels(languages, ngrams, np.zeros(len(languages)))
    holdout = sample.where(F.col("spare") & F.col("language").isin(languages))
    return _calibrate(models, holdout, false_rejection_rate)


def identify_languages(
    documents: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Score each full text and add the ``closest_language``, with the lowest ``cross_entropy``.

    ``confidence`` is its posterior probability among the known languages. ``language`` is the
    closest language, or ``und`` if the text is ``rejected`` as a poor fit. Only letters are scored,
    ignoring case. Null texts and texts without letters get ``und`` in both columns, with
    confidence 0. Ties resolve to the first language in sorted order.
    """
    return map_text_batches(documents, text_column, models.predict, _PREDICTION_SCHEMA)


def _encode_characters(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-terminated words; return symbols, positions to score and per-text bounds."""
    codes = code_points(texts).astype(np.intp)
    table = character_table(
        codes, lambda char: ord(char.lower()[0]) if char.isalpha() else _SPACE
    )
    symbols = table.take(codes)
    is_letter = symbols != _SPACE
    keep_indices = np.flatnonzero(is_letter | np.append(False, is_letter[:-1]))
    bounds = np.searchsorted(keep_indices, text_bounds(texts))
    pad_indices = np.column_stack([*[bounds[:-1]] * (order - 1), bounds[1:]]).ravel()
    symbols = np.insert(
        symbols[keep_indices],
        pad_indices,
        [*[START_SYMBOL] * (order - 1), _END] * len(texts),
    )
    return (
        symbols,
        np.flatnonzero((symbols != START_SYMBOL) & (symbols != _END)),
        bounds,
    )


def _balanced_sample(labelled: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, flagging the calibration holdout as ``spare``."""
    valid = labelled.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid = valid.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("language", "text"), 1)
    )
    hashes = checkpoint_to_storage(valid.select("language", "draw").distinct())
    counts = hashes.groupBy("language").count().collect()
    counts_by_language = F.create_map(
        *(F.lit(value) for pair in counts for value in pair)
    )
    n_texts = counts_by_language.cast("map<string, bigint>")[F.col("language")]
    # Order by expected rank within the language so that all languages contribute equally.
    priority = F.col("draw") / 2.0**63 * n_texts
    top_ranked = (
        hashes.select(priority.alias("priority")).orderBy("priority").limit(size)
    )
    (cutoff,) = top_ranked.agg(F.max("priority")).first()
    is_holdout = (F.col("draw") % 5 == 0) & (n_texts >= _MIN_TEXTS_TO_CALIBRATE)
    sample = valid.where(priority <= F.lit(cutoff))
    return sample.select("language", "text", is_holdout.alias("spare")).distinct()


def _calibrate(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Calibrate on holdout texts plus short suffixes, as full texts are rarely misclassified."""

    def score_texts(texts: list[str]) -> dict:
        entropies, lengths = models.cross_entropies(texts)
        return {"entropies": pa.array(list(entropies)), "length": lengths}

    suffixes = (F.substring_index("text", " ", -n_words) for n_words in (1, 4))
    examples = holdout.select(
        "language", F.posexplode(F.array("text", *suffixes)).alias("kind", "text")
    )
    scored = map_text_batches(
        examples, "text", score_texts, "entropies array<double>, length bigint"
    )
    rows = [row for row in scored.drop("text").collect() if row.length]
    if not rows:
        return models
    languages, kinds, entropies, lengths = map(np.array, zip(*sorted(rows)))
    labels = np.searchsorted(models.languages, languages)
    is_full_text = kinds == 0
    label_indices = np.arange(len(rows)), labels

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _posteriors(entropies, lengths, sharpness)[label_indices] + 1e-3
        ).sum()

    # A language without holdout examples gets an infinite threshold, so it rejects nothing.
    median_entropy = np.full(len(models.languages), np.inf)
    for model in np.unique(labels[is_full_text]):
        median_entropy[model] = np.median(
            entropies[is_full_text & (labels == model), model]
        )
    excess = _normalize_excess_entropy(
        entropies[label_indices] - median_entropy[labels], lengths
    )[entropies.argmin(axis=1) == labels]
    return replace(
        models,
        typical=median_entropy,
        sharpness=min(np.geomspace(0.05, 20, 40), key=log_loss),
        tolerance=np.quantile(
            np.append(excess, 0), 1 - false_rejection_rate, method="higher"
        ),
    )


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    entropy_deltas = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp(-sharpness * np.sqrt(lengths)[:, None] * entropy_deltas)
    return odds / odds.sum(axis=1, keepdims=True)


def _normalize_excess_entropy(bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return bits / np.sqrt(1 / np.maximum(lengths, 1) + 1 / _STYLE_CHARACTERS)
