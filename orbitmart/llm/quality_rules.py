"""Heuristic quality filtering: a table of thresholds compiled into one Spark expression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitmart.llm.frames import let, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "con del el es las los no para por se su una y"
).split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_letterless_words",
    "n_upper_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``COUNT_COLUMNS``, or on its ratio to the ``per`` column.

    A ratio with a zero denominator never violates the rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if unknown := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(f"Rule {self.name} uses unknown counts: {sorted(unknown)}")

    def broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        out_of_bounds = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_bounds, F.lit(False))


RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.01),
    Rule("few_letters", "n_letterless_words", per="n_words", at_most=0.3),
    Rule("shouting", "n_upper_words", per="n_words", at_most=0.5),
    Rule("echoed_words", "n_echo_words", per="n_words", at_most=0.3),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``broken_rules`` (failed rule names) and ``kept`` (none failed).

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_echo_words``
    counts words equal to the previous word, ``n_repeat_words`` counts words covered by an 8-gram
    that occurs more than once in the text, and ``n_dup_lines`` counts lines equal to an earlier one.

    Each row is evaluated independently, with no shuffle or UDF, so duplicate rows get the same
    result. A null or empty text has all counts 0 and fails the ``too_short`` rule.
    """
    result = _evaluate_rules(text_or_empty(text_column), rules, stop_words)
    return with_struct_fields(
        documents, result, [*COUNT_COLUMNS, "broken_rules", "kept"]
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` would mark as ``kept``, unchanged."""
    return documents.where(
        _evaluate_rules(text_or_empty(text_column), rules, stop_words)["kept"]
    )


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        rule_results = [F.when(rule.broken(counts), rule.name) for rule in rules]
        violations = F.array_compact(F.array(*rule_results).cast("array<string>"))
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS),
            violations.alias("broken_rules"),
            (F.size(violations) == 0).alias("kept"),
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_CHAR_PATTERN + "+"), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
        ).alias("lines"),
    )
    counts = let(
        tokenized,
        lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_words),
    )
    return let(counts, apply_rules)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_if(items: Column, predicate: Callable) -> Column:
        return F.size(F.filter(items, predicate))

    def match_with_prefilter(word: Column, pattern: str) -> Column:
        """Match ``pattern`` only on words not starting with a-z, so most words skip the regex."""
        return ((word < "a") | (word >= "{")) & word.rlike(pattern)

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_stop_words": count_if(
            words,
            lambda word: F.lower(F.btrim(word, F.lit(_PUNCTUATION))).isin(*stop_words),
        ),
        "n_letterless_words": count_if(
            words, lambda word: match_with_prefilter(word, r"\A\P{L}*+\z")
        ),
        "n_upper_words": count_if(
            words, lambda word: match_with_prefilter(word, r"\A\P{L}*+\p{Lu}\P{Ll}*+\z")
        ),
        "n_echo_words": count_if(words, lambda word, i: word == F.get(words, i - 1)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s")),
        "n_ellipsis_lines": count_if(
            F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\r"))),
            lambda line: line.endswith("...") | line.endswith("…"),
        ),
    }
    return F.struct(*(counts[name].alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)
