"""Tests for quality rules against a brute-force reference and labelled documents."""

import random
import re
from collections import Counter

import pytest

from orbitmart.llm.quality_rules import (
    COUNT_COLUMNS,
    Rule,
    assess_quality,
    drop_low_quality,
)
from orbitmart.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpora import (
    assert_preserves_other_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\n",
        "𝒳#",
        "\r\n",
        "\n",
        " ",
        " ",
        "\v",
        "\x1f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    texts += ["a " * 8, "a " * 9, "ab c d e f g h i x a bc d e f g h i"]
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        assess_quality(make_documents(spark, texts)).select(BASE_COLUMNS), expected
    )


def test_each_rule_rejects_violating_text(spark):
    words = generate_text("junk", 120).split()
    lines = [generate_text(seed, 7) for seed in range(12)]
    # Synthetic low-quality texts, keyed by the rule each one violates.
    texts_by_rule = {
        "too_short": " ".join(words[:19]),
        "word_length": " ".join(word * 4 for word in words),
        "symbols": "# ".join(words),
        "few_stop_words": generate_text("foreign", 120, "fi"),
        "few_letters": " 42 ".join(words),
        "shouting": " ".join(words).upper(),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "repeated_passages": " ".join(words + words[:40]),
        "repeated_lines": "\nsee more\nsee more\n".join(lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    result = collect_by_id(
        assess_quality(
            make_documents(spark, [*texts_by_rule.values(), "\n".join(lines)])
        )
    )
    for doc_id, rule in enumerate(texts_by_rule):
        assert rule in result[doc_id].broken_rules and not result[doc_id].kept
    assert result[len(texts_by_rule)].kept


def test_supports_custom_rules(spark):
    df = make_documents(spark, ["a b", "a b c", "a\nb\nc", "a b c d"])
    rules = [Rule("line_length", "n_words", per="n_lines", at_least=2, at_most=3)]
    assert sorted(collect_by_id(drop_low_quality(df, rules))) == [0, 1]
    assert drop_low_quality(df, [], []).count() == 4
    with pytest.raises(ValueError, match="n_typos"):
        Rule("typos", "n_typos")


def test_sample_corpus_verdicts_match_labels_using_single_projection(
    spark, sample_folder, sample_texts
):
    verdicts_df = quality_verdicts(spark, sample_folder)
    assert not re.search(
        "Python|Arrow|Exchange|Generate", get_physical_plan(verdicts_df)
    )
    assert_rows_equal(
        verdicts_df.select(BASE_COLUMNS),
        [(i, *reference_quality_counts(t)) for i, t in sample_texts.items()],
    )
    labelled_rows = verdicts_df.join(
        read_corpus_table(spark, sample_folder, "labels"), "doc_id"
    ).collect()
    label_matches = [
        row.kept == bool(row.quality) for row in labelled_rows if row.n_words >= 20
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert not any(row.kept and row.base_failed for row in labelled_rows)


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    rows = assert_preserves_other_columns(assess_quality(df), ["kept"])
    for row in (row for row in rows if row.doc_id in (1, 2, 3)):
        assert not any(row[name] for name in COUNT_COLUMNS) and row.broken_rules == [
            "too_short"
        ]
    filtered_df = drop_low_quality(df)
    assert (
        filtered_df.columns == df.columns
        and filtered_df.count() == sum(row.kept for row in rows) == 7
    )
    assert assess_quality(make_edge_case_documents(spark, [])).count() == 0
