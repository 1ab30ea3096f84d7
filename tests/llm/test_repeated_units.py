"""Line, paragraph and passage deduplication."""

import random
import re

import pytest

from orbitmart.llm.blocks import Blocks
from orbitmart.llm.queries import line_dedup
from orbitmart.llm.repeated_units import UnitConfig, remove_repeated_units
from tests.llm.corpora import (
    assert_preserves_other_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_line_deduplication(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        result[doc_id] = ""
        for line in re.findall(r"[^\n]*\n?", texts[doc_id]):
            words = tuple(re.findall(r"[^\W_]+", line.lower()))
            if words not in seen or not words:
                result[doc_id] += line
            seen.add(words)
    return result


@pytest.mark.parametrize("block_bytes", [100_000, 1 << 30])
def test_line_deduplication_matches_brute_force(spark, sample_texts, block_bytes):
    df = make_documents(spark, list(sample_texts.items()))
    result = remove_repeated_units(
        df, UnitConfig(passage_words=None), block_bytes=block_bytes
    )
    assert {
        row.doc_id: row.text for row in result.collect()
    } == reference_line_deduplication(sample_texts)


def test_units_are_normalised_and_offsets_count_characters(spark):
    line = "Él dijo: the quick brown fox jumps."
    rows = [(9, f"𝒳 één\n  {line.upper()}!\r\nNo.\nOk.\n{line}")]
    rows += [(3, f"Ok.\n{line}"), (None, line)]
    result = collect_by_id(remove_repeated_units(make_documents(spark, rows)))
    assert (result[3].text, result[3].removed) == (f"Ok.\n{line}", [])
    assert result[9].text == "𝒳 één\nNo.\n"
    assert list(map(tuple, result[9].removed)) == [(6, 46), (50, 89)]
    assert (result[None].text, result[None].n_removed) == ("", 35)


@pytest.mark.parametrize("paragraphs", [False, True])
def test_keeps_only_first_occurrence_of_short_headers_and_footers(spark, paragraphs):
    bodies = [generate_text(doc_id, 12) for doc_id in range(40)]
    texts = [f"Home\n\n{body}\n* * *\nAll rights reserved." for body in bodies]
    config = UnitConfig(paragraphs=paragraphs)
    result = collect_by_id(
        remove_repeated_units(make_documents(spark, texts), config, block_bytes=2000)
    )
    expected = [texts[0], *(f"\n{body}\n* * *\n" for body in bodies[1:])]
    assert [result[doc_id].text for doc_id in range(40)] == expected


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    first, second, third = (generate_text(seed, 6) for seed in range(3))
    texts = [f"{first}\n{second}\n\n{third}", f"{first} {second}\n \n{third}\n{first}"]
    result = collect_by_id(
        remove_repeated_units(make_documents(spark, texts), UnitConfig(paragraphs=True))
    )
    assert [result[0].text, result[1].text] == [texts[0], f" \n{third}\n{first}"]


def test_removes_duplicate_passage_within_line_except_boundary_words(spark):
    rng = random.Random(0)
    passages = [generate_text(f"passage {i}", 50 + i, "fr") for i in range(12)]
    document_parts = [
        (
            generate_text(f"a{doc_id}", rng.randint(1, 30)),
            passages[doc_id % 12],
            generate_text(f"b{doc_id}", 30),
        )
        for doc_id in range(60)
    ]
    df = make_documents(spark, [" ".join(parts) for parts in document_parts])
    result = collect_by_id(remove_repeated_units(df, block_bytes=5000))
    for doc_id, (prefix, passage, suffix) in enumerate(document_parts):
        text = result[doc_id].text
        assert text.startswith(prefix + " ") and text.endswith(" " + suffix)
        remaining_words = text[len(prefix) : -len(suffix)].split()
        assert (
            remaining_words == passage.split()
            if doc_id < 12
            else len(remaining_words) <= 14
        )


def test_removed_spans_restore_sample_corpus_and_no_long_duplicates_remain(
    spark, sample_folder, sample_texts
):
    result = collect_by_id(line_dedup(spark, sample_folder))
    doc_id_by_hash = {}
    assert result.keys() == sample_texts.keys()
    for doc_id, original in sample_texts.items():
        text = result[doc_id].text
        words = text.split()
        for start in range(len(words) - 99):
            assert (
                doc_id_by_hash.setdefault(
                    hash(tuple(words[start : start + 100])), doc_id
                )
                == doc_id
            )
        for start, end in result[doc_id].removed:
            text = text[:start] + original[start:end] + text[start:]
        assert text == original


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    df = make_documents(spark, [(1, generate_text("hot", 30))] * 2000)
    blocks = Blocks.of(df, "doc_id", "text", block_bytes=30_000)
    assert (
        max(count for _, count in blocks.rows.groupBy("block").count().collect()) < 200
    )
    assert (
        remove_repeated_units(df, block_bytes=30_000).where("text != ''").count() == 1
    )


def test_digests_are_evenly_distributed_across_shards():
    digests, _, _ = UnitConfig().find([generate_text("spread", 20_000)])
    assert (digests >> 63).mean() == pytest.approx(0.5, abs=0.05)


def test_preserves_nested_and_timestamp_columns_in_non_utc_session(spark, settings):
    extra_columns = [
        "map('a', 1) AS m",
        "timestamp_seconds(5) AS t",
        "NULL AS v",
        "array(1.5BD) AS a",
    ]
    df = make_documents(spark, ["one", "two"]).selectExpr("*", *extra_columns)
    with settings({"spark.sql.session.timeZone": "Europe/Paris"}):
        result = remove_repeated_units(df).select(df.columns)
        assert sorted(result.collect()) == sorted(df.collect())


def test_handles_edge_case_rows(spark):
    rows = assert_preserves_other_columns(
        remove_repeated_units(make_edge_case_documents(spark)), ["removed"]
    )
    assert sorted(row.text for row in rows if row.doc_id == 6) == [
        "",
        generate_text("repeated", 80),
    ]
    assert {row.doc_id: row.text for row in rows if row.doc_id in (1, 2)} == {
        1: None,
        2: "",
    }
    assert not any(row.n_removed for row in rows if row.doc_id != 6)
    assert remove_repeated_units(make_edge_case_documents(spark, [])).count() == 0
    assert remove_repeated_units(make_documents(spark, [None, "?"])).count() == 2
