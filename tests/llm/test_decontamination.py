"""Tests for benchmark decontamination, using synthetic questions."""

from orbitmart.llm.decontamination import drop_contaminated, find_contamination
from orbitmart.llm.queries import benchmark_leaks, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

TEMPLATE = (
    "{0} buys {1} {2} of flour and gives {3} {4} to {5}. If {6} then bakes with half of the rest,"
    " how many {7} does {8} have left for {9}?"
)
QUESTION = TEMPLATE.format(
    "Maya", 12, "kg", 3, "kg", "Omar", "Maya", "kg", "Maya", "Omar"
)


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_flags_copies_and_consistent_variants_but_not_near_misses(spark):
    buyer, recipient, unit = "Mary Ann", "Li", "lbs"
    passages = {
        "verbatim": QUESTION,
        "shouted": QUESTION.upper().replace(" ", " \n"),
        "variant": TEMPLATE.format(
            buyer,
            "1,250.5",
            unit,
            "twenty-one",
            unit,
            recipient,
            buyer,
            unit,
            buyer,
            recipient,
        ),
        "edited": replace_words(generate_text("item", 50), 0, 1),
        "excerpt": " ".join(generate_text("item", 50).split()[10:23]),
        "short item": "Name the largest moon there",
        "inconsistent": TEMPLATE.format(
            buyer, 5, unit, 2, "hours", recipient, "Cy", "cups", "Di", "Ed"
        ),
        "one name": TEMPLATE.format(
            *[
                recipient,
                5,
                "cups",
                2,
                "days",
                recipient,
                recipient,
                "cups",
                recipient,
                recipient,
            ]
        ),
        "phrase": " ".join(generate_text("item", 50).split()[10:22]),
        "too short": "why not",
        "numbers": " and ".join(map(str, range(40))),
    }
    items = [
        (7, QUESTION),
        (4, QUESTION),
        (5, generate_text("item", 50)),
        (6, passages["short item"]),
    ]
    items += [(8, "why not"), (9, ", ".join(map(str, range(100, 140))))]
    texts = [
        f"{generate_text(text, 30)} {text} {generate_text(text, 30, 'de')}"
        for text in passages.values()
    ]
    result = collect_by_id(
        find_contamination(make_documents(spark, texts), make_benchmark(spark, items))
    )
    matches = {
        name: (
            result[doc_id].item_id,
            result[doc_id].n_items,
            result[doc_id].reparameterised,
        )
        for doc_id, name in enumerate(passages)
        if result[doc_id].contaminated
    }
    assert matches == {
        "verbatim": (4, 1, False),
        "shouted": (4, 1, False),
        "variant": (4, 1, True),
        "edited": (5, 1, False),
        "excerpt": (5, 1, False),
        "short item": (6, 1, False),
    }
    assert result[0].matched_words == result[2].matched_words == len(QUESTION.split())


def test_variants_of_heavily_parameterised_questions_match_in_full(spark):
    def make_questions(name_a, name_b, unit, start):
        numbers = ", ".join(map(str, range(start, start + 80)))
        return [
            f"{name_a} runs {start} {unit} in {start + 25} minutes. {name_b} runs {start + 3} {unit}"
            f" in {start + 40} minutes. Who is faster?",
            f"Find the median of {numbers}",
            f"{numbers}: which is the largest prime below {start + 50}",
            f"{start - 1} pupils sort {numbers} by size for {start - 2}",
        ]

    items = make_questions("Tom", "Ann", "km", 5)
    variants = make_questions("Bob", "Eve", "miles", 700)
    near_misses = [
        variants[0].replace("runs", "swims"),
        variants[1].replace("median", "sum"),
    ]
    texts = [
        f"{generate_text(text, 30)} {text} {generate_text(text, 30, 'de')}"
        for text in variants + near_misses
    ]
    benchmark_df = make_benchmark(spark, list(enumerate(items)))
    rows = sorted(
        find_contamination(make_documents(spark, texts), benchmark_df).collect()
    )
    expected = [
        (item_id, len(item.split()), True) for item_id, item in enumerate(items)
    ]
    expected += [(None, 0, False)] * len(near_misses)
    assert [
        (row.item_id, row.matched_words, row.reparameterised) for row in rows
    ] == expected


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_folder, sample_texts
):
    items = read_corpus_table(spark, sample_folder, "benchmark").collect()
    expected = {
        doc_id: item.item_id
        for doc_id, text in sample_texts.items()
        for item in items
        if " ".join(item.text.lower().split()) in " ".join(text.lower().split())
    }
    rows = benchmark_leaks(spark, sample_folder).collect()
    assert len(rows) == len(sample_texts) and len(expected) > 10
    assert {row.doc_id: row.item_id for row in rows if row.contaminated} == expected


def test_handles_edge_case_rows(spark):
    df = make_edge_case_documents(spark)
    items = [
        (1, None),
        (2, ""),
        (None, generate_text("tie one", 30)),
        (3, generate_text("repeated", 30)),
    ]
    benchmark_df = make_benchmark(spark, items)
    rows = find_contamination(df, benchmark_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sorted(row.doc_id for row in rows if row.contaminated) == [6, 6, 7]
    clean_df = drop_contaminated(df, benchmark_df)
    assert (
        clean_df.columns == df.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )
    assert drop_contaminated(df, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        find_contamination(make_edge_case_documents(spark, []), benchmark_df).count()
        == 0
    )
