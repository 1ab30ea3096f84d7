import random

import duckdb
import pyarrow as pa
import pytest

from orbitmart.queries.expected import expand_sql
from orbitmart.queries.search import compound_text_vector, text_vector
from orbitmart.search import index as index_module
from orbitmart.search import stemming
from orbitmart.search.analysis import Analyzer, format_vector
from orbitmart.search.index import SearchIndex, build_postings, build_search_vectors
from orbitmart.search.matching import match_documents, extract_search_terms
from orbitmart.search.stemming import stem
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

ENGLISH = Analyzer(frozenset({"the", "by", "on"}), stems=True)

# Example words from Porter's paper, each followed by its stem after all five steps.
PAPER_EXAMPLES = """
    caresses caress  ponies poni  ties ti  caress caress  cats cat  feed feed  agreed agre
    plastered plaster  bled bled  motoring motor  sing sing  conflated conflat  troubled troubl
    sized size  hopping hop  tanned tan  falling fall  hissing hiss  fizzed fizz  failing fail
    filing file  happy happi  sky sky  relational relat  conditional condit  rational ration
    valenci valenc  digitizer digit  conformabli conform  radicalli radic  differentli differ
    vileli vile  analogousli analog  vietnamization vietnam  predication predic  operator oper
    feudalism feudal  decisiveness decis  hopefulness hope  callousness callous  formaliti formal
    sensitiviti sensit  sensibiliti sensibl  triplicate triplic  formative form  formalize formal
    electriciti electr  electrical electr  goodness good  revival reviv  allowance allow
    inference infer  airliner airlin  gyroscopic gyroscop  adjustable adjust  defensible defens
    irritant irrit  replacement replac  adjustment adjust  dependent depend  adoption adopt
    homologou homolog  communism commun  activate activ  angulariti angular  effective effect
    bowdlerize bowdler  probate probat  rate rate  cease ceas  controll control  roll roll
    generalizations gener  oscillators oscil
""".split()


def make_documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")


def vectors_as_text(spark, analyzer, texts):
    vectors_df = build_search_vectors(make_documents(spark, texts), analyzer)
    return [
        text
        for _, text in collect_sorted_rows(
            vectors_df.select("id", format_vector("search"))
        )
    ]


def test_stemmer_matches_porter_paper_examples():
    assert [stem(word) for word in PAPER_EXAMPLES[::2]] == PAPER_EXAMPLES[1::2]


@pytest.mark.parametrize("word", ["is", "résumés", "2nds", "fly-bys", "орбиты"])
def test_stemmer_skips_short_non_ascii_and_non_alphabetic_words(word):
    assert stem(word) == word


def test_stemmer_matches_reference_sql_on_random_words():
    rng = random.Random(0)
    suffixes = [*stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    suffixes += "s sses ies ed ing eed y e ll at bl iz t".split() * 3
    words = {
        "".join(rng.choices("aeiouyybcdlstwxz", k=rng.randint(0, 5)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 2)))
        for _ in range(30_000)
    }
    connection = duckdb.connect()
    tables = make_edge_case_tables(seed=1)
    tables["stored_events"] = pa.table(
        {"id": [1], "title": [""], "description": [" ".join(words)]}
    )
    for name, table in tables.items():
        connection.register(name, table)
    stems = connection.execute(expand_sql("SELECT token, lexeme FROM stems")).fetchall()
    assert len(stems) > 20_000
    assert [(word, lexeme) for word, lexeme in stems if stem(word) != lexeme] == []


def test_stop_words_count_toward_positions_and_are_removed_before_stemming(spark):
    texts = ["Sampling the plumes Plume pass", "the", "", None, "ons"]
    expected_vectors = ["pass:5 plume:3,4 sampl:1", "", "", "", "on:1"]
    assert vectors_as_text(spark, ENGLISH, texts) == expected_vectors
    assert vectors_as_text(spark, Analyzer(), ["The plumes"]) == ["plumes:2 the:1"]


def test_long_text_keeps_all_token_positions(spark):
    (vector,) = vectors_as_text(spark, ENGLISH, ["rings " * 100_000 + "end"])
    assert vector == "end:100001 ring:" + ",".join(map(str, range(1, 100_001)))


def test_compound_tokens_are_preserved(spark):
    expected_vectors = {
        "Fly-by, re-pointing.": "fly:2 fly-by:1 point:6 re:5 re-pointing:4",
        "3.75. 4.1E-13 1.2.3": "1.2.3:3 3.75:1 4.1e-13:2",
        "Desk@ops.example.": "desk@ops.example:1",
        "https://plans.example/notes.": "/notes:3 plans.example:2 plans.example/notes:1",
        "see my-site.example": "my-site.example:2 see:1",
        "and/or /logs/run_1.txt": "/logs/run_1.txt:2 and/or:1",
        "mode_b --- Scans. Rings": "b:2 mode:1 ring:4 scan:3",
        "": "",
    }
    analyzer = Analyzer(ENGLISH.stop_words, stems=True, compounds=True)
    assert vectors_as_text(spark, analyzer, expected_vectors) == list(
        expected_vectors.values()
    )


def test_compound_and_plain_vectors_differ_only_for_events_with_compounds(
    spark, sample_folder
):
    plain_rows_by_id = {
        row.id: row for row in text_vector(spark, sample_folder).collect()
    }
    rows = compound_text_vector(spark, sample_folder).collect()
    ids_with_compounds = {row.id for row in rows if set(row.search) & set("-+./@")}
    assert len(rows) == len(plain_rows_by_id) > len(ids_with_compounds) > 100
    assert {
        row.id for row in rows if row != plain_rows_by_id[row.id]
    } == ids_with_compounds


def test_compound_tokenization_runs_in_linear_time(spark):
    texts = [fragment * 50_000 for fragment in ("a.", "a-", "a/", "a_", "1.", "a@")]
    assert all(vectors_as_text(spark, Analyzer(compounds=True), texts))


def test_text_is_analyzed_once_and_without_a_shuffle(spark):
    plan = get_physical_plan(
        build_postings(build_search_vectors(make_documents(spark, ["plumes"]), ENGLISH))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("broadcast_searches", [1, 100])
def test_unindexed_documents_match_regardless_of_broadcast_limit(
    spark, broadcast_searches
):
    searches_df = spark.createDataFrame(
        [
            (1, "rings", "all"),
            (2, "plume ring", "all"),
            (3, "the", "all"),
            (4, "ring", "any"),
        ],
        "search_id int, terms string, match_mode string",
    )
    documents_df = make_documents(spark, ["ring plumes ring", "ring", "the"])
    hits_df = match_documents(
        documents_df,
        extract_search_terms(searches_df, ENGLISH),
        ENGLISH,
        broadcast_searches,
    )
    assert_rows_equal(hits_df, [(1, 0), (1, 1), (2, 0)])


@pytest.fixture
def index(spark, warehouse):
    documents_df = make_documents(
        spark, ["ring plumes", "the", "plume jets plume", "орбита"]
    )
    with warehouse.load() as load:
        SearchIndex("words").build(
            load, build_search_vectors(documents_df, ENGLISH), ENGLISH, buckets=64
        )
    return SearchIndex("words")


def test_single_lexeme_lookup_uses_partition_pruning_and_filter_pushdown(
    index, warehouse
):
    postings_df = index.read_lexemes(warehouse.snapshot(), ["plume"])
    assert_rows_equal(postings_df, [("plume", 0, [2]), ("plume", 2, [1, 3])])
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(postings_df)
    assert "EqualTo(lexeme,plume)" in get_physical_plan(postings_df)


@pytest.mark.parametrize("limit", [1, 10])
def test_lexeme_lookup_returns_same_postings_with_join_or_pushdown(
    spark, index, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(index_module, "MAX_PUSHED_LEXEMES", limit)
    terms_df = spark.createDataFrame(
        [("jet",), ("jet",), ("орбита",), ("none",)], "lexeme string"
    )
    assert_rows_equal(
        index.read_for(warehouse.snapshot(), terms_df),
        [("jet", 2, [2]), ("орбита", 3, [1])],
    )


def test_extend_skips_indexed_documents_and_keeps_existing_files(
    spark, index, warehouse
):
    before_df = index.read(warehouse.snapshot())
    with warehouse.load() as load:
        index.extend(load, make_documents(spark, ["again"] * 4 + ["the jets"]))
    after_df = index.read(warehouse.snapshot())
    assert_rows_equal(after_df, [*collect_sorted_rows(before_df), ("jet", 4, [2])])
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
