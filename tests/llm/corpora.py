"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random

from orbitmart.llm.quality_rules import STOP_WORDS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ble ly wh".split(),
    "de": "sch ein ung keit lich ver ber pf tz ä ö ü ß ge zu ach".split(),
    "fr": "eau eux ment elle que ier aux é è ê ç oi ou tre pa vi".split(),
    "fi": "kka ssa lla yy ää öö mp vä jä ki tt uu hy nen ko ja".split(),
}

# Internal and output column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = "block rank tie other key node row column_0 _salt kept score Removed a.b c`d".split()


def generate_text(seed, num_words, language="en"):
    """Generate one line of ``num_words`` words, deterministic per seed and distinct across seeds."""
    rng = random.Random(f"{seed} {language}")

    def generate_word():
        if language == "en" and rng.random() < 0.2:
            return rng.choice(STOP_WORDS[:20])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(f"{seed} {index}", 1, "de")
    return " ".join(words)


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts assigned IDs from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "?!"),
    (5, "naïve 𝒳 İstanbul 漢字 \x00 nul"),
    (6, generate_text("repeated", 80)),
    (6, generate_text("repeated", 80)),
    (7, generate_text("tie one", 80)),
    (7, generate_text("tie two", 80)),
    (None, generate_text("no id", 80)),
    (None, None),
    (-(1 << 63), generate_text("least id", 80)),
    (8, "\n".join(generate_text(f"long {line}", 100) for line in range(1200))),
    (9, "x" * 300_000),
]


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Create a corpus DataFrame of edge cases, with null metadata and extra conflicting columns."""
    extra_fields = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra_fields}"
    rows = [(*row, None, None, None, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def assert_preserves_other_columns(result_df, replaced_columns=()):
    """Assert that all edge-case rows remain and each conflicting column is intact or replaced."""
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    for name in CONFLICTING_COLUMNS:
        if name.lower() not in replaced_columns:
            assert {row[name] for row in rows} == {name}
    return rows
