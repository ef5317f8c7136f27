"""Helpers for building small test corpora. All languages, texts and names are synthetic."""

import random

import pyarrow as pa

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

SYLLABLES = {
    "north": "sk vi nor gul dr ham fjo ll st yr".split(),
    "south": "la mi so ci ón ue ra ta do ña".split(),
    "east": "ko shi tsu ya mu ze wa pyo ku nn".split(),
    "far": "ба ро ви ще ну ль то ям".split(),
}

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "score",
        "length",
        "offset",
        "spans",
        "item_ids",
        "n_tokens",
        "fingerprints",
    ),
    *(
        "licenses",
        "first",
        "count",
        "size",
        "level",
        "toxic",
        "rejected",
        "_salt",
        "set_id",
    ),
)


def generate_text(rng, word_count, language="north"):
    """Generate sentences of random words built from the language's syllables."""
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def edge_case_rows():
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    typical_text = generate_text(rng, 40)
    return [
        (1, None, None, None),
        (2, "", "north", "a"),
        (3, " \t\r\n\x0b\x0c", "north", None),
        (4, "12 + 34 = 46!", None, "a"),
        (5, typical_text, "north", "a"),
        (5, typical_text, "north", "a"),
        (5, generate_text(rng, 30, "south"), "south", "b"),
        (None, typical_text.upper(), "north", "b"),
        (-7, "Één 😀 w\x00ord   漢字 İ", "south", "b"),
        (2**62, generate_text(rng, 30_000), "north", "a"),
        (9, "x" * 20_000, "north", "a"),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def documents_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def to_string_array(texts):
    return pa.array(texts, pa.string())


def words_of(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]
