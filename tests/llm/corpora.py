"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["sk", "jor", "vik", "ald", "ung", "ström", "bek", "hol"],
    "south": ["la", "mi", "ño", "que", "ra", "dos", "illa", "to"],
    "east": ["ши", "ко", "ват", "ный", "про", "ра", "сть", "ля"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, adding ``n_chars``."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA)


def make_edge_case_texts() -> list[tuple]:
    """Return null, empty, blank, very long and duplicate texts, with null, extreme and duplicate ids."""
    rng = random.Random(7)
    base_text = generate_text(rng, 60)
    other_text = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, base_text),
        (5, base_text),
        (5, other_text),
        (None, base_text),
        (None, "only rows without an id have this text " * 4),
        (None, "only rows without an id have this text " * 4),
        (-(2**63), other_text),
        (2**63 - 2, base_text.replace(" ", " \r\n ")),
        (6, long_text),
        (
            7,
            long_text[: len(long_text) // 2]
            + " changed "
            + long_text[len(long_text) // 2 :],
        ),
        (8, "a " * 3000),
        (9, "a " * 2000),
        (10, "x" * 5000),
        (11, "naïve café \x00 日本語 🙂 \x1c " * 20),
        (12, "naïve café \x00 日本語 🙂 \x1c " * 9),
    ]


def make_overlapping_texts(seed: int, count: int = 150) -> list[tuple]:
    """Generate texts with random ids that share boilerplate and exact or edited excerpts."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 16)
    texts = [generate_text(rng, 120)]
    while len(texts) < count:
        words = rng.choice(texts).split(" ")
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = words[start : start + rng.choice([5, 12, 13, 14, 40, 200])]
        for _ in range(rng.choice([0, 0, 1, 3])):
            excerpt[rng.randrange(len(excerpt))] = generate_text(rng, 1)
        affixes = [
            generate_text(rng, rng.choice([0, 0, 3, 30])),
            boilerplate * (rng.random() < 0.4),
        ]
        texts.append(" ".join([affixes[0], *excerpt, affixes[1]]).strip(" "))
    return list(zip(rng.sample(range(100, 1000), count), texts))


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator-generated names, plus a map column with a dotted name."""
    names = (
        "id row key block kind salt _salt serial group digit rest leader size score target taken "
        "kept keep_id group_size fingerprint component_id lang_pred token_ids decoded statistics "
        "n_words n_removed spans training held_out queue lane copies place vector rank draw quality"
    )
    conflicting_exprs = [
        f"'clash' AS {name}" for name in names.split() if name not in df.columns
    ]
    return df.selectExpr("*", *conflicting_exprs, "map(1, 2) AS `a.map`")
