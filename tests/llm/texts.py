"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.operators.frames import local_table

SYLLABLES = {
    "north": ["ka", "ri", "ton", "el", "mu", "sa", "vin", "or", "le", "the"],
    "south": ["zé", "qua", "ñi", "bo", "ll", "ux", "çe", "ji", "ao", "gü"],
    "east": ["да", "ни", "ко", "вет", "ру", "ли", "ст", "ом", "же", "я"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "one two  three\n",
    "12345 67 !!!",
    "no\xa0break\u2003spaces\x85here \x1c\x00 and NUL",
    "İstanbul ΟΔΟΣ Straße É e\u0301 😀😀 \U00011de0 \u0558a 日本語のテキスト",
    "it's we'll <|endoftext|>then<|startoftext|> <|ENDOFTEXT|>  \n\n  end ",
    "line\r\nline\r\nline\n\n \n \nline",
    "x" * 30_000,
    "ab " * 20_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_words(
    rng: random.Random, count: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, word_count: int, language: str = "north") -> str:
    words = generate_words(rng, word_count, language)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).capitalize()


def mutate_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), count):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_labelled_texts(
    rng: random.Random, count: int
) -> tuple[list[str], list[int]]:
    """Return texts and their labels: 1 for clean prose, 0 for text corrupted in one of three ways."""
    corruptions = (
        lambda text: " ".join(word + rng.choice("#$%") * 3 for word in text.split()),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(str(rng.randrange(10**5)) for _ in text.split()),
    )
    labels = [int(rng.random() > 0.3) for _ in range(count)]
    clean_texts = [generate_prose(rng, rng.randint(15, 200)) for _ in labels]
    return [
        text if label else rng.choice(corruptions)(text)
        for text, label in zip(clean_texts, labels)
    ], labels


def make_corpus_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return local_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_extra_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal column names, and one that needs quoting."""
    return docs_df.withColumns(
        {name: lit("mine") for name in (*names, "row", "count", "a.b")}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
