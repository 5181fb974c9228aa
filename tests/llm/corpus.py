"""Small synthetic corpora for testing the text operators."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zu", "an", "er"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row row_key salt copy node label block count leaf cut epoch positions line token part host "
    "n_words n_lines n_shingles kept score fingerprint shard start a.b"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "\n\nTwo  Words\n",
    "12 345 ... !?",
    "Ünïcödé\u00a0NO-BREAK\u2003ẞ İ \U0001f4b0 漢字 \x00 \x1c \x85 end",
    "it's  they'll\r\n<|endoftext|> ▁ <s> <0x41>",
    "x" * 20_000,
    generate_text(0, 40_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return table(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, a duplicate ID, a null ID and an all-null row."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (50, generate_text(1, 60), "de", None)
    extra_rows = [
        (50, generate_text(2, 60), None, "news"),
        (None, generate_text(3, 60), "en", "web"),
        (None,) * 4,
    ]
    return [*rows, duplicate_row, duplicate_row, *extra_rows]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def split_into_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def get_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )
