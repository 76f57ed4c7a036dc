"""Small synthetic corpora for tests."""

import random

import duckdb
from pyspark.sql import DataFrame

from tests.support.frames import make_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "It's we'll 'd ''s I'M  don't\n\n\nx  \n",
    "Été İstanbul ΣΑΣ 日本語 😀😀 é 12½ \x00\x1c!  a\x85",
    "<|endoftext|> stays plain text",
    "a" * 20_000,
]


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Return the edge cases, a very long text and a duplicate pair, keyed by sparse signed IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 40_000),
        generate_text(1, 80),
        generate_text(1, 80),
    ]
    return {7 * index - 20: text for index, text in enumerate(texts)} | {
        2**63 - 1: "the last id"
    }


def make_dirty_corpus_df(corpus: dict[int, str | None], *extra_cols: str) -> DataFrame:
    """Build a DataFrame of the corpus with dirty data added.

    Adds duplicate rows, a duplicate ID with empty text, a null ID, and ``extra_cols`` for testing
    column name collisions.
    """
    rows = list(corpus.items())
    rows += [*rows[:3], (rows[-1][0], ""), (None, rows[-1][1])]
    schema = ", ".join([DOCS_SCHEMA, *(f"`{name}` string" for name in extra_cols)])
    return make_df([(*row, *extra_cols) for row in rows], schema).repartition(3)


def query_table(data_dir: str, table: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table().to_pylist()
