"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Tie tie TIE tie",
    "no\xa0break\u2003wide\x1cseparator \x00 nul",
    "Ünï çödé 中文 😀 e\u0301 İß",
    "a\n\na\n a\na\r\n\n \n \n#*$ %&|<>",
    "it's <|endoftext|> they'll  go \n",
    "x" * 70_000,
    " ".join(f"w{index % 9_000}" for index in range(60_000)),
]

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "shard",
    "score",
    "kept",
    "n_words",
    "start",
    "label",
    "key",
    "counts",
    "host",
    "odd.name",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame with null ``lang`` and ``source`` and extra conflicting columns."""
    texts = list(texts)
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    df = create_df(spark, rows, "doc_id long, text string, lang string, source string")
    return with_conflicting_columns(df.repartition(3))


def prose(rng: random.Random, n_words: int, vocab_size: int = 3_000) -> str:
    """Generate random pseudo-word text with about twelve words per line."""
    syllables = [
        "ba",
        "den",
        "ki",
        "lor",
        "mu",
        "nes",
        "po",
        "ra",
        "sti",
        "tu",
        "ve",
        "wol",
        "za",
        "che",
        "fi",
    ]
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    words = (
        syllables[n % 15] + syllables[n // 15 % 15] + syllables[n // 225 % 15]
        for n in word_ids
    )
    return "".join(
        word + (".\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
