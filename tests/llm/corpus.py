"""Small test corpora. All text is synthetic, including the toxic words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import source_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnpqrst", "aeiou", "lmnrs", "aeo")
]
TOXIC_WORDS = ("grobzik", "snivvox", "quuxwad")
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """label score predicted held_out content key range place row size length start piece
    offset origin weight times count rank bucket block root node kept host path keys rule verdict
    parts features vector copies component_id n_shingles sequence_id ids _first _root"""


def prose(random: Random, words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=words))


def replace_random_words(random: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.sample(range(len(words)), num_edits):
        words[index] = random.choice(VOCABULARY)
    return " ".join(words)


def insulting(random: Random, words: int) -> str:
    tokens = prose(random, words).split() + random.choices(
        TOXIC_WORDS, k=2 + words // 40
    )
    random.shuffle(tokens)
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(Random(1), 120_000)
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -1: "",
    0: " \t\n\x0b\x0c\r",
    1: "one",
    2: "ONE\n",
    3: "No\u00a0break \u2003 wide\x1c\x85 space\u2028\n\nÉtoile ét\u00e9 \U0001f3ac 字字 \x00 nul",
    4: "it's  they'll\t\t'quoted'. <|endoftext|> \n <|endoftext|>x  \n",
    5: LONG_TEXT,
    6: LONG_TEXT + " end",
    2**32 + 1: "one",
    2**63 - 1: "?!... ---",
}


def documents(spark: SparkSession, texts: Iterable[str | None] | dict) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in id_text_pairs],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.withColumns(
        dict.fromkeys(new_columns, F.create_map(F.lit("in"), F.lit("the way")))
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus a duplicate of document 1, a null id and conflicting columns."""
    rows = [
        (doc_id, text, [None, "", "web"][doc_id % 3])
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [rows[3], (None, "nameless", "web")]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            path = source_path(data_dir, table_name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()
