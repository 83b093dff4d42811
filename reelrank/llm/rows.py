"""Input conventions and helpers shared by all corpus operators.

Documents are keyed by ``doc_id``. Rows with a null id are dropped, and duplicate ids resolve to the
row with the lexicographically greatest text. Null text is treated as empty. Operators select only
the columns they need, so extra columns have no effect and cannot cause name collisions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_few_rows
from reelrank.operators.ordering import first_per_group

WHITESPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_id(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``order_col``.

    Only the keys are shuffled unless duplicates are found.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return non_null_df
    nested_df = non_null_df.select(key, F.struct("*").alias("row"))
    order_by = [F.col("row")[order_col].desc(), F.to_json("row")]
    return first_per_group(nested_df, [key], order_by).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, without deduplicating."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    non_null_df = docs.filter(F.col("doc_id").isNotNull())
    return non_null_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_id(select_texts(docs), "doc_id", "text")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per document. Other values are dropped; conflicts resolve to 1."""
    typed_df = labels.select("doc_id", F.col("label").try_cast("int").alias("label"))
    valid_df = typed_df.filter(F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def filter_documents(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Semi-join deduplicated documents to the materialized ``keep_ids`` table on ``doc_id``."""
    ids = broadcast_if_few_rows(keep_ids.select("doc_id"))
    documents = deduplicate_by_id(docs, "doc_id", "text")
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_semi")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column of plain values from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
