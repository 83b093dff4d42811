"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the directory of the
corpus tables. Its output is materialized as Parquet on the cluster's shared storage and read back,
so losing an executor never requires recomputing more than part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.jaccard_join import find_jaccard_components
from reelrank.llm.mixing import select_mixed_documents
from reelrank.llm.rows import filter_documents
from reelrank.session import build_session
from reelrank.sources.scratch import materialize, release, releasing_intermediates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the toxicity models classify as toxic."""
    predictions = queries.classify_toxicity(docs, sf_dir)
    return filter_documents(
        docs, materialize(predictions.filter(F.col("predicted") == 0))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return filter_documents(
        docs, materialize(find_exact_duplicates(docs).filter("kept").select("doc_id"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by shingle similarity, keeping the smallest id in each component."""
    components = find_jaccard_components(docs)
    return filter_documents(
        docs, components.filter(F.col("doc_id") == F.col("component_id"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return select_mixed_documents(docs, queries.build_weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document copy to a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with releasing_intermediates():
            docs, previous_docs = (
                materialize(stage(spark, docs, sf_dir), outlive_scope=True),
                docs,
            )
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
