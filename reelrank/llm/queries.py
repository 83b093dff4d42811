"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm import mixing, packing, quality, token_files, toxicity, url_filter
from reelrank.llm.embedding_dedup import find_embedding_duplicates
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.jaccard_join import find_jaccard_components
from reelrank.llm.rows import array_literal
from reelrank.llm.tokens import tokenize
from reelrank.session import apply_defaults
from reelrank.sources.scratch import materialize, new_scratch_path
from reelrank.sources.tables import source_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    is_held_out = _fold_index(4) == 2
    statistics = materialize(
        quality.compute_document_statistics(read_table(spark, sf_dir, "documents"))
    )
    model = quality.fit_quality(
        statistics, _read_labels(spark, sf_dir, "quality").filter(~is_held_out)
    )
    return _to_predictions(
        quality.score_quality(statistics, model), is_held_out, QUALITY_THRESHOLD
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels for evaluation."""
    return classify_toxicity(read_table(spark, sf_dir, "documents"), sf_dir)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.75."""
    return find_jaccard_components(read_table(spark, sf_dir, "documents"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9, and keep one per connected component."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to compressed files, read them back and return per-document checksums."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), output_dir, resolve_tokenizer_file()
    )
    return _replace_ids_with_checksum(token_files.read_token_files(spark, output_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the corpus size."""
    return build_weighted_mix(read_table(spark, sf_dir, "documents")).documents


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting only those that exceed that length."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return apply_defaults(spark).read.parquet(source_path(data_dir, name))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def classify_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, and classify them all."""
    is_held_out = _fold_index(5) == 0
    labels = _read_labels(docs.sparkSession, data_dir, "toxic").filter(~is_held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _to_predictions(scores, is_held_out, TOXICITY_THRESHOLD)


def build_weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix, assigning SOURCE_WEIGHTS round-robin to sources sorted by name, nulls last."""
    sizes = mixing.compute_document_sizes(docs)
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = array_literal(SOURCE_WEIGHTS, "double")[source_index % len(SOURCE_WEIGHTS)]
    return mixing.mix_sources(
        sizes, sizes.select("source").distinct().withColumn("weight", weight)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise and pack documents, returning each piece's sequence id, offset and checksum."""
    pieces = packing.split_into_pieces(
        tokenize(docs, resolve_tokenizer_file()), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(_replace_ids_with_checksum(pieces), SEQUENCE_TOKENS)


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _to_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
