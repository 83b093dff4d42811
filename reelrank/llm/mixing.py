"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order into a circular buffer, which is split
into blocks. Blocks (the "seats" of the apportionment) go to the sources with the highest quotients.
The method is monotone: raising the total never lowers a source's allocation. Every shard therefore
gets an integer quota from each source, and every prefix of the shards matches the weights as
closely as whole blocks allow. A source fills its quotas with consecutive blocks from a seeded
starting block, so no block repeats until all have been used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.rows import WHITESPACE, deduplicate_by_id
from reelrank.operators.joins import broadcast_if_few_rows, join_lookup
from reelrank.operators.ordering import with_running_total
from reelrank.sources.scratch import materialize

# Bin size, in words, for the range join of documents to quotas. Independent of source size.
STRETCH_WORDS = 1 << 15


@dataclass(frozen=True)
class MixSettings:
    """Mix size relative to the corpus, epoch limit, block size, shard count and random seed."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 64
    shards: int = 16
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``. ``spans`` has one row per
    range of ``words`` words, beginning at ``start``, that a ``shard`` takes from a ``doc_id``.
    ``documents`` has ``doc_id``, ``size``, ``source_size``, the source's ``target`` and the number
    of words ``taken``.
    """

    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return materialized ``doc_id``, ``source`` and ``size`` (word count of the full text).

    Null text has size 0. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored.
    """
    documents = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), "doc_id", "text"
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{WHITESPACE}]+")
    )
    source = F.col("source").cast("string").alias("source")
    return materialize(
        documents.select("doc_id", source, word_count.cast("bigint").alias("size"))
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample word spans from the output of ``compute_document_sizes`` by source ``weight``.

    A null source is treated like any other. Empty documents and sources with no positive weight or
    no words contribute nothing. A long document may span several shards. Ties between quotients go
    to the source that sorts first. Empty input returns an empty mix.
    """
    documents = sizes.select("doc_id", F.struct("source").alias("origin"), "size")
    sources = materialize(_allocate_budget(documents, weights, settings))
    quotas = materialize(_apportion_blocks(sources, settings))

    source_lookup = broadcast_if_few_rows(sources)
    enriched_docs = join_lookup(documents, source_lookup, "origin")
    spans = _select_blocks(
        enriched_docs, join_lookup(quotas, source_lookup, "origin"), settings
    )
    sampled_counts = spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    report = enriched_docs.join(sampled_counts, "doc_id", "left").fillna(0, "taken")
    return Mix(
        quotas.select("origin.source", "shard", "blocks"),
        spans,
        report.select("doc_id", "size", "source_size", "target", "taken"),
    )


def select_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each full document, with all its columns, once per time the mix samples it.

    A source's block range may start and end mid-document. Those two boundary documents are rounded
    to the nearest whole number of copies.
    """
    sampled_docs = mix.documents.filter(F.col("taken") > 0)
    n_copies = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = broadcast_if_few_rows(
        materialize(sampled_docs.select("doc_id", n_copies.alias("times")))
    )
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return rows.join(copies, "doc_id").select(
        F.inline(F.array_repeat("row", F.col("times")))
    )


def _allocate_budget(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any shortfall (water-filling).

    Sources are exhausted in order of supply per unit weight. For each source, assuming that exactly
    the preceding sources are exhausted gives a candidate level (words per unit weight) for the
    rest. The true level is the maximum of these candidates.
    """
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    by_origin = valid_weights.groupBy(F.struct("source").alias("origin"))
    sources = (
        documents.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_documents"))
        .join(
            by_origin.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumn(
            "supply", F.when(F.col("weight") > 0, F.col("source_size")).otherwise(0)
        )
    )
    supply = F.col("supply") * float(settings.max_epochs)
    weight = F.col("weight")
    budget = settings.budget * F.sum("source_size").over(Window.partitionBy())
    preceding_supply = (
        F.sum(supply).over(Window.orderBy(supply / weight, "origin")) - supply
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy((supply / weight).desc(), F.desc("origin"))
    )
    levels = sources.withColumn("level", (budget - preceding_supply) / remaining_weight)
    target = F.least(supply, weight * F.max("level").over(Window.partitionBy()))
    return levels.select(
        "origin", "source_size", "source_documents", target.alias("target")
    )


def _apportion_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``blocks`` per source and shard, and the total of prior shards as ``earlier_blocks``.

    Rounding each source's share of the cumulative block count (``house``) is off by at most half a
    block per source. Shares of a count reduced by that margin are thus guaranteed (``safe``), and
    only a few quotients per source need to be ranked to assign the remaining (``open``) blocks.
    """
    active_sources = sources.filter(F.col("target") > 0).select("origin", "target")
    exact_total = F.sum(F.col("target").cast("decimal(38, 12)")).cast("double")
    n_sources, total_words = active_sources.agg(
        F.count("*"), F.coalesce(exact_total, F.lit(1.0))
    ).first()
    total_blocks = round(total_words / settings.block_words)
    margin = n_sources / 2 + 1

    def rounded_share(n_blocks: Column) -> Column:
        return F.greatest(
            F.lit(0), F.floor(F.col("target") / total_words * n_blocks + 0.5)
        )

    shards = F.explode(F.sequence(F.lit(0), F.lit(settings.shards - 1)))
    shard_window = Window.partitionBy("shard")
    base_quotas = (
        active_sources.withColumn("shard", shards)
        .withColumn(
            "house", F.expr(f"{total_blocks}L * (shard + 1) div {settings.shards}")
        )
        .withColumn("safe", rounded_share(F.col("house") - margin))
        .withColumn("open", F.col("house") - F.sum("safe").over(shard_window))
    )
    candidates = F.explode(
        F.sequence(F.col("safe") + 1, rounded_share(F.col("house") + margin) + 1)
    )
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    is_awarded = F.row_number().over(
        shard_window.orderBy(quotient.desc(), "origin")
    ) <= F.col("open")
    cumulative_quotas = (
        base_quotas.withColumn("seat", candidates)
        .withColumn("won", is_awarded)
        .groupBy("shard", "origin")
        .agg((F.max("safe") + F.count_if("won")).alias("held"))
    )
    prev_total = F.lag("held", 1, 0).over(Window.partitionBy("origin").orderBy("shard"))
    blocks = F.col("held") - prev_total
    return cumulative_quotas.select(
        "origin", "shard", blocks.alias("blocks"), prev_total.alias("earlier_blocks")
    )


def _select_blocks(
    documents: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Range-join quotas to each source's documents, repeated per epoch, and return the overlaps."""
    block_size = settings.block_words
    source_size = F.col("source_size")
    shift = block_size * F.pmod(
        F.xxhash64("origin", F.lit(settings.seed)), F.ceil(source_size / block_size)
    )
    quota_start = block_size * F.col("earlier_blocks")
    quota_end = F.least(
        quota_start + block_size * F.col("blocks"),
        F.floor(source_size * settings.max_epochs),
    )
    quota_ranges = quotas.filter(quota_start < quota_end).select(
        "origin",
        "shard",
        (shift + quota_start).alias("opens"),
        (shift + quota_end).alias("closes"),
    )

    doc_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    bucket = F.pmod(doc_hash, F.ceil(F.sqrt("source_documents")))
    doc_offsets = with_running_total(
        documents.filter(F.col("size") > 0),
        "origin",
        bucket,
        [doc_hash, "doc_id"],
        F.col("size"),
        before="offset",
        total="ring",
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(settings.max_epochs))))
    doc_start = F.col("offset") + F.col("lap") * F.col("ring")
    doc_ranges = doc_offsets.withColumn("lap", epochs).select(
        "origin",
        "doc_id",
        doc_start.alias("begins"),
        (doc_start + F.col("size")).alias("ends"),
    )

    def bin_index(position: Column) -> Column:
        return F.floor(position / STRETCH_WORDS)

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = F.sequence(bin_index(F.col(start_col)), bin_index(F.col(end_col) - 1))
        return df.withColumn("stretch", F.explode(bins))

    span_start = F.greatest("begins", "opens")
    span_end = F.least("ends", "closes")
    joined_df = explode_bins(doc_ranges, "begins", "ends").join(
        explode_bins(quota_ranges, "opens", "closes"), ["origin", "stretch"]
    )
    return joined_df.filter(
        (span_start < span_end) & (bin_index(span_start) == F.col("stretch"))
    ).select(
        "doc_id",
        "origin.source",
        "shard",
        (span_start - F.col("begins")).alias("start"),
        (span_end - span_start).alias("words"),
    )
