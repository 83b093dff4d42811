"""URL allowlist and blocklist filtering by host and path, without joining pages to rules.

A URL's lookup keys are the (host suffix, path prefix) pairs that a rule could match. One Bloom
filter cascade, built over the keys of the whole corpus, encodes which keys are rules; a second
encodes which rules block. Classifying a page is then a projection, so heavily skewed hosts add no
extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.bloom_cascade import build_cascade
from reelrank.llm.rows import array_literal

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame for ``classify_urls`` from (verdict, host, path) tuples."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    element_type = "struct<verdict: string, host: string, path: string>"
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, element_type))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    first_error_rate: float | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the page's path. The longest match wins, and ties go to the blocking rule. Unmatched
    pages get the ``default`` verdict, as do null URLs and URLs without ``://``, whose host and path
    are empty. Each row is classified independently, regardless of URL length and even if its id is
    null or duplicated. Extra columns are ignored, and empty input returns no rows. Rules with a
    missing host or an unknown verdict are ignored, and a null rule path matches every path.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    valid_rules = _filter_valid_rules(rules)
    keyed_pages = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    ).withColumn("keys", _lookup_keys(valid_rules))

    rule_cascade = build_cascade(
        valid_rules,
        keyed_pages.select(F.explode("keys").alias("key")),
        first_error_rate,
    )
    block_cascade = build_cascade(
        valid_rules.filter(F.col("verdict") == BLOCK), valid_rules, first_error_rate
    )
    matches = F.transform(
        F.filter("keys", lambda key: rule_cascade.contains(key)),
        lambda key: F.struct(
            F.length(key),
            block_cascade.contains(key).alias("blocks"),
            key.alias("rule"),
        ),
    )
    is_blocked = F.col("best.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    with_best_match = keyed_pages.withColumn("best", F.array_max(matches))
    return with_best_match.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalise the rules, keep those that could match a URL, and add their lookup key."""
    normalized_rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_well_formed = F.col("host").rlike(r"^[^/]+\z") & F.col("path").rlike(r"^(/|\z)")
    valid_rules = normalized_rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & is_well_formed
    )
    return valid_rules.withColumn("key", F.concat("host", "path"))


def _lookup_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys, one per distinct (host depth, path length) among the rules."""
    rule_shapes = rules.select(
        F.size(F.split("host", r"\.")).alias("depth"), F.length("path").alias("length")
    ).distinct()
    shape_array = array_literal(
        [row.asDict() for row in rule_shapes.collect()],
        "struct<depth: int, length: int>",
    )
    return F.transform(
        shape_array,
        lambda shape: F.concat(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["depth"]
            ),
            F.left(F.col("path"), shape["length"]),
        ),
    )
