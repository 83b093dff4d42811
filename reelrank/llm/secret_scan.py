"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest, trained on labelled findings, scores each one
by its length, character class transitions, dictionary coverage, document path and surrounding
words. The implementation uses only column expressions and MLlib, and only candidates are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.rows import deduplicate_by_id
from reelrank.sources.scratch import materialize, releasing_intermediates

PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{1,40}-----"
)
ASSIGNED_VALUE = r"""(?<=[=:][ \t]?["']?)[^\s"'=:,;/\x00][^\s"',;\x00]{7,}+"""
LONG_TOKEN = r"[\w+/-]{16,}+(?:==?(?!\w))?"
CANDIDATE = rf"(?<![\w+/-])(?:{PRIVATE_KEY}|{ASSIGNED_VALUE}|{LONG_TOKEN})"
MATCH_DELIMITER = "\x00"
CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 8

# Context keywords that indicate a credential or a benign value, and common placeholder words.
CREDENTIAL_WORDS = "pass|pwd|secret|token|key|auth|bearer|credential"
BENIGN_WORDS = (
    r"sha\d|md5|hash|digest|checksum|commit|revision|uuid|etag|(\b|_)id\b|example"
)
PLACEHOLDER_WORDS = (
    "api change dummy example here insert key password sample secret test token your"
)
# Path patterns by file type: tests and docs, configuration, and lock files and manifests.
PATH_PATTERNS = (
    r"test|spec|example|sample|fixture|mock|docs?/|\.md$",
    r"\.env|\.ya?ml$|\.ini$|\.toml$|\.properties$|\.pem$|config|secret|credential",
    r"\.lock$|-lock\.|\.sum$|manifest",
)


@dataclass(frozen=True)
class ScanSettings:
    """Random forest hyperparameters and size limits for the training sample and dictionary."""

    trees: int = 40
    depth: int = 8
    max_findings: int = 100_000
    dictionary_words: int = 3_000
    seed: int = 42


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and its dictionary. Without a forest, every candidate scores 1.0."""

    forest: RandomForestClassificationModel | None
    dictionary: tuple[str, ...]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``candidate`` and its ``before``/``after`` context.

    ``start`` is a zero-based offset in code points. The full text is scanned; null and empty texts
    have no candidates. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    input_df = docs.select("doc_id", "text", F.col(path).cast("string").alias("path"))
    clean_text = F.replace("text", F.lit(MATCH_DELIMITER), F.lit(" "))
    parts = F.split(
        F.regexp_replace(
            clean_text, CANDIDATE, f"{MATCH_DELIMITER}$0{MATCH_DELIMITER}"
        ),
        MATCH_DELIMITER,
    )
    parts_df = deduplicate_by_id(input_df, "doc_id", "text").select(
        "doc_id", "path", parts.alias("parts")
    )

    def build_match(index: Column) -> Column:
        prefix, candidate, suffix = (
            F.col("parts")[index + offset] for offset in (-1, 0, 1)
        )
        return F.struct(
            index.alias("place"),
            (F.length(prefix) + F.length(candidate)).alias("advance"),
            F.right(prefix, F.lit(CONTEXT_CHARS)).alias("before"),
            candidate.alias("candidate"),
            F.left(suffix, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    match_indices = F.filter(
        F.sequence(F.lit(0), F.size("parts") - 1), lambda i: i % 2 == 1
    )
    matches = parts_df.select(
        "doc_id", "path", F.inline(F.transform(match_indices, build_match))
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("place"))
    start = end - F.length("candidate")
    return matches.select(
        "doc_id", "path", start.alias("start"), "before", "candidate", "after"
    )


def fit_secret_model(
    findings: DataFrame, settings: ScanSettings = ScanSettings()
) -> SecretModel:
    """Train on rows with the ``find_candidates`` schema plus a boolean ``is_secret`` label.

    At most ``max_findings`` rows are used, sampled by hash. The dictionary is built from their most
    frequent context words, so it adapts to the languages of the corpus. Unlabelled findings are
    ignored. The forest is ``None`` unless both classes are present.
    """
    labelled_df = _fill_null_strings(
        findings.filter(F.col("is_secret").isNotNull()), "is_secret"
    )
    limited_df = labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(
        settings.max_findings
    )
    with releasing_intermediates():
        sample = materialize(limited_df)
        dictionary = _build_dictionary(sample, settings.dictionary_words)
        if sample.select("is_secret").distinct().count() < 2:
            return SecretModel(None, dictionary)
        label = F.col("is_secret").cast("double").alias("label")
        examples = materialize(
            sample.select(_feature_vector(dictionary).alias("features"), label)
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
        )
        return SecretModel(classifier.fit(examples.coalesce(1)), dictionary)


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the predicted probability that each candidate is a real secret."""
    filled_df = _fill_null_strings(candidates, "doc_id", "start")
    if model.forest is None:
        return filled_df.withColumn("score", F.lit(1.0))
    predictions = model.forest.transform(
        filled_df.withColumn("features", _feature_vector(model.dictionary))
    )
    return predictions.select(
        *filled_df.columns, vector_to_array("probability")[1].alias("score")
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Scan documents for secrets and return one row per candidate.

    The columns are ``doc_id``, ``start``, ``length``, ``sha256``, ``score`` and ``is_secret``; the
    plaintext is never included. The threshold is inclusive, and a null path is treated as empty.
    Null and duplicate input is handled as in ``find_candidates``.
    """
    return score_candidates(find_candidates(docs, path), model).select(
        "doc_id",
        "start",
        F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def dictionary_coverage(column: str, dictionary: tuple[str, ...]) -> Column:
    """Return the fraction of a column's characters that are covered by a dictionary word.

    Computed in a single pass: the accumulator tracks how far the current matches extend (``ahead``)
    and how many characters have been covered so far (``behind``).
    """
    words_sql = ", ".join(f"'{word}'" for word in dictionary if word.isalpha())
    longest_match_sql = f"""array_max(filter(
        sequence({SHORTEST_WORD}, {LONGEST_WORD}),
        n -> n <= length(letters) AND left(letters, n) IN ({words_sql})))"""
    covered_sql = "so_far.behind + int(so_far.ahead > 0)"
    return F.expr(f"""
        aggregate(
            regexp_extract_all(lower({column}), '(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).'),
            named_struct('ahead', 0, 'behind', 0),
            (so_far, letters) -> named_struct(
                'ahead', greatest(so_far.ahead - 1, {longest_match_sql}), 'behind', {covered_sql}),
            so_far -> {covered_sql}
        ) / greatest(length({column}), 1)
    """)


def _fill_null_strings(findings: DataFrame, *extra_cols: str) -> DataFrame:
    text_cols = ("path", "before", "candidate", "after")
    return findings.select(
        *extra_cols, *(F.coalesce(name, F.lit("")).alias(name) for name in text_cols)
    )


def _build_dictionary(findings: DataFrame, max_words: int) -> tuple[str, ...]:
    context = F.lower(F.concat_ws(" ", "before", "after"))
    words = F.regexp_extract_all(
        context, F.lit(rf"\b([a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}})\b")
    )
    counts = findings.select(F.explode(words).alias("word")).groupBy("word").count()
    top_words = counts.orderBy(F.desc("count"), "word").take(max_words)
    return tuple(sorted({*PLACEHOLDER_WORDS.split(), *(word for word, _ in top_words)}))


def _feature_vector(dictionary: tuple[str, ...]) -> Column:
    candidate = F.col("candidate")
    before = F.lower("before")
    after = F.lower("after")
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    features = [
        length,
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
        *map(
            match_rate, ("[0-9]", "[A-Z]", "[0-9a-f]", "[^a-zA-Z0-9]", "[aeiouAEIOU]")
        ),
        dictionary_coverage("candidate", dictionary),
        *(F.lower("path").rlike(pattern) for pattern in PATH_PATTERNS),
        before.rlike(rf"({CREDENTIAL_WORDS})\w*\W{{0,5}}\z"),
        before.rlike(rf"({BENIGN_WORDS})\w*\W{{0,5}}\z"),
        F.concat_ws(" ", before, after).rlike(CREDENTIAL_WORDS),
        F.concat_ws(" ", before, after).rlike(BENIGN_WORDS),
        before.rlike(r"""[=:]\s?["']?\z"""),
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))
