"""Detect credentials in text using only DataFrame operations.

A high-recall regex extracts candidates. Most are false positives: checksums, ids, long names and
placeholders. A random forest trained on labelled findings filters these out using each
candidate's length, character transitions, dictionary coverage, document path and surrounding
words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import select_id_and_text, replace_spans
from tallyhouse.llm.forest import Forest
from tallyhouse.runtime import materialize

CONTEXT_CHARS = 48

# A candidate is a URL password, a value after ":" or "=", or a long token with a digit or an
# inner capital. Groups 1 and 3 capture the prefix; groups 2, 4 and 5 capture the candidate.
_CANDIDATE_PATTERN = (
    r"(://[^\s:/@]*+:)([^\s@/]++)(?=@)"
    r"""|([:=][ \t]{0,3}+["']?+)(?!//)([^\s"']{6,}+)"""
    r"|(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))"
    r"([\w+/-]++(?:\.[\w-]{10,}+){0,2}+={0,2})"
)
_MARKER = "\x01"
_WORD_LENGTHS = range(3, 9)

# Context keywords that indicate a credential or a harmless identifier.
_SECRET_WORDS = "token|secret|pass|pwd|key|credential|auth|bearer|private"
_HARMLESS_WORDS = r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|(?<![a-z])id|version|revision|build|order"
# Patterns for placeholder values and for the token prefixes of well-known issuers.
_PLACEHOLDER_WORDS = (
    r"example|sample|dummy|change.?me|your|redacted|placeholder|xxxx|^[$<{*]"
)
_ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ"
)
# Path fragments that indicate example files or configuration files.
_EXAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme|lock"
_SETTINGS_PATHS = "env|config|settings|secret|credential|deploy|prod"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    dictionary: tuple[str, ...]
    forest: Forest


def build_dictionary(docs: DataFrame, size: int = 5_000) -> list[str]:
    """Return the ``size`` most frequent words of three to eight letters in the corpus."""
    pattern = rf"(?<![A-Za-z])[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}+(?![a-z])"
    words = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    counts_df = select_id_and_text(docs).select(words).groupBy("word").count()
    return [
        row.word
        for row in counts_df.orderBy(desc("count"), "word").limit(size).collect()
    ]


def extract_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``.
    Label a sample of these rows with ``is_secret`` to create training data.
    """
    clean_text = replace(col("text"), lit(_MARKER), lit(" "))
    # Wrap each candidate in markers so that splitting yields alternating gaps and candidates.
    segments = split(
        regexp_replace(clean_text, _CANDIDATE_PATTERN, f"$1$3{_MARKER}$2$4$5{_MARKER}"),
        _MARKER,
    )
    texts_df = docs.select("doc_id", col(path).alias("path"), "text")
    is_candidate = col("index") % 2 == 1
    segments_df = (
        texts_df.withColumn("version", xxhash64("text"))
        .withColumn("pieces", explode(array(segments)))
        .where(F.size("pieces") > 1)
        .select(
            "doc_id", "path", "version", posexplode("pieces").alias("index", "piece")
        )
        .withColumns(
            {
                "size": F.length("piece"),
                "head": left("piece", lit(CONTEXT_CHARS)),
                "tail": right("piece", lit(CONTEXT_CHARS)),
                "piece": when(is_candidate, col("piece")),
            }
        )
    )
    partition_cols = ["doc_id", "path", "version"]
    window = Window.partitionBy(*partition_cols).orderBy("index")
    preceding_text = concat_ws(
        "", *(lag("tail", offset).over(window) for offset in (3, 2, 1))
    )
    context_df = segments_df.distinct().select(
        "doc_id",
        "path",
        "index",
        (F.sum("size").over(window) - col("size")).alias("start"),
        col("piece").alias("value"),
        right(preceding_text, lit(CONTEXT_CHARS)).alias("before"),
        lead("head").over(window).alias("after"),
    )
    return context_df.where(is_candidate).drop("index")


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 100_000,
    trees: int = 25,
    depth: int = 10,
) -> SecretModel:
    """Train a model on rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Rows without a value or a label are ignored.
    """
    columns = ["path", "before", "value", "after", "is_secret"]
    labelled_df = findings.select(columns).where(
        (col("value") != "") & col("is_secret").isNotNull()
    )
    features = _build_feature_columns(dictionary)
    train_df = materialize(
        labelled_df.orderBy(xxhash64(*columns))
        .limit(max_findings)
        .withColumns(features)
        .select(*features, col("is_secret").cast("double"))
    )
    if train_df.isEmpty():
        raise ValueError("There is no labelled finding to learn from.")
    forest = Forest.fit(train_df, list(features), "is_secret", trees, depth)
    return SecretModel(tuple(dictionary), forest)


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``score`` to :func:`extract_candidates` rows: the fraction of trees voting secret."""
    features = _build_feature_columns(model.dictionary)
    # The generator forces Spark to evaluate each feature once instead of once per tree.
    feature_cols = inline(
        array(struct(*(value.alias(name) for name, value in features.items())))
    )
    return (
        findings.select("*", feature_cols)
        .withColumn("score", model.forest.vote())
        .drop(*features)
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score`` and ``value_sha256`` for each likely secret.

    Character offsets are zero-based and end-exclusive; the secret itself is not returned. Null
    or empty texts have no findings, long texts are scanned in full, and a null path is treated as
    empty. Findings from duplicate rows are deduplicated, and rows with a null id produce findings
    with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    scored_df = score_findings(extract_candidates(docs, path), model)
    return scored_df.where(col("score") >= threshold).select(
        "doc_id",
        "start",
        (col("start") + F.length("value")).alias("end"),
        "score",
        sha2("value", 256).alias("value_sha256"),
    )


def redact(
    docs: DataFrame, secrets: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` found in ``docs`` with ``replacement``."""
    return replace_spans(docs, secrets, replacement)


def _build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def has_match(column: str, pattern: str) -> Column:
        return coalesce(column, lit("")).rlike(pattern)

    features = {
        "value_length": length,
        "class_changes": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "case_changes": matches_per_char("[a-z][A-Z]"),
        "repeats": matches_per_char(r"(.)(?=\1)"),
        "digit_share": matches_per_char("[0-9]"),
        "hex_share": matches_per_char("[0-9a-fA-F]"),
        "sign_share": matches_per_char("[^a-zA-Z0-9]"),
        "dictionary_coverage": _count_dictionary_chars(dictionary) / length,
        "is_placeholder": has_match("value", f"(?i){_PLACEHOLDER_WORDS}"),
        "has_issuer_prefix": has_match("value", f"^(?:{_ISSUER_PREFIXES})"),
        "in_example_path": has_match("path", f"(?i){_EXAMPLE_PATHS}"),
        "in_settings_path": has_match("path", f"(?i){_SETTINGS_PATHS}"),
        "follows_secret_word": has_match(
            "before", rf"(?i)(?:{_SECRET_WORDS})[a-z]{{0,4}}\W*$"
        ),
        "follows_harmless_word": has_match("before", rf"(?i)(?:{_HARMLESS_WORDS})\W*$"),
        "secret_word_before": has_match("before", f"(?i){_SECRET_WORDS}"),
        "secret_word_after": has_match("after", f"(?i){_SECRET_WORDS}"),
        "is_assigned": has_match("before", r"""[:=]\s*["']?$"""),
        "is_url_password": has_match("before", r"://\S*:$") & has_match("after", "^@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of the ``value`` column that are covered by a dictionary word."""
    word_literals = [f"'{word.lower()}'" for word in dictionary if word.isalpha()] or [
        "NULL"
    ]
    # Use a SQL expression to avoid a JVM call for each of thousands of literals.
    word_lengths = expr(
        f"""transform(
            regexp_extract_all(lower(value), '(?=(.{{1,{_WORD_LENGTHS[-1]}}}))'),
            ahead -> array_max(filter(
                sequence({_WORD_LENGTHS[0]}, {_WORD_LENGTHS[-1]}),
                n -> n <= length(ahead) AND left(ahead, n) IN ({", ".join(word_literals)}))))"""
    )

    def accumulate_coverage(acc: Column, word_length: Column) -> Column:
        remaining_chars = greatest(acc[0] - 1, word_length)
        return array(remaining_chars, acc[1] + (remaining_chars > 0).cast("int"))

    return aggregate(word_lengths, lit([0, 0]).cast("array<int>"), accumulate_coverage)[
        1
    ]
