"""Secret scanning: a high-recall regex finds candidates and a random forest removes false positives.

The features are a finding's length, its character class transitions, its dictionary word coverage,
its source path, and the surrounding words. The forest is trained on manually labelled findings. If
none are supplied, it is trained on heuristic labels for the corpus's unambiguous findings, such as
a provider's key format or a placeholder, and generalizes from those to the ambiguous ones.

Candidate extraction, features, scoring and redaction all run in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_pushdown_barrier
from kerbflow.llm.corpus import materialize_for_join, row_key, sanitized_text
from kerbflow.llm.forest import MAX_ROWS_PER_CLASS, fit_forest
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import release_staged, stage

DICTIONARY_WORDS = 50_000
SHORTEST_WORD, LONGEST_WORD = 4, 12
CONTEXT_CHARS = 40
REDACTION_MARKER = "[SECRET]"

# Identifiers that typically hold credentials.
CREDENTIAL_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth"
# Words that appear near random-looking but harmless strings.
HARMLESS_WORDS = (
    r"sha-?\d*|md5|checksum|digest|hash|commit|revision|etag|[ug]uid|id|version|public|"
    "example|sample|dummy|fake"
)
# Publicly documented formats of access keys and tokens.
PROVIDER_FORMATS = (
    r"(AKIA|ASIA)[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"[sr]k_live_[A-Za-z0-9]{16,}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?s:.*)",
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|change_?me|your[_-]|placeholder|redacted|dummy|x{6}|\*{4}|^[$<{\[%]"
)
# Patterns for paths that usually contain dummy values and real secrets, respectively.
SAMPLE_PATHS = r"(?i)(^|[^a-z])(test|spec|example|sample|doc|fixture|mock)s?($|[^a-z])"
SETTINGS_PATHS = (
    r"(?i)\.env|conf|settings|credential|secret|deploy|\.(ya?ml|ini|properties)$"
)

_ASSIGNMENT_PATTERN = rf"""(?i:{CREDENTIAL_NAMES})["']? ?[:=] ?["']?"""
# Each alternative matches only the value: a private key, a JWT, any value assigned to a
# credential name, or a long token with a digit or uppercase letter after its first character.
_VALUE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++",
    rf"""(?<=[:="']|[:=] )(?<={_ASSIGNMENT_PATTERN})[!-~&&[^"',;]]{{6,}}+""",
    r"(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+={0,2}+(?![\w=])",
)
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{'|'.join(_VALUE_PATTERNS)})"


def scan_secrets(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    path_column: str | None = "source",
    threshold: float = 0.5,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> DataFrame:
    """Return each :func:`find_candidates` finding with its features, ``score`` and ``is_secret``.

    ``labelled`` holds training examples: ``value``, the text ``before`` and ``after`` it, ``path``
    and ``is_secret``. Rows without a value or label are ignored, and other nulls become empty
    strings. The forest is fitted on at most ``max_rows_per_class`` examples of each class. If
    there are no negative examples, it rejects no findings.
    """
    dictionary = stage(build_corpus_dictionary(documents))
    candidates = stage(find_candidates(documents, path_column))
    findings = stage(with_features(candidates, dictionary))
    if labelled is None:
        training_df = findings.withColumn("is_secret", _heuristic_label())
    else:
        labelled_findings = labelled.select(
            "value", "before", "after", "path", "is_secret"
        ).fillna("")
        training_df = with_features(labelled_findings.filter("value != ''"), dictionary)
    forest = fit_forest(
        training_df, list(_feature_columns()), "is_secret", max_rows_per_class
    )
    release_staged(dictionary, candidates)
    scored = with_pushdown_barrier(findings, "score", forest.probability())
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def find_candidates(
    documents: DataFrame, path_column: str | None = "source"
) -> DataFrame:
    """Scan each text in full and return one row per candidate secret.

    Each row has the document's ``key`` and ``path``, the finding's index in the text (``number``),
    its ``start`` in code points, its ``value``, and the text ``before`` and ``after`` it. Findings
    from duplicate rows are deduplicated, and a null path becomes an empty string.
    """
    path = (
        F.coalesce(F.col(path_column).cast("string"), F.lit(""))
        if path_column
        else F.lit("")
    )
    df = documents.select(
        row_key().alias("key"), path.alias("path"), sanitized_text().alias("text")
    )
    df = with_pushdown_barrier(
        df, "found", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    df = with_pushdown_barrier(
        df.filter("size(found) > 0"), "gaps", F.split("text", CANDIDATE_PATTERN)
    )
    cumulative_window = Window.partitionBy("key", "path").orderBy("number")
    return (
        df.selectExpr("key", "path", "gaps", "posexplode(found) AS (number, value)")
        .selectExpr(
            "key",
            "path",
            "number",
            "value",
            "length(gaps[number]) + length(value) AS advance",
            f"right(gaps[number], {CONTEXT_CHARS}) AS before",
            f"left(gaps[number + 1], {CONTEXT_CHARS}) AS after",
        )
        .distinct()
        .withColumn(
            "start", F.sum("advance").over(cumulative_window) - F.length("value")
        )
        .drop("advance")
    )


def build_corpus_dictionary(
    documents: DataFrame, size: int = DICTIONARY_WORDS
) -> DataFrame:
    """Return the ``size`` most frequent space-delimited lowercase words across all documents."""
    return (
        documents.select(F.explode(F.split(sanitized_text(), " ")).alias("word"))
        .filter(F.col("word").rlike(rf"\A[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}\z"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .select("word")
    )


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the model features. ``dictionary`` has a ``word`` column and must fit in a broadcast."""
    letter_runs_sql = (
        f"regexp_extract_all(lower(value), '[a-z]{{{SHORTEST_WORD},}}', 0)"
    )
    substrings_sql = (
        f"regexp_extract_all(letters, '(?=(.{{{SHORTEST_WORD},{LONGEST_WORD}}}))')"
    )
    coverage = (
        findings.select("value")
        .distinct()
        .selectExpr("xxhash64(value) AS value_hash", "value")
        .selectExpr("value_hash", f"posexplode({letter_runs_sql}) AS (run, letters)")
        .selectExpr(
            "value_hash", "run", f"posexplode({substrings_sql}) AS (skip, rest)"
        )
        .selectExpr("*", f"explode(sequence({SHORTEST_WORD}, length(rest))) AS size")
        .join(F.broadcast(dictionary), F.expr("left(rest, size) = word"), "left_semi")
        .selectExpr(
            "value_hash", "run", "explode(sequence(skip, skip + size - 1)) AS place"
        )
        .groupBy("value_hash")
        .agg(F.count_distinct("run", "place").alias("covered"))
    )
    hashed = findings.withColumn("value_hash", F.xxhash64("value"))
    features = (column.alias(name) for name, column in _feature_columns().items())
    return skew_join(hashed, coverage, "value_hash", "left").select(
        *findings.columns, *features
    )


def redact_secrets(
    documents: DataFrame, findings: DataFrame, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each detected secret with ``marker``, keeping all rows and columns.

    Other texts, including nulls, are unchanged. ``n_chars``, if present, is updated on redaction.
    """
    secrets = (
        findings.filter("is_secret")
        .groupBy("key")
        .agg(F.collect_set("number").alias("hide"))
    )
    joined = documents.select(
        row_key().alias("key"),
        sanitized_text().alias("plain"),
        F.struct("*").alias("row"),
    ).join(materialize_for_join(secrets, rows=F.size("hide")), "key", "left")

    replacements = F.transform(
        F.regexp_extract_all("plain", F.lit(CANDIDATE_PATTERN), 0),
        lambda value, index: F.when(F.array_contains("hide", index), marker).otherwise(
            value
        ),
    )
    parts = F.zip_with(
        F.split("plain", CANDIDATE_PATTERN),
        replacements,
        lambda gap, value: F.concat_ws("", gap, value),
    )
    redacted = F.when(F.isnotnull("hide"), F.array_join(parts, ""))

    columns = {name: F.col("row")[name] for name in documents.columns}
    for name, updated in (
        ("text", F.col("redacted")),
        ("n_chars", F.length("redacted")),
    ):
        if name in columns:
            columns[name] = F.coalesce(updated, columns[name])
    return with_pushdown_barrier(joined, "redacted", redacted).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _feature_columns() -> dict[str, Column]:
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    return {
        "length": F.length(value),
        "transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        - 1 / F.length(value),
        "digit_transitions": matches_per_char("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "case_transitions": matches_per_char("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeated_chars": matches_per_char(r"(.)(?=\1)"),
        "digits": matches_per_char("[0-9]"),
        "capitals": matches_per_char("[A-Z]"),
        "punctuation": matches_per_char("[^a-zA-Z0-9]"),
        "provider_format": value.rlike(rf"\A(?:{'|'.join(PROVIDER_FORMATS)})\z"),
        "placeholder": value.rlike(PLACEHOLDER_PATTERN),
        "dictionary_coverage": F.coalesce("covered", F.lit(0)) / F.length(value),
        "sample_path": F.col("path").rlike(SAMPLE_PATHS),
        "settings_path": F.col("path").rlike(SETTINGS_PATHS),
        "assigned": before.rlike(rf"({_ASSIGNMENT_PATTERN}|[Bb]earer )\z"),
        "credential_nearby": F.concat_ws(" ", before, after).rlike(
            f"(?i){CREDENTIAL_NAMES}"
        ),
        "harmless_before": before.rlike(
            rf"(?i)(^|[^a-z])({HARMLESS_WORDS})[^a-z0-9]{{1,4}}\z"
        ),
        "harmless_after": after.rlike(
            rf"(?i)\A[^a-z0-9]{{1,4}}({HARMLESS_WORDS})($|[^a-z])"
        ),
    }


def _heuristic_label() -> Column:
    """Return a rule-based label for unambiguous findings, and null for all others."""
    value = F.col("value")
    has_digit = value.rlike("[0-9]")
    has_letter = value.rlike("[a-zA-Z]")
    is_uuid = value.rlike(r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")
    is_word_like = (F.col("dictionary_coverage") >= 0.6) | (
        ~has_digit & (F.col("transitions") < 0.4)
    )
    return (
        F.when(F.col("placeholder"), False)
        .when(F.col("provider_format"), True)
        .when(
            F.col("assigned"),
            F.when(has_digit & has_letter, True).when(is_word_like, False),
        )
        .when(F.col("harmless_before") | is_uuid | is_word_like | ~has_letter, False)
    )
