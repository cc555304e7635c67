"""Quality filtering by weak supervision.

Heuristic rules vote for a text, against it, or abstain. Their accuracies are not configured:
expectation-maximisation estimates them from the rules' agreement over the whole corpus (Dawid and
Skene, 1979). Texts are then filtered on their posterior probability of being good, so one
unreliable rule can be outvoted, whereas requiring every rule to pass would drop the text.

Signals, votes and posteriors are computed in Spark SQL, and texts are read once and never shuffled.
Fitting needs only a count per vote pattern, of which there are at most ``3 ** MAX_RULES``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_pushdown_barrier
from kerbflow.llm.corpus import select_texts
from kerbflow.workspace import stage

MAX_RULES = 12
REPEAT_WINDOW_WORDS = 5

# The prior assumes that most texts are good and that rules are better than chance. It has a
# pseudo-count of PRIOR_WEIGHT texts, and prevents label switching on a small or uniform corpus.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY = (0.95, 0.6)
PRIOR_WEIGHT = 10.0


class Rule(NamedTuple):
    """SQL predicates on the signals for voting bad or good. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule(
        "word_length",
        "word_length NOT BETWEEN 2 AND 15",
        "word_length BETWEEN 3 AND 10",
    ),
    Rule("symbols", "n_symbols > 0.25 * n_words", "n_symbols < 0.05 * n_words"),
    Rule("noise", "noise_chars > 0.2 * word_chars", "noise_chars < 0.05 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule(
        "letterless_words",
        "n_letterless > 0.3 * n_words",
        "n_letterless < 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    Rule(
        "sentences",
        "sentence_words NOT BETWEEN 2.5 AND 100",
        "sentence_words BETWEEN 5 AND 40",
    ),
    Rule(
        "duplicate_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule("repeats", "n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.1 * n_words"),
    # Vocabulary size in prose grows roughly as a power of text length (Heaps' law).
    Rule(
        "vocabulary",
        "n_distinct < pow(n_words, 0.65)",
        "n_distinct > pow(n_words, 0.75)",
    ),
)

_WHITE_SPACE = r" \t\n\x0B\f\r"
# Letters, optionally joined by hyphens or apostrophes and surrounded by ordinary punctuation.
_PLAIN_WORD_PATTERN = (
    r""" [("'\p{Pi}¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"\p{Pf}]?[.,;:!?]?[)"'\p{Pf}]?(?= )"""
)
_NON_ALPHA_WORD_PATTERN = r" [^ \p{L}]++(?= )"


class LabelModel(NamedTuple):
    """The fraction of good texts, and each rule's accuracy on good and on bad texts."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and each rule's positive and negative weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self) -> Column:
        """Return the probability that a text is good, given its ``votes``."""
        prior, pos_weights, neg_weights = self.evidence()
        log_odds = F.lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            vote = F.col("votes")[rule.name]
            log_odds += (
                F.when(vote > 0, pos_weight).when(vote < 0, neg_weight).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each document's signals, ``votes`` (1, -1 or 0) and ``quality``, and the fitted model.

    A text without words has signals of zero. Duplicate rows are included when fitting.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    votes = (
        F.expr(
            f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
        ).alias(rule.name)
        for rule in rules
    )
    votes_df = stage(compute_text_signals(documents)).withColumn(
        "votes", F.struct(*votes)
    )
    model = fit_label_model(votes_df, rules)
    return votes_df.withColumn("quality", model.posterior()), model


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Compute the whole-text statistics used by the rules. Words are split on ASCII whitespace."""
    words = F.array_remove(F.split("text", f"[{_WHITE_SPACE}]"), "")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
    )
    df = with_pushdown_barrier(select_texts(documents), "words", words)
    df = with_pushdown_barrier(df, "lines", lines)
    df = with_pushdown_barrier(df, "spaced", F.expr("concat_ws(' ', '', words, '')"))
    # Prose is mostly plain words, so removing them first makes most patterns cheap to count.
    df = with_pushdown_barrier(
        df, "odd", F.regexp_replace("spaced", _PLAIN_WORD_PATTERN, "")
    )
    df = _with_repeat_starts(df.drop("text"))

    def count_matches(pattern: str, column: str = "odd") -> Column:
        return F.regexp_count(column, F.lit(pattern))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("spaced") - F.size("words") - 1,
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(f"""aggregate(
                transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW_WORDS})),
                0, (total, words) -> total + words)"""),
        "n_lines": F.size("lines"),
        "n_distinct": F.size(F.array_distinct("words")),
        "noise_chars": F.length(F.regexp_replace("odd", r"[\p{L}\p{M} ]+", "")),
        "n_capitals": count_matches(r"\p{Lu}", "spaced"),
        "n_plain_words": F.size("words") + 1 - count_matches(" "),
        "n_letterless": count_matches(_NON_ALPHA_WORD_PATTERN),
        "n_sentences": count_matches(r"[.!?] ", "spaced"),
    }
    return df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    ).selectExpr(
        "*",
        "try_divide(word_chars, n_words) AS word_length",
        "n_words / greatest(n_sentences, 1) AS sentence_words",
    )


def fit_label_model(
    votes_df: DataFrame,
    rules: Sequence[Rule],
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Estimate the rules' accuracies from all rows' ``votes`` using expectation-maximisation."""
    pattern_rows = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_rows]).reshape(
        len(pattern_rows), len(rules)
    )
    counts = np.array([count for _, count in pattern_rows], float)
    is_positive = (patterns > 0).astype(float)
    is_negative = (patterns < 0).astype(float)
    has_voted = is_positive + is_negative

    def estimate_rate(successes, trials, prior_rate):
        return (successes + PRIOR_WEIGHT * prior_rate) / (trials + PRIOR_WEIGHT)

    good_counts = bad_counts = np.zeros(len(counts))
    for _ in range(max_iterations):
        accuracy_on_good = estimate_rate(
            good_counts @ is_positive, good_counts @ has_voted, PRIOR_ACCURACY[0]
        )
        accuracy_on_bad = estimate_rate(
            bad_counts @ is_negative, bad_counts @ has_voted, PRIOR_ACCURACY[1]
        )
        good_share = estimate_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), PRIOR_GOOD_FRACTION
        )
        # A rule that seems worse than chance is ignored, not inverted.
        model = LabelModel(
            rules,
            good_share,
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )

        prior, pos_weights, neg_weights = model.evidence()
        expected_good = counts / (
            1 + np.exp(-prior - is_positive @ pos_weights - is_negative @ neg_weights)
        )
        if np.all(np.abs(expected_good - good_counts) <= tolerance * counts):
            break
        good_counts = expected_good
        bad_counts = counts - expected_good
    return model


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``: the sorted positions of word n-grams that occur more than once in the text.

    Sorting integers that pack an n-gram's hash and position finds candidate duplicates cheaply.
    Only those candidates are then sorted by their text, which rules out hash collisions.
    """

    def ngram_sql(start: str) -> str:
        return ", ".join(
            f"words[{start} + {offset}]" for offset in range(REPEAT_WINDOW_WORDS)
        )

    def duplicates_sql(column: str, match_template: str) -> str:
        matches_prev, matches_next = (
            match_template.format("item", f"get({column}, i {sign} 1)") for sign in "-+"
        )
        return f"filter({column}, (item, i) -> {matches_prev} OR {matches_next})"

    last_start = f"size(words) - {REPEAT_WINDOW_WORDS}"
    hash_matches = duplicates_sql("hashed", "({} ^ {}) >> 32 = 0")
    steps = {
        "hashed": f"""transform(IF({last_start} > 0, sequence(0, {last_start}), array()),
            i -> (bigint(hash({ngram_sql("i")})) << 32) | i)""",
        "suspects": f"""transform(transform({hash_matches}, item -> int(item & {2**32 - 1})),
            i -> struct(concat_ws(' ', {ngram_sql("i")}) AS text, i AS start))""",
        "starts": duplicates_sql("suspects", "{}.text = {}.text") + ".start",
    }
    for name, expression in steps.items():
        df = with_pushdown_barrier(df, "unsorted", F.expr(expression))
        df = with_pushdown_barrier(df, name, F.sort_array("unsorted")).drop("unsorted")
    return df
