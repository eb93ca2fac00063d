"""Quality filtering by weak supervision. Rows are handled by built-in functions only.

Each rule votes good or bad, or abstains. Expectation-maximisation learns from their agreement how
often each is right on good and on bad documents (Dawid and Skene, 1979), without any labels. A
document is judged by its posterior probability of being good, so one stray rule does not sink it.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.corpus import select_keyed_texts, exclude_documents
from demandcast.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    map_sliding_windows,
    total,
)
from demandcast.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8
# Bounds the table of vote patterns that is collected: at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Signals that count the matches of a pattern.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_mark_runs": r"[!?#*$%&|<>=~^]{2,}",
    "n_letterless_words": r"\s[^\s\p{L}]++(?!\S)",
    "n_function_words": r"\s\p{L}{1,3}+(?!\S)",
    "n_sentences": r"[.?!](?<=\p{L}.)(?!\S)",
}


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions over the columns of `text_signals`. It abstains where neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "shouting", "n_capital_runs < 0.1 * n_words", "n_capital_runs > 0.4 * n_words"
    ),
    Rule("mark_runs", "n_mark_runs < 0.02 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule(
        "letters",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.25 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words > 0.1 * n_words",
        "n_function_words + 1 < 0.04 * n_words",
    ),
    Rule("sentences", "40 * n_sentences > n_words", "60 * (n_sentences + 1) < n_words"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
        "word_chars > 12 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 3 * sqrt(n_words)",
        "n_distinct_words + 2 < 2 * sqrt(n_words)",
    ),
    Rule("stutter", "n_stutters < 0.05 * n_words", "n_stutters > 0.25 * n_words"),
    Rule(
        "repeated_passages",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 1 AND n_dup_lines = 0",
        "n_dup_lines > 1 + 0.3 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy when it votes on either kind."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The prior, and what each rule's good and bad vote adds. No vote counts against itself."""
        for_good = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        for_bad = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            for_good.clip(min=0),
            for_bad.clip(max=0),
        )

    def posterior(self, votes: Column) -> Column:
        prior, for_good, for_bad = self.log_odds()
        evidence = (
            when(votes[rule] == GOOD, good).when(votes[rule] == BAD, bad).otherwise(0.0)
            for rule, (good, bad) in enumerate(zip(for_good.tolist(), for_bad.tolist()))
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Every row's `text_signals` and `votes`, its `p_good`, and whether it is `kept`.

    A document with fewer than `min_words` words, such as a null or empty text, or with more than
    `max_repeat_percent` of them in repeated passages, is `base_failed` and goes whatever the rules
    say. Any other is kept from `min_probability` up. Every row, repeats included, shapes the model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    voted = materialize(text_signals(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    patterns = sorted(voted.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    model = fit_label_model(votes, np.array([count for _, count in patterns]))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    judged = voted.withColumns(
        {"base_failed": failed, "p_good": model.posterior(col("votes"))}
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def filter_by_quality(docs: DataFrame, **settings) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, **settings).filter(~col("kept"))
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Expectation-maximisation on the distinct vote patterns and their numbers of documents.

    The starting beliefs also weigh in as ten documents, which keeps a small or spotless corpus from
    being split into two arbitrary classes.
    """
    belief = LabelModel(
        0.8, np.full(votes.shape[1], 0.97), np.full(votes.shape[1], 0.5)
    )
    weight = 10
    says_good = votes == GOOD
    says_bad = votes == BAD
    speaks = votes != ABSTAIN
    model, previous = belief, np.inf
    for _ in range(max_steps):
        prior, for_good, for_bad = model.log_odds()
        posterior = 1 / (
            1 + np.exp(-(prior + says_good @ for_good + says_bad @ for_bad))
        )
        if np.all(np.abs(posterior - previous) < 1e-9):
            break
        good = counts * posterior
        bad = counts * (1 - posterior)
        previous = posterior
        model = LabelModel(
            (good.sum() + weight * belief.good_share) / (counts.sum() + weight),
            (good @ says_good + weight * belief.accuracy_on_good)
            / (good @ speaks + weight),
            (bad @ says_bad + weight * belief.accuracy_on_bad)
            / (bad @ speaks + weight),
        )
    return model


def text_signals(docs: DataFrame) -> DataFrame:
    """Every row's `document` key, `doc_id` and the counts that rules look at; all 0 without text.

    `n_lines` counts lines with a word, and `n_dup_lines` those equal to an earlier one.
    `n_repeat_words` counts the words inside any run of eight that the text has twice or more,
    and `n_stutters` those equal to the word before.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = select_keyed_texts(docs).withColumns(
        {
            "words": extract_matches(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(
            array_remove(map_sliding_windows(words, 2, operator.eq), False)
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            map_sliding_windows(words, REPEAT_WINDOW, xxhash64),
            _count_words_in_repeated_windows,
        ),
    } | {
        name: count_matches(text, pattern) for name, pattern in _SIGNAL_PATTERNS.items()
    }
    counts = (signal.cast("long").alias(name) for name, signal in signals.items())
    return parts.select("document", "document.doc_id", *counts)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """How many words the windows cover whose hash is not unique. Sorting brings equal ones together."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (window["hash"] == get(ranked, at - 1)["hash"]) | (
                window["hash"] == get(ranked, at + 1)["hash"]
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        full = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts, lambda start, at: least(get(starts, at + 1) - start, full)
            )
        )

    ranked = sort_array(
        transform(
            windows, lambda hashed, at: struct(hashed.alias("hash"), at.alias("start"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(has_repeats, let(let(ranked, repeated_starts), covered)).otherwise(0)
