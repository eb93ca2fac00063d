"""Finding credentials in text, by their form and by their randomness. Built-in functions only.

Patterns find the well-known forms. For the rest, two character Markov models, one of random
strings and one of ordinary identifiers, are compared on every long token by log-likelihood ratio.
A scan is a single projection: no shuffle, no join.
"""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    explode,
    from_json,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    pmod,
    position,
    regexp_extract,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from demandcast.llm.corpus import hash_sample, text_or_empty
from demandcast.llm.expressions import (
    let,
    extract_matches,
    running_totals,
    map_sliding_windows,
    total,
)

# In the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Well-known forms: a value given to a telling name, a cloud access key id, a long hexadecimal key.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX_KEY = r"[0-9a-f]{32,}"

# The characters of keys. State 0 of the models stands for the start, and for any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_STATES = len(_ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """`bits[a, b]`: log2 of how much likelier b follows a in a random string than in an identifier."""

    bits: np.ndarray

    def log_ratio(self, token: Column) -> Column:
        # Parsed from one literal, which the optimizer folds into a constant array.
        table = from_json(
            lit(json.dumps(self.bits.ravel().round(3).tolist())), "array<double>"
        )
        return total(
            transform(_transition_indices(token), lambda transition: table[transition]),
            0.0,
        )


def fit_randomness(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Train both models on all labelled samples: a string `value` and the boolean `is_random`.

    Rows with a null are ignored. Without samples of both kinds the model flags nothing.
    """
    steps = samples.filter(col("is_random").isNotNull()).select(
        col("is_random").cast("int"),
        explode(_transition_indices(col("value"))).alias("transition"),
    )
    counts = np.zeros((2, _STATES, _STATES))
    for is_random, transition, count in (
        steps.groupBy("is_random", "transition").count().collect()
    ):
        counts[is_random].flat[transition] = count
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros((_STATES, _STATES)))
    counts += smoothing
    ordinary, random = np.log2(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(random - ordinary)


def samples_from_corpus(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Labelled samples for a corpus that has none, from the words of at most `max_documents` texts.

    Three words in a row, joined in a usual naming style, are an ordinary identifier of the corpus's
    own languages. Its digest, in a usual encoding of keys, is a random string.
    """
    sample = hash_sample(
        docs.select("doc_id", text_or_empty().alias("text")), max_documents
    )
    plain_words = extract_matches(
        col("text"), r"(?<![A-Za-z0-9])[A-Za-z][a-z]*+(?![A-Z0-9])"
    )
    triples = F.filter(
        map_sliding_windows(plain_words, 3, array), lambda _, at: at % 3 == 0
    )
    words = col("words")
    draw = xxhash64(words)
    snake = array_join(words, "_")
    identifiers = [
        *(array_join(words, joint) for joint in ("", "_", "-", "/")),
        array_join(transform(words, lambda word: initcap(word)), ""),
        upper(snake),
        concat(snake, pmod(draw, lit(100)).cast("string")),
    ]
    digest = md5(snake)
    base64 = translate(F.base64(unhex(digest)), "=", "")
    plain = translate(base64, "+/", "")
    keys = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(plain),
        lower(plain),
    ]
    ordinary, random = (
        array(*forms)[pmod(draw, lit(len(forms)))] for forms in (identifiers, keys)
    )
    pairs = stack(lit(2), ordinary, lit(False), random, lit(True))
    return sample.select(explode(triples).alias("words")).select(
        pairs.alias("value", "is_random")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits_per_character: float = 1.0,
) -> DataFrame:
    """Every row's `doc_id` and its `spans` of (kind, start, end), ordered by start and then kind.

    Offsets count code points from 0, and the end is exclusive. Spans of one kind never overlap. The
    model judges every token of `min_length` or more key characters that holds a letter, so a key
    of a known form may be listed as random too. A null or empty text has no spans.
    """

    def long_enough(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.log_ratio(token) > min_bits_per_character * length(token)
        )

    text = text_or_empty()
    found = (
        _find_match_spans(text, "assign", _ASSIGNMENT, long_enough),
        _find_match_spans(text, "access", _ACCESS_KEY),
        _find_match_spans(text, "hex", _HEX_KEY),
        _find_match_spans(
            text, MODEL_KIND, rf"[A-Za-z0-9+/_-]{{{min_length},}}", looks_random
        ),
    )
    spans = transform(
        sort_array(concat(*found)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] = isnotnull,
) -> Column:
    """The accepted matches, located by adding up the lengths of all matches and of the gaps before them."""
    rank = (*PATTERN_KINDS, MODEL_KIND).index(kind)

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(rank),
            "kind": lit(kind),
            "end": end,
        }
        return when(
            accept(match),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        ends = running_totals(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(found) > 0, array_compact(zip_with(found, ends, span))
        ).otherwise(array())

    return let(extract_matches(text, pattern), locate)


def _transition_indices(token: Column) -> Column:
    """Each step from one character to the next, as a position in the flattened table."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(_ALPHABET))
    )
    return map_sliding_windows(
        concat(array(lit(0)), states), 2, lambda before, after: before * _STATES + after
    )
