"""Score documents by their likelihood under language models trained on the corpus.

Both models lowercase A-Z and train on every row where the `training` condition is true,
including duplicates. A null or empty text consists of only the end-of-text marker.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from demandcast.llm.context_tree import MAX_DEPTH, SPLIT_DEPTH, byte_grams, code_lengths
from demandcast.llm.corpus import select_keyed_texts
from demandcast.llm.key_counts import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from demandcast.llm.text_batches import TextBatch
from demandcast.session import materialize

_END_TOKEN = 0


def context_tree_scores(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's `document`, `log10_probability` and `bits_per_byte` under context-tree weighting.

    Contexts cover the previous `depth` bytes, and the end-of-text marker counts as a byte.
    Without training data, each byte costs 8 bits.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"contexts have between {SPLIT_DEPTH} and {MAX_DEPTH} bytes")

    def extract_ngrams(chunk: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        return byte_grams(chunk.lower_ascii(), depth)

    texts = _texts_with_training_flag(docs, training)
    bit_costs = materialize(
        code_lengths(materialize(count_keys(texts, extract_ngrams)), depth)
    )
    return sum_over_keys(texts, extract_ngrams, bit_costs, max_broadcast).select(
        "document",
        (-math.log10(2) * col("bits")).alias("log10_probability"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def unigram_scores(
    docs: DataFrame, training: Column, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each row's `document` and `base_score`, its log10 probability under a unigram baseline.

    Uses add-one smoothing. Tokens are whitespace-separated words, compared by hash, plus one
    end-of-text marker. `n_tokens` is the row's token count, `n_known` is how many of those were
    seen in training, and `train_tokens` is the total number of training tokens.
    """
    texts = _texts_with_training_flag(docs, training)
    train_count = col("n_train")
    counts = materialize(count_keys(texts, _hash_tokens))
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    value_cols = log10(train_count + 1).alias("log_count"), (train_count > 0).cast(
        "double"
    ).alias("known")
    return sum_over_keys(
        texts, _hash_tokens, counts.select("key", "n_all", *value_cols), max_broadcast
    ).select(
        "document",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count") - col("n_keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _texts_with_training_flag(docs: DataFrame, training: Column) -> DataFrame:
    return select_keyed_texts(docs, coalesce(training, lit(False)).alias("training"))


def _hash_tokens(chunk: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    lowercased = chunk.lower_ascii()
    starts, ends, offsets = lowercased.words()
    word_hashes = (lowercased.hashes(starts, ends) >> 2).view(np.int64)
    return np.insert(word_hashes, offsets[1:], _END_TOKEN), offsets + np.arange(
        len(offsets)
    )
