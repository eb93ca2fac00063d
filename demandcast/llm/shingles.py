"""Hashed word shingle sets and a corpus-wide ordering that sorts rare shingles first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.text_batches import TextBatch, iter_text_chunks, splitmix64_finalize

_LENGTH_BITS = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRIPES = 256


def shingle_sets(texts: TextBatch, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer words has one shingle, and a text with no words has none. The high bits encode
    length so that long shingles sort first, because long words tend to be rare.
    """
    lowered = texts.lower_ascii()
    starts, ends, bounds = lowered.words()
    pad_idx = np.repeat(bounds[1:], width - 1)
    word_hashes = np.insert(lowered.hashes(starts, ends), pad_idx, 0)
    word_lengths = np.insert(ends - starts, pad_idx, 0)
    n_windows = len(word_hashes) - (width - 1)
    window_hashes = np.zeros(n_windows, np.uint64)
    window_lengths = np.zeros(n_windows, np.int64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _MULTIPLIER + word_hashes[shift : shift + n_windows]
        )
        window_lengths += word_lengths[shift : shift + n_windows]
    length_prefix = (2**_LENGTH_BITS - 1 - window_lengths).clip(min=0).astype(np.uint64)
    shingles = (
        length_prefix << (64 - _LENGTH_BITS)
        | splitmix64_finalize(window_hashes) >> _LENGTH_BITS
    )

    n_words = np.diff(bounds)
    offsets = bounds[:-1] + (width - 1) * np.arange(len(n_words))
    sizes = np.maximum(n_words - (width - 1), n_words > 0)
    return [
        _sorted_unique(shingles[offset : offset + size])
        for offset, size in zip(offsets.tolist(), sizes.tolist())
    ]


def compute_frequency_levels(
    texts: DataFrame, width: int, n_counters: int
) -> np.ndarray:
    """Return `n_counters` frequency levels indexed by `counter_index`: 0 for rare, plus 1 per doubling.

    All corpus shingles are counted in a fixed-size sketch. A level measures how far a count exceeds the
    collision noise. It may overestimate a shingle's frequency, which costs time but never misses a match.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.uint32)
        for _, chunk in iter_text_chunks(batches):
            np.add.at(
                counts,
                counter_index(np.concatenate(shingle_sets(chunk, width)), n_counters),
                np.uint32(1),
            )
        if counts.any():
            stripes = [stripe.tobytes() for stripe in np.array_split(counts, _STRIPES)]
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(part, np.uint32)
            for batch in batches
            for part in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            {
                "stripe": [key[0].as_py()],
                "counts": [sum(partial_counts, np.uint64(0)).tobytes()],
            }
        )

    schema = "stripe bigint, counts binary"
    stripes = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .groupBy("stripe")
        .applyInArrow(sum_counts, schema)
        .collect()
    )
    if not stripes:
        return np.zeros(n_counters, np.uint8)
    counts = np.frombuffer(b"".join(part for _, part in sorted(stripes)), np.uint64)
    noise_floor = np.median(counts)
    excess = (counts - noise_floor) / (5 * np.sqrt(noise_floor + 1))
    return np.log2(2 * excess.clip(min=0.5)).astype(np.uint8)


def counter_index(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each shingle to a counter using its low bits. `n_counters` must be a power of two."""
    return (shingles & np.uint64(n_counters - 1)).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
