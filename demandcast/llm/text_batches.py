"""Arrow text batches as flat NumPy byte arrays, chunked to bound per-task memory usage."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from demandcast.llm.expressions import WHITESPACE

CHUNK_BYTES = 2**20

# Lookup tables marking which byte values are word characters.
NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in a contiguous buffer: text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBatch:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return TextBatch(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lower_ascii(self) -> TextBatch:
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def words(
        self, word_bytes: bytes = NON_WHITESPACE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of all words, and each text's bounds in those arrays."""
        in_word = self.translated(word_bytes).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty span, reading it in 8-byte blocks."""
        n_blocks = (ends - starts + 7) // 8
        block_starts = np.repeat(starts, n_blocks) + 8 * segment_positions(n_blocks)
        remaining = np.repeat(ends, n_blocks) - block_starts
        blocks = (
            sliding_uint64(self.data)[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return segment_sums(
            splitmix64_finalize(
                blocks ^ splitmix64_finalize(remaining.astype(np.uint64))
            ),
            lengths_to_offsets(n_blocks),
        )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield chunks of whole rows with up to roughly `chunk_bytes` of `text`, unless one text is longer."""
    for batch in filter(len, batches):
        bounds = TextBatch.of(batch["text"]).bounds
        split_points = np.linspace(
            0, bounds[-1], bounds[-1] // chunk_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*np.searchsorted(bounds, split_points), len(batch)])
        ):
            rows = batch.slice(start, end - start)
            yield rows, TextBatch.of(rows["text"])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets: 0 followed by the cumulative sums."""
    return np.insert(np.cumsum(lengths), 0, 0)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its segment, given the segment lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    values = values.astype(np.int64) if values.dtype == bool else values
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums
