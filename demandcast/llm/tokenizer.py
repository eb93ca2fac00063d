"""Batched byte-level BPE tokenization using a published rank file."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from demandcast.llm.text_batches import (
    TextBatch,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
)

# Pre-tokenization regex that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# BPE merging is quadratic in the length of an unbroken run, so longer runs are encoded in chunks.
MAX_RUN_BYTES = 2**14
# Number of pieces expanded to token ids at a time. Limits memory, as expansion takes eight bytes per id.
_BLOCK = 2**16

# Lookup table of bytes that never start a UTF-8 whitespace character. A space before one always starts a token.
_NON_WHITESPACE_BYTES = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks. The id after the highest rank is the end-of-document and padding token."""

    ranks: dict[bytes, int]

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """Load a `.tiktoken` file, defaulting to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> str:
        return "<u2" if self.end_id < 2**16 else "<u4"


class Tokenizer:
    """Lossless BPE tokenizer that encodes each distinct word in a batch only once."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = vocabulary.end_id
        self.id_type = vocabulary.id_type
        self._token_bytes = np.zeros(self.end_id, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        pieces, piece_offsets = _dictionary_encode_pieces(texts)
        encoded = self._encode_pieces(TextBatch.of(pieces.dictionary))
        indices = pieces.indices.to_numpy()
        offsets = lengths_to_offsets(
            segment_sums(
                np.diff(encoded.offsets).astype(np.int32)[indices], piece_offsets
            )
        )
        blocks = np.array_split(indices, len(indices) // _BLOCK + 1)
        ids = np.concatenate(
            [encoded.take(block).values.to_numpy() for block in blocks]
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_pieces(self, pieces: TextBatch) -> pa.LargeListArray:
        """Encode consecutive pieces that start at token boundaries in one call, then split the ids by byte length."""
        run_ends = pieces.bounds[~_word_start_mask(pieces)[pieces.bounds]]
        runs = (
            pieces.data[start:end].tobytes().decode()
            for start, end in pairwise([0, *run_ends])
        )
        ids = np.concatenate(
            [np.array(self.encoding.encode_ordinary(run), self.id_type) for run in runs]
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), pieces.bounds, side="right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _word_start_mask(texts: TextBatch) -> np.ndarray:
    """Mark spaces followed by non-whitespace in the same text, with one entry per byte plus the end offset."""
    is_word_start = np.append(texts.data == ord(" "), False)
    is_word_start[:-2] &= texts.translated(_NON_WHITESPACE_BYTES).view(bool)[1:]
    is_word_start[texts.bounds - 1] = False
    return is_word_start


def _dictionary_encode_pieces(
    texts: TextBatch,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at `_split_offsets` and return the dictionary-encoded pieces and each text's offsets into them."""
    offsets = _split_offsets(texts)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, texts.data))],
    )
    return pieces.dictionary_encode(), np.searchsorted(offsets, texts.bounds)


def _split_offsets(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets of independently encodable pieces: texts, words and chunks of oversized runs."""
    is_boundary = _word_start_mask(texts)
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(offsets) > MAX_RUN_BYTES)
    split_counts = (offsets[oversized + 1] - offsets[oversized] - 1) // MAX_RUN_BYTES
    forced_offsets = np.repeat(offsets[oversized], split_counts) + MAX_RUN_BYTES * (
        segment_positions(split_counts) + 1
    )
    while (is_continuation_byte := texts.data[forced_offsets] >> 6 == 0b10).any():
        forced_offsets -= is_continuation_byte
    return np.insert(offsets, np.searchsorted(offsets, forced_offsets), forced_offsets)
