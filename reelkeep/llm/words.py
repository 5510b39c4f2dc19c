"""Tokenize batches of text into flat arrays to avoid allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkeep.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_string_array,
    mix64,
    concat_ranges,
    to_string_array,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NON_ASCII_SYMBOLS = r"[^\x00-\x7f\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. ``data`` holds all words in UTF-8, each followed by one space.

    Word ``i`` starts at byte ``starts[i]``, and text ``t`` starts at word ``bounds[t]``. Both
    arrays include a trailing end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = _WHITE_SPACE) -> WordBatch:
        """Split texts on ``separators`` (ASCII whitespace by default) without normalizing."""
        raw, offsets = from_string_array(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        is_extra_space = data == _SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        data = data[~is_extra_space]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
        return cls(data, starts, np.searchsorted(starts, offsets))

    @classmethod
    def plain(cls, texts: pa.Array, also: str = "") -> WordBatch:
        """Split into lowercase words of Unicode letters, digits and ASCII characters in ``also``."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " "
        )
        word_chars = string.ascii_letters + string.digits + also
        return cls.split(
            normalized,
            bytes(code for code in range(128) if chr(code) not in word_chars),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return to_string_array(
            self.data[self.data != _SPACE], self.starts - np.arange(len(self) + 1)
        )

    def joined(self, span_starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each span of one or more words as space-separated bytes."""
        data = self.data.tobytes()
        byte_starts = self.starts[span_starts]
        byte_ends = self.starts[span_starts + lengths]
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), (byte_ends - 1).tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks) + lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        chunk_sizes = np.minimum(lengths[word_idx] - chunk_offsets, 8)
        chunk_hashes = mix64(
            uint64_view[starts[word_idx] + chunk_offsets] & _LOW_BYTE_MASKS[chunk_sizes]
        )
        chunk_hashes = mix64(chunk_hashes + chunk_offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
        return mix64(hashes)


class RollingHashes:
    """Polynomial rolling hashes of arbitrary word spans, each computed from two prefix sums."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        count = len(word_hashes)
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(count, inverse))

    def of(self, span_starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit hash of each span that depends only on the span's words."""
        sums = self._sums[span_starts + lengths] - self._sums[span_starts]
        return (sums * self._unshift[span_starts]).view(np.int64)
