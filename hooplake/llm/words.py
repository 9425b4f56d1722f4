"""Split batches of texts into words and compute 64-bit fingerprints of words and n-grams.

Words are delimited by ASCII whitespace (space, and tab through carriage return). A null text has no words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hooplake.llm.arrays import Lists, sizes_to_offsets, mix64, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 48
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """Word `j` is `data[starts[j]:ends[j]]` in UTF-8, and text `i` spans the words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, split_at_punctuation: bool = False) -> "Words":
        delimited_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        offsets = sizes_to_offsets(pc.binary_length(delimited_texts).to_numpy())
        # Pad the buffer so that an 8-byte read at any position in a word stays in bounds.
        data = b"".join(
            [
                b" ",
                memoryview(delimited_texts.buffers()[2] or b"")[: offsets[-1]],
                b" " * 8,
            ]
        )
        if split_at_punctuation:
            data = data.translate(_PUNCTUATION_TO_SPACE)
        byte_values = np.frombuffer(data, np.uint8)
        is_word_byte = (byte_values != 0x20) & (
            (byte_values < 0x09) | (byte_values > 0x0D)
        )
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_boundaries[::2] + 1
        return cls(
            data,
            starts,
            word_boundaries[1::2] + 1,
            np.searchsorted(starts, offsets, "right"),
        )

    def fingerprints(self) -> Lists:
        """Return the word fingerprints of each text, in order."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.view(np.uint64) * np.uint64(_HASH_BASE))
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            blocks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ blocks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return Lists(hashes, self.bounds)

    def passages(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[bytes]:
        """Return the text spanned by each pair of word indices in `first_indices` and `last_indices`, inclusive."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[first_indices].tolist(), self.ends[last_indices].tolist()
            )
        ]


def lowered_words(texts: pa.Array) -> Lists:
    """Return the word fingerprints of each text after ASCII lowercasing."""
    return Words.of(pc.ascii_lower(texts)).fingerprints()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def ngrams(words: Lists, n: int, *, short_as_one: bool = False) -> Lists:
    """Return the n-gram fingerprints of each text in order, using a rolling hash whose cost is independent of `n`.

    A text with fewer than `n` words has no n-grams. With `short_as_one`, it counts as one n-gram unless it is empty.
    """
    word_counts = words.sizes
    total_words = len(words.values)
    ngram_counts = np.maximum(
        word_counts - n + 1, np.minimum(word_counts, 1) if short_as_one else 0
    )
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    stops = starts + (
        np.repeat(np.minimum(word_counts, n), ngram_counts) if short_as_one else n
    )
    prefix_sums = np.zeros(total_words + 1, np.uint64)
    np.cumsum(words.values * _powers(_HASH_BASE, total_words), out=prefix_sums[1:])
    hashes = (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), total_words
    )[starts]
    return Lists(mix64(hashes), sizes_to_offsets(ngram_counts))
