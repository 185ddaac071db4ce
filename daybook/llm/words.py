"""Vectorised word tokenisation for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from daybook.llm.vectors import (
    digests,
    from_bytes,
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


class TokenisedTexts:
    """The words of a batch of texts, indexed consecutively. Null texts have no words.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts. Text ``i`` has
    ``counts[i]`` words, starting at word index ``first[i]``.
    """

    def __init__(
        self, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> None:
        data, self.text_offsets = to_bytes(texts)
        self._data = data
        self._spelled = data.tobytes().translate(translation) + b" " * 8
        in_word = np.frombuffer(self._spelled, np.uint8, len(data)) != 32
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return the normalised words as binary strings."""
        normalised = np.frombuffer(self._spelled, np.uint8)
        return from_bytes(
            normalised[normalised != 32], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word, vectorised eight bytes at a time. Words over 32 bytes are hashed individually."""
        chunks = np.ndarray(len(self._data), "<i8", self._spelled, strides=1)
        lengths = self.ends - self.starts
        hashes = hash_pairs(
            lengths, chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            next_chunks = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = hash_pairs(hashes[pending], next_chunks)
            pending = pending[remaining > 8]
        long_words = [
            self._spelled[start:end]
            for start, end in zip(self.starts[pending], self.ends[pending])
        ]
        hashes[pending] = digests(pa.array(long_words, pa.large_binary()))
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of each sliding window of ``width`` words, in text order, and the count per text.

        A text with at least one word but fewer than ``width`` produces a single window.
        """
        pad_offsets = np.arange(len(self.counts)) * width
        padded = np.zeros(len(self.starts) + (len(self.counts) + 1) * width, np.int64)
        padded[concat_ranges(self.first[:-1] + pad_offsets, self.counts)] = (
            self.hashes()
        )
        rolling_hashes = np.zeros(len(padded) - width, np.int64)
        for shift in range(width):
            rolling_hashes *= 0x2545F4914F6CDD1D
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            hash_pairs(
                rolling_hashes[concat_ranges(self.first[:-1] + pad_offsets, counts)],
                width,
            ),
            counts,
        )

    def character_spans(self, text_index: int, spans: np.ndarray) -> np.ndarray:
        """Convert half-open word spans within one text to (start, end) code point offsets in the original text."""
        start = self.text_offsets[text_index]
        first_word = self.first[text_index]
        continuations = np.flatnonzero(
            self._data[start : self.text_offsets[text_index + 1]] & 0xC0 == 0x80
        )
        offsets = (
            np.column_stack(
                [
                    self.starts[first_word + spans[:, 0]],
                    self.ends[first_word + spans[:, 1] - 1],
                ]
            )
            - start
        )
        return offsets - np.searchsorted(continuations, offsets)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (start, end) spans and return them sorted. Requires at least one span."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    max_ends = np.maximum.accumulate(spans[:, 1])
    is_new_span = np.concatenate([[True], spans[1:, 0] > max_ends[:-1]])
    return np.column_stack([spans[is_new_span, 0], max_ends[np.roll(is_new_span, -1)]])
