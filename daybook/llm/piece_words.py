"""Executor-side SentencePiece helpers: pre-tokenise texts, look up frequent words, and decode ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard

from daybook.llm.digest_array import DigestArray
from daybook.llm.piece_model import NORMAL, SPACE_MARK, PieceModel
from daybook.llm.vectors import (
    byte_lengths,
    digests,
    from_bytes,
    from_varints,
    lengths_to_offsets,
    to_bytes,
)

# Placeholder code for an out-of-dictionary word in an outline (a dictionary-encoded text).
RARE_WORD_CODE = 0


class PreTokeniser:
    """Normalises texts and splits them into words at boundaries that no piece can span."""

    def __init__(self, model: PieceModel) -> None:
        self._separable = ~model.joinable_bytes()
        self._normaliser = model.content if model.normalises else None
        self._adds_prefix = model.adds_prefix and not model.normalises

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, each occurrence's index into them, and each text's offset into the occurrences."""
        if self._normaliser:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._normaliser
            )
            texts = pa.array(
                [processor.normalize(text or "") for text in texts.to_pylist()],
                pa.string(),
            )
        prefix = b" " * self._adds_prefix
        space_mark = SPACE_MARK.encode()
        normalised = [
            prefix + text.replace(space_mark, b" ") if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join([*normalised, b" "]), np.uint8)
        offsets = lengths_to_offsets(list(map(len, normalised)))
        is_boundary = np.empty(len(data), bool)
        self._separable.take(
            np.ndarray(len(data) - 1, "<u2", data, strides=1),
            out=is_boundary[1:],
            mode="wrap",
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = from_bytes(data, word_offsets).dictionary_encode()
        return (
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )


class WordDictionary:
    """Maps the most frequent words to their piece ids.

    Codes are assigned from 1 in descending frequency order, so most occurrences take one byte.
    """

    def __init__(self, packed: tuple[bytes, bytes, bytes]) -> None:
        words, ids, offsets = map(zstandard.decompress, packed)
        self._words = DigestArray(words)
        self._ids = from_bytes(
            np.frombuffer(ids, np.uint8), np.frombuffer(offsets, np.int64)
        )

    @staticmethod
    def pack_words(words: pa.ChunkedArray) -> bytes:
        """Serialise and compress the word-to-code index. ``words`` must be sorted by descending frequency."""
        codes = np.arange(1, len(words) + 1, dtype=np.int32)
        return zstandard.compress(
            DigestArray.build(pa.table({"key": words, "code": codes}))
        )

    @staticmethod
    def pack_ids(ids: pa.ChunkedArray) -> tuple[bytes, bytes]:
        """Serialise and compress the piece ids and their offsets. ``ids`` must follow the order given to ``pack_words``."""
        ids = ids.combine_chunks()
        offsets = 4 * lengths_to_offsets(
            np.insert(ids.value_lengths().to_numpy(), RARE_WORD_CODE, 0)
        )
        return zstandard.compress(ids.flatten().to_numpy()), zstandard.compress(offsets)

    def codes(self, words: pa.Array) -> np.ndarray:
        rows = self._words.find(words, digests(words))
        return (
            self._words.rows["code"]
            .take(pa.array(rows, mask=rows < 0))
            .fill_null(RARE_WORD_CODE)
            .to_numpy()
        )

    def ids(self, outlines: pa.Array, rare_ids: pa.Array, unknown_id: int) -> pa.Array:
        """Expand each outline into piece ids, taking the ids of rare words from ``rare_ids`` in order.

        Consecutive unknown pieces within a text are collapsed into one.
        """
        codes, text_offsets = from_varints(*to_bytes(outlines))
        frequent_id_bytes, offsets = to_bytes(self._ids.take(codes))
        rare_positions = np.flatnonzero(codes == RARE_WORD_CODE)
        lengths = rare_ids.value_lengths().to_numpy()
        ids = np.insert(
            frequent_id_bytes.view(np.int32),
            np.repeat(offsets[rare_positions] // 4, lengths),
            rare_ids.flatten().to_numpy(),
        )
        bounds = (
            offsets[text_offsets] // 4
            + lengths_to_offsets(lengths)[np.searchsorted(rare_positions, text_offsets)]
        )
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1,
            bounds,
        )
        bounds = bounds - np.searchsorted(repeated_unknowns, bounds)
        return pa.ListArray.from_arrays(
            bounds, np.delete(ids, repeated_unknowns), mask=outlines.is_null()
        )


class PieceDecoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown = model.unknown_id
        starts_with_space = [
            kind == NORMAL and piece[0] == " "
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._has_prefix = np.array(starts_with_space) & model.adds_prefix

    def texts(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        text_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = np.where(ids.view(np.uint32) < len(self._surfaces), ids, self._unknown)
        data, offsets = to_bytes(self._surfaces.take(ids))
        raw_texts = from_bytes(data, offsets[text_offsets])
        # Strip the space that encoding prepended from each text's first non-empty piece.
        non_empty = byte_lengths(raw_texts) > 0
        prefix_lengths = np.zeros(len(id_lists), np.int64)
        prefix_lengths[non_empty] = self._has_prefix[
            ids[
                np.searchsorted(offsets, offsets[text_offsets[:-1][non_empty]], "right")
                - 1
            ]
        ]
        texts = [
            text[start:].decode(errors="replace")
            for text, start in zip(raw_texts.to_pylist(), prefix_lengths.tolist())
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
