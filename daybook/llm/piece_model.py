"""Parse the pieces and settings of a SentencePiece model file."""

from __future__ import annotations

import math
import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

# SentencePiece's whitespace marker, and the decoded form of an unknown piece.
SPACE_MARK, UNKNOWN_SURFACE = "▁", " ⁇ "

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

PIECE_SCHEMA = "piece string, id bigint, score double, node int, head int, first_node int, last_node int"

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces``, ``scores`` and ``kinds`` are indexed by id, and pieces use plain spaces.

    ``normalises`` says whether the model modifies a text beyond prepending a space.
    """

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool
    normalises: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        content = Path(path).read_bytes()
        entries, specs = [], {2: {}, 3: {}}
        for field_number, message in _fields(content):
            if field_number == 1:
                entries.append(dict(_fields(message)))
            elif field_number in specs:
                specs[field_number].update(_fields(message))
        trainer_spec, normaliser_spec = specs.values()
        model_type = trainer_spec.get(3, UNIGRAM)
        space_is_suffix = trainer_spec.get(24)
        character_map = normaliser_spec.get(2)
        adds_prefix = normaliser_spec.get(3, True)
        removes_extra_whitespace = normaliser_spec.get(4, True)
        kinds = [entry.get(3, NORMAL) for entry in entries]
        if (
            model_type not in (UNIGRAM, BPE)
            or space_is_suffix
            or {USER_DEFINED, UNUSED} & set(kinds)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        return cls(
            content,
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == BPE,
            adds_prefix=bool(adds_prefix),
            normalises=bool(character_map or removes_extra_whitespace),
        )

    @property
    def vocabulary(self) -> dict[str, int]:
        """Mapping from piece to id for normal pieces, the only ones that can match input text."""
        return {
            piece: index
            for index, piece in enumerate(self.pieces)
            if self.kinds[index] == NORMAL
        }

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    @property
    def first_byte_id(self) -> int | None:
        """The id of byte 0, or None if the model has no byte fallback. Byte ids are consecutive."""
        return self.kinds.index(BYTE) if BYTE in self.kinds else None

    @property
    def unknown_score(self) -> float:
        return (
            min(self.scores[index] for index in self.vocabulary.values())
            - _UNKNOWN_PENALTY
        )

    @property
    def without_normaliser(self) -> bytes:
        """The serialised model with overrides appended that disable all normalisation."""
        no_character_map = b"\x12\x00"
        no_prefix = b"\x18\x00"
        no_whitespace_removal = b"\x20\x00"
        return (
            self.content
            + b"\x1a\x06"
            + no_character_map
            + no_prefix
            + no_whitespace_removal
        )

    def piece_table(self) -> list[tuple]:
        """Return a ``PIECE_SCHEMA`` row for each piece that encoding can produce."""
        vocabulary = self.vocabulary
        scores = {piece: self.scores[index] for piece, index in vocabulary.items()}
        merges = (
            _build_merge_conditions(scores)
            if self.is_bpe
            else dict.fromkeys(vocabulary, (None,) * 4)
        )
        return [
            (piece, vocabulary.get(piece), scores.get(piece), *merge)
            for piece, merge in merges.items()
        ]

    def joinable_bytes(self) -> np.ndarray:
        """Return a mask, indexed by ``first + 256 * second``, of byte pairs that can occur within one character or piece."""
        joinable = np.zeros((256, 256), bool)
        joinable[0x80:0xC0] = True
        for first, second in {
            pair for piece in self.vocabulary for pair in pairwise(piece.encode())
        }:
            joinable[second, first] = True
        return joinable.ravel()

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        special_surfaces = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _build_merge_conditions(
    scores: dict[str, float],
) -> dict[str, tuple[int, int | None, int | None, int | None]]:
    """Map each character and BPE piece to its node id, its head's length, and the node range that may end that head.

    A piece's last merge joins a head and a tail. The merge applies if the text before the tail ends in that
    head, or in a piece that absorbed the head only in a later merge. With each piece as a child of its tail,
    ordered latest merge first, a pre-order traversal of the forest gives those pieces consecutive node ids.
    """
    heads = {
        piece: head
        for piece in sorted(scores, key=scores.get)
        if (head := _last_merge_prefix(piece, scores))
    }
    children = defaultdict(list)
    node_ids = {}
    subtree_ends = {}
    for piece, head in heads.items():
        children[tail := piece.removeprefix(head)].append(piece)
        if any(part in heads and scores[part] < scores[piece] for part in (head, tail)):
            raise ValueError(
                f"the piece {piece!r} is ranked before its own parts, which BPE training never does"
            )

    def assign_node_ids(piece: str) -> None:
        node_ids[piece] = len(node_ids)
        for child in children[piece]:
            assign_node_ids(child)
        subtree_ends[piece] = len(node_ids) - 1

    for character in sorted(set("".join(scores))):
        assign_node_ids(character)
    conditions = {piece: (node, None, None, None) for piece, node in node_ids.items()}
    for piece, head in heads.items():
        num_later_merges = bisect_left(children[head], scores[piece], key=scores.get)
        last_node = (
            subtree_ends[children[head][num_later_merges - 1]]
            if num_later_merges
            else node_ids[head]
        )
        conditions[piece] = (node_ids[piece], len(head), node_ids[head], last_node)
    return conditions


def _last_merge_prefix(piece: str, scores: dict[str, float]) -> str:
    """Return the left side of the last merge that forms ``piece``, or an empty string if merging does not produce it."""
    bounds = list(range(len(piece) + 1))
    split_index = 0
    while len(bounds) > 2:
        cost, split_index = min(
            (-scores.get(piece[a:c], -math.inf), b)
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        )
        if cost == math.inf:
            return ""
        bounds.remove(split_index)
    return piece[:split_index]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field number, value)`` pairs of a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + size]
            offset += size
