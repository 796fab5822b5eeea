"""Parse the vocabulary and normaliser from a SentencePiece ``.model`` file."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# SentencePiece's whitespace marker. Parsed pieces and normalised texts use a plain space instead.
_SPACE_MARK = "▁"
_UNIGRAM, _BPE = 1, 2
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# Protobuf field numbers to parse, by message type.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normaliser", 5: "denormaliser"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {3: "model_type", 24: "space_as_suffix", 44: "unknown_surface"}
_NORMALISER_FIELDS = {2: "rules", 3: "add_prefix", 4: "squeeze_spaces"}


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


class Normaliser:
    """A deterministic transducer that normalises text to the vocabulary's alphabet.

    ``rules`` holds the rewrite rules as a precompiled double-array trie, followed by their
    replacement strings.
    """

    def __init__(
        self, rules: bytes = b"", add_prefix: int = 1, squeeze_spaces: int = 1
    ) -> None:
        self.add_prefix = bool(add_prefix)
        self.squeeze_spaces = bool(squeeze_spaces)
        trie_end = 4 + int.from_bytes(rules[:4], "little")
        self._trie = array("I", rules[4:trie_end])
        self._outputs = rules[trie_end:]

    def __call__(self, text: bytes) -> bytes:
        text = sanitize_utf8(text)
        if self._trie:
            words = text.split(b" ")
            rewritten = {word: self._rewrite(word) for word in set(words)}
            text = b" ".join(map(rewritten.get, words))
        if self.squeeze_spaces:
            text = b" ".join(filter(None, text.split(b" ")))
        text = text.replace(_SPACE_MARK.encode(), b" ")
        if self.squeeze_spaces:
            text = text.rstrip(b" ")
        return b" " + text if text and self.add_prefix else text

    def _rewrite(self, word: bytes) -> bytes:
        parts, pos = [], 0
        while pos < len(word):
            replacement, pos = self._longest_rule(word, pos)
            parts.append(replacement)
        return b"".join(parts)

    def _longest_rule(self, word: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end position of the longest match at ``start``.

        If no rule matches, the byte at ``start`` is passed through unchanged.
        """

        def child_offset(unit: int) -> int:
            return unit >> 10 << (8 if unit & 0x200 else 0)

        longest_match = (word[start : start + 1], start + 1)
        node = child_offset(self._trie[0])
        for pos in range(start, len(word)):
            unit = self._trie[node ^ word[pos]]
            if unit & 0x800000FF != word[pos]:
                break
            node ^= word[pos] ^ child_offset(unit)
            if unit & 0x100:
                offset = self._trie[node] & 0x7FFFFFFF
                longest_match = (
                    self._outputs[offset : self._outputs.index(0, offset)],
                    pos + 1,
                )
        return longest_match


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. Scores are unigram log probabilities unless ``is_bpe``."""

    pieces: list[Piece]
    normaliser: Normaliser
    is_bpe: bool
    unknown_surface: bytes


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE or unigram model, raising ``ValueError`` if it uses unsupported features."""
    model_fields = _parse_message(content, _MODEL_FIELDS)
    trainer = _parse_message(model_fields.get("trainer", b""), _TRAINER_FIELDS)
    pieces = [
        _parse_piece(**_parse_message(value, _PIECE_FIELDS))
        for number, value in _fields(content)
        if _MODEL_FIELDS.get(number) == "piece"
    ]
    piece_types = {piece.kind for piece in pieces}
    model_type = trainer.get("model_type", _UNIGRAM)
    unsupported = {
        "no piece for unknown text": PieceType.UNKNOWN not in piece_types,
        "a type other than BPE or unigram": model_type not in (_UNIGRAM, _BPE),
        "merges through unused pieces": model_type == _BPE
        and PieceType.UNUSED in piece_types,
        "spaces as suffixes": trainer.get("space_as_suffix"),
        "a denormaliser": _parse_message(
            model_fields.get("denormaliser", b""), _NORMALISER_FIELDS
        ).get("rules"),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot use a model with {' and '.join(found)}")
    return PieceModel(
        pieces,
        Normaliser(
            **_parse_message(model_fields.get("normaliser", b""), _NORMALISER_FIELDS)
        ),
        model_type == _BPE,
        trainer.get("unknown_surface", " ⁇ ".encode()),
    )


def sanitize_utf8(data: bytes) -> bytes:
    """Replace each invalid UTF-8 byte in ``data`` with U+FFFD."""
    try:
        data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "�", data.decode(errors="surrogateescape")
        ).encode()
    return data


def _parse_piece(
    text: bytes, score: bytes = bytes(4), kind: int = PieceType.NORMAL
) -> Piece:
    return Piece(
        text.decode().replace(_SPACE_MARK, " "),
        *struct.unpack("<f", score),
        PieceType(kind),
    )


def _parse_message(content: bytes, names: dict[int, str]) -> dict:
    return {
        names[number]: value for number, value in _fields(content) if number in names
    }


def _fields(content: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while content[pos] & 0x80:
            value, shift, pos = (
                value | (content[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | content[pos - 1] << shift

    while pos < len(content):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield number, content[pos : pos + length]
            pos += length
