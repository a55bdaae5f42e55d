"""Encode documents as SentencePiece token IDs and decode IDs back to text.

The IDs match the SentencePiece library's output but are computed by the streaming search in
`viterbi`. Unigram and BPE models are supported, with or without byte fallback. If a model has
character or whitespace normalization rules, the library applies them before the search. Unsupported
settings raise an error that lists them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from parcelstar.executors import ship_library
from parcelstar.llm.tokenizer import TokenizerFile, WordByWord
from parcelstar.llm.viterbi import StreamingViterbi
from parcelstar.llm.workers import kept_while_used, map_texts

SPACE_MARK = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP, _ADD_PREFIX, _TRIM_SPACES = 2, 3, 4


def encode_documents(docs: DataFrame, model: TokenizerFile) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens`, and `round_trip` for each row, without a shuffle.

    `round_trip` is true if the IDs decode to the original text. It is false for invalid UTF-8, for
    U+2581 (which SentencePiece treats as a space), and for anything the model normalizes away or
    has no piece for. Null or empty text produces no IDs and decodes to an empty string.
    """

    def encode_and_verify(texts: list[bytes]) -> pa.StructArray:
        ids = _load_codec(model).encode(texts)
        round_trip = [
            decoded == text
            for decoded, text in zip(_load_codec(model).decode(ids), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(round_trip)], ["ids", "round_trip"]
        )

    _load_codec(model)  # Fail fast on an unsupported model, before any task starts.
    encoded_type = "struct<ids: array<int>, round_trip: boolean>"
    encoded = map_texts(encode_and_verify, encoded_type, "text", uses=model)
    n_tokens = F.size("coded.ids").cast("long").alias("n_tokens")
    encoded_df = docs.select("doc_id", encoded.alias("coded"))
    return encoded_df.select("doc_id", "coded.ids", n_tokens, "coded.round_trip")


def decode_token_ids(ids: Column | str, model: TokenizerFile) -> Column:
    """Decode an array of token IDs to text, returning null for a null array.

    Control and null IDs are skipped, invalid UTF-8 bytes become U+FFFD, and out-of-vocabulary IDs
    decode as the model's unknown piece.
    """
    ship_library(SparkSession.active().sparkContext)

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            text.decode(errors="replace")
            for text in _load_codec(model).decode(id_lists)
        )
        return pa.array(list(texts), pa.string(), mask=np.array(id_lists.is_null()))

    return arrow_udf(decode, "string")(ids)


class SentencePieceCodec:
    """Encoder and decoder built from a serialized SentencePiece model."""

    def __init__(self, content: bytes):
        model_fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        _validate_model_support(set(piece_types), trainer_spec)
        self._unknown = piece_types.index(_UNKNOWN)
        self._has_byte_fallback = trainer_spec.get(_BYTE_FALLBACK, False)
        self._prefix = b" " if normalizer_spec.get(_ADD_PREFIX, True) else b""
        needs_normalization = normalizer_spec.get(
            _CHARACTER_MAP
        ) or normalizer_spec.get(_TRIM_SPACES, True)
        self._rules = (
            SentencePieceProcessor(model_proto=content) if needs_normalization else None
        )

        ids = {}
        scores = {}
        byte_ids = [self._unknown] * 256
        surfaces = []
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, piece_types)):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            if piece_type == _NORMAL:
                ids[text] = piece_id
                scores[text] = struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            else:
                surfaces.append(" ⁇ ".encode() if piece_type == _UNKNOWN else b"")
        self._surfaces = pa.array([*surfaces, " ⁇ ".encode()], pa.large_binary())
        self._search = StreamingViterbi(
            ids, scores, byte_ids, trainer_spec.get(_MODEL_TYPE) == _BPE
        )
        self._encode = WordByWord(self._word_starts, self._encode_words)
        # If two characters are never adjacent in a piece, every segmentation splits between them.
        self._stay_apart = np.ones((256, 256), bool)
        self._stay_apart[:, 0x80:0xC0] = False
        for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self._stay_apart[pair] = False

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        space_mark = SPACE_MARK.encode()
        ids = self._encode(
            [self._normalised(text).replace(space_mark, b" ") for text in texts]
        )
        return (
            ids
            if self._has_byte_fallback
            else _collapse_unknown_runs(self._unknown, ids)
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[bytes]:
        """Decode each list of token IDs to UTF-8 bytes."""
        for ids in id_lists:
            token_ids = (
                ids.values.drop_null().to_numpy() if ids.is_valid else np.zeros(0, int)
            )
            # Cast to unsigned so negative IDs are also out of range and clip to the last (unknown) entry.
            parts = self._surfaces.take(
                token_ids.astype(np.uint32).clip(max=len(self._surfaces) - 1)
            )
            text = bytes(parts.buffers()[2] or b"")[: parts.total_values_length]
            yield text.removeprefix(self._prefix)

    def _normalised(self, text: bytes) -> bytes:
        if self._rules is None:
            return text and self._prefix + text
        return self._rules.normalize(text.decode(errors="replace")).encode()

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        return self._stay_apart.take(
            np.roll(content, 1).astype(np.uint16) << 8 | content
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        return [b"".join(self._search.encode(word.decode())) for word in words]


@kept_while_used
def _load_codec(model: TokenizerFile) -> SentencePieceCodec:
    if model.is_json:
        raise ValueError("A SentencePiece model is a .model file")
    return SentencePieceCodec(model.content.value)


def _collapse_unknown_runs(unknown_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive `unknown_id` tokens within each list into a single token."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.append((ids != unknown_id) | (np.roll(ids, 1) != unknown_id), True)
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(keep_indices, offsets), pa.int32()), ids[keep_indices]
    )


def _validate_model_support(piece_types: set[int], trainer_spec: dict) -> None:
    checks = {
        "a model_type other than unigram or BPE": trainer_spec.get(
            _MODEL_TYPE, _UNIGRAM
        )
        > _BPE,
        "no unknown piece": _UNKNOWN not in piece_types,
        "treat_whitespace_as_suffix": trainer_spec.get(_SPACE_AS_SUFFIX),
        "user-defined or unused pieces": piece_types
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if errors := [description for description, failed in checks.items() if failed]:
        raise ValueError(f"Can't encode with a model that has {', '.join(errors)}")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
