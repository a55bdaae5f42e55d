"""Test streaming Viterbi against the SentencePiece library and brute-force segmentation."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import cycle, islice, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from parcelstar.llm import queries
from parcelstar.llm.corpus import SENTENCEPIECE_MODEL
from parcelstar.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_token_ids,
    encode_documents,
)
from parcelstar.llm.tokenizer import TokenizerFile
from parcelstar.llm.viterbi import StreamingViterbi
from parcelstar.operators.relational import create_small_dataframe
from tests.llm.corpora import to_multiset, odd_rows, sample_rows, tokenizer_path

FRAGMENTS = [
    *"   \n\r\t=-.aeinst01▁é漢👍\0\u3000",
    "the",
    "ing",
    "tion",
    "<s>",
    " " * 9,
    "=" * 7,
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def model(spark) -> TokenizerFile:
    return TokenizerFile.load(spark, SENTENCEPIECE_MODEL)


def segment_unigram(scores: dict[str, float], text: str) -> list[str]:
    pieces = list(scores)
    viterbi = StreamingViterbi(
        {p: n for n, p in enumerate(pieces)}, scores, [], merges=False
    )
    return [
        pieces[piece_id]
        for piece_id in np.frombuffer(b"".join(viterbi.encode(text)), np.int32)
    ]


def iter_segmentations(text: str, pieces: dict[str, float]) -> Iterator[list[str]]:
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest] for rest in iter_segmentations(text[len(piece) :], pieces)
        )


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_synthetic_model(
    model_type: int, byte_fallback: bool = False, rule: str = "identity"
) -> bytes:
    """Serialize a model with random pieces. Scores are multiples of 1/8, so sums and ties are exact."""
    rng = Random(0)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("▁afi", repeat=size)
    ]
    pieces = [
        ("<s>", 3),
        ("<unk>", 2),
        *((t, 1) for t in [*"▁afi", *rng.sample(multichar_pieces, 120)]),
    ]
    pieces += [(f"<0x{byte:02X}>", 6) for byte in range(256) if byte_fallback]
    piece_fields = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, -rng.randrange(8, 60) / 8)
            + encode_protobuf_field(3, piece_type),
        )
        for text, piece_type in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=rule != "identity",
    )
    trainer_spec = encode_protobuf_field(
        2,
        encode_protobuf_field(3, model_type) + encode_protobuf_field(35, byte_fallback),
    )
    return b"".join([*piece_fields, trainer_spec, normalizer.serialized_model_proto()])


def test_unigram_segmentation_maximizes_score():
    rng = Random(0)
    multichar_pieces = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    for _ in range(200):
        scores = {
            piece: -rng.uniform(1, 6)
            for piece in ["a", "b", *rng.sample(multichar_pieces, 8)]
        }
        text = "".join(rng.choices("ab", k=rng.randrange(15)))
        segmentation = segment_unigram(scores, text)
        best_score = max(
            sum(map(scores.get, candidate))
            for candidate in iter_segmentations(text, scores)
        )
        assert "".join(segmentation) == text and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score)


def test_selects_best_path_after_long_divergence():
    scores = {"a": -9.0, "b": -1.0, "aa": -1.0, "ba": -1.0}
    assert segment_unigram(scores, "b" + "a" * 20_000) == ["b", *["aa"] * 10_000]
    assert segment_unigram(scores, "b" + "a" * 20_001) == ["ba", *["aa"] * 10_000]


def test_emits_ids_within_one_piece_on_unbounded_input():
    scores = {"a": -2.0, "b": -2.0, "c": -2.0, "abc": -1.0}
    consumed = []
    viterbi = StreamingViterbi(
        {p: n for n, p in enumerate(scores)}, scores, [], merges=False
    )
    stream = (consumed.append(letter) or letter for letter in cycle("abc"))
    first_ids = np.frombuffer(b"".join(islice(viterbi.encode(stream), 50)), np.int32)
    assert first_ids.tolist() == [3] * 50
    assert len(consumed) == 150


def test_edge_case_texts_match_library_ids_and_decode_correctly(library):
    rng = Random(0)
    codec = SentencePieceCodec(Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes())
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)]
    texts += [letter * size for letter in " =a" for size in range(70)]
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == library.encode(texts)
    assert [text.decode() for text in codec.decode(ids)] == [
        t.replace("▁", " ") for t in texts
    ]


def test_sample_corpus_ids_match_library(spark, sample, library):
    expected = {row.doc_id: library.encode(row.text) for row in sample_rows(sample)}
    report = queries.sentence_piece_ids(spark, sample).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in report} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in report
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, model, library):
    report = encode_documents(odd_docs, model).withColumn(
        "text", decode_token_ids("ids", model)
    )
    actual = [
        (row.doc_id, row.text, row.round_trip, *row.ids) for row in report.collect()
    ]
    texts = [(row.doc_id, row.text or "") for row in odd_rows()]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, True, *library.encode(text)) for doc_id, text in texts
    )
    assert encode_documents(no_docs, model).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    id_lists = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [word_id, 0],
        [word_id, 10**6],
        [word_id, 3 + 0xFF],
    ]
    ids_df = create_small_dataframe(spark, zip(id_lists), "ids array<int>")
    texts = [
        text for (text,) in ids_df.select(decode_token_ids("ids", model)).collect()
    ]
    assert texts == [None, "", "word word", "word ⁇ ", "word ⁇ ", "word\ufffd"]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc_cf"])
def test_all_model_configurations_match_library(model_type, byte_fallback, rule):
    model_proto = build_synthetic_model(model_type, byte_fallback, rule)
    rng = Random(0)
    codec = SentencePieceCodec(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aaffii  \t\nAﬁｆx漢", k=size % 60)) for size in range(600)
    ]
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == library.encode(texts)
    decoded = [library.decode(token_ids) for token_ids in ids.to_pylist()]
    assert [text.decode() for text in codec.decode(ids)] == decoded
    assert codec.encode([b"", b""]).to_pylist() == [[], []]


def test_rejects_unsupported_model():
    with pytest.raises(ValueError, match="no unknown piece"):
        SentencePieceCodec(b"")
    with pytest.raises(ValueError, match="model_type"):
        SentencePieceCodec(build_synthetic_model(model_type=3))
