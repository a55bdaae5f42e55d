"""Load tokenizer files and encode text to token ids, caching the ids of repeated words."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from parcelstar.llm.workers import kept_while_used

Encoder = Callable[[Sequence[bytes]], pa.ListArray]

# Limits for the per-worker word cache, which uses about 150 bytes per entry.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40
WORDS_PER_CALL = 512

_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers `.json` or SentencePiece `.model` file, broadcast to all executors.

    `version` is a digest of the file content and the version of the library that loads it.
    """

    version: str
    is_json: bool
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Load a local tokenizer file. A bare file name is resolved against `$TOKENIZER_DIR`."""
        if not path.endswith((".json", ".model")):
            raise ValueError(
                f"A tokenizer file must end in .json or .model, unlike {path}"
            )
        if not os.path.dirname(path):
            path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        with open(path, "rb") as file:
            content = file.read()
        library = tokenizers if path.endswith(".json") else sentencepiece
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        version = hashlib.sha256(library_version + content).hexdigest()
        return cls(
            version, library is tokenizers, spark.sparkContext.broadcast(content)
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the library's token ids, without truncation, padding or added special tokens."""
        return _load_library_encoder(self)(texts)


class WordByWord:
    """An encoder that splits texts into words and caches their token ids, as most words repeat.

    `find_word_starts` takes a byte array and returns a mask of the positions where splitting does
    not change the token ids. `encode_words` encodes uncached words as packed 32-bit ids.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[bytes]], list[bytes]],
    ):
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        texts = [text.decode(errors="replace").encode() for text in texts]
        joined = b"".join(texts)
        text_offsets = _compute_offsets(texts)
        is_boundary = np.append(
            self._word_starts(np.frombuffer(joined, np.uint8)), True
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = _unpack_id_lists(self._ids_of(distinct_words)).take(words.indices)
        token_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        results = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indexes = cache_misses[start : start + WORDS_PER_CALL]
            encoded = self._encode_words([words[index] for index in batch_indexes])
            for index, ids in zip(batch_indexes, encoded, strict=True):
                results[index] = ids
                if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = ids
        return results


def _unpack_id_lists(packed: Sequence[bytes]) -> pa.ListArray:
    """Convert byte strings of packed 32-bit ids to an Arrow list array."""
    ids = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(
        pa.array(_compute_offsets(packed) // 4, pa.int32()), ids
    )


def _compute_offsets(parts: Sequence[bytes]) -> np.ndarray:
    return np.concatenate(
        [[0], np.fromiter(map(len, parts), np.int64, len(parts)).cumsum()]
    )


def _byte_level_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex splits regardless of wider context.

    These are before a space not preceded by whitespace, between a letter and punctuation, and after
    a single line feed. Non-ASCII whitespace is either two bytes starting with 0xC2 or three bytes
    starting with 0xE1 to 0xE3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), content])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.logical_or.reduce(
        [content == byte for byte in _PUNCTUATION.encode()]
    )
    return (
        follows_non_whitespace & (content == 0x20)
        | is_letter[2:-1] & is_punctuation
        | (prev2 > 0x20) & (prev2 < 0x80) & (prev1 == 0x0A) & is_letter[3:]
    )


@kept_while_used
def _load_library_encoder(file: TokenizerFile) -> Encoder:
    if not file.is_json:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.content.value)
        return _make_batch_encoder(model.encode)
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_plain_byte_level(json.loads(file.content.value)):
        return _make_batch_encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[bytes]) -> list[bytes]:
        # One long string is cheaper to encode than many short ones, so concatenate words that the
        # pre-tokenizer will split again.
        runs = groupby(
            map(bytes.decode, words), lambda w: w[0] == " " and not w[-1].isspace()
        )
        parts = [
            part
            for can_join, run in runs
            for part in (["".join(run)] if can_join else run)
        ]
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = np.array(tokenizer.encode_batch_fast([parts], **options)[0].ids, np.int32)
        offsets = 4 * np.searchsorted(
            token_lengths[ids].cumsum(), _compute_offsets(words), side="right"
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    return WordByWord(_byte_level_starts, encode_words)


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_batch(texts: Sequence[bytes]) -> pa.ListArray:
        ids = [encode(text.decode(errors="replace")) for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    return encode_batch


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether `_byte_level_starts` applies and each token character is one input byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens", [])
    added_text = "".join(token["content"] for token in added)
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and added_text.isascii()
        and set(added_text).isdisjoint(f" \n{_PUNCTUATION}")
    )
