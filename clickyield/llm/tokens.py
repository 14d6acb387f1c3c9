"""Tokenize text with `tokenizers`, packing the ids into binary as little-endian 32-bit integers.

The library spends most of its time re-encoding words it has already seen. For tokenizers that
provably never merge across whitespace or from a letter into punctuation, texts are split at those
boundaries, and each Python worker caches the token ids of the fragments. Other tokenizers receive
whole texts. Either way the ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickyield.llm.batches import (
    binary_array,
    sizes_to_offsets,
    map_texts,
    to_bytes_and_offsets,
)
from clickyield.llm.fragment_cache import LOOKUP_FRAGMENTS, FragmentCache
from clickyield.llm.words import WHITESPACE

TOKEN_ID_DTYPE = np.dtype("<u4")
FRAGMENT_CACHE_CAPACITY = 2_000_000

_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_GET_ID = attrgetter("id")

# Tokenizer pipeline steps that treat a fragment the same in isolation as within the whole text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_BYTE_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], CachingEncoder]:
    """Return a getter for the per-worker encoder, which is created lazily and reused across tasks.

    The file is read on the driver and broadcast, so executors do not need access to it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> CachingEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"]

    return get_encoder


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids` (terminated by `end_id`) and `n_tokens`.

    Null or empty text yields only `end_id`. Truncation and padding are disabled.
    """
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts, end_id)
        return binary_array(
            ids.astype(TOKEN_ID_DTYPE, copy=False), offsets * TOKEN_ID_DTYPE.itemsize
        )

    encoded = documents.select(
        "doc_id", map_texts("text", encode, "binary").alias("ids")
    )
    return encoded.withColumn("n_tokens", token_count("ids"))


def token_count(ids: Column | str) -> Column:
    return F.floor(F.length(ids) / TOKEN_ID_DTYPE.itemsize)


class CachingEncoder:
    """A tokenizer that caches the token ids of up to `capacity` short fragments."""

    def __init__(self, definition: str, capacity: int = FRAGMENT_CACHE_CAPACITY):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(definition)
        self._may_end, self._may_start = _build_split_tables(config)
        self._spelling = (
            _spelling(self._tokenizer) if _supports_fragment_caching(config) else None
        )
        self._cache = FragmentCache(self._fragment_ids, capacity)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_points = self._cuts(data, text_offsets)
        chunks = [
            split_points[i : i + LOOKUP_FRAGMENTS + 1]
            for i in range(0, len(split_points), LOOKUP_FRAGMENTS)
        ]
        ids, counts = map(
            np.concatenate, zip(*(self._cache.ids_of(data, chunk) for chunk in chunks))
        )
        offsets = sizes_to_offsets(counts)[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _fragment_ids(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize fragments. Plain words go directly to the model, which is three times as fast."""
        is_word = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & bool(self._spelling)
        texts = fragments.to_numpy(zero_copy_only=False)
        normalized_words = (word.translate(self._spelling) for word in texts[is_word])
        other_encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts[~is_word]
        )

        counts = np.empty(len(texts), np.int64)
        word_ids, counts[is_word] = _flatten_ids(
            map(_GET_ID, self._merge(word)) for word in normalized_words
        )
        other_ids, counts[~is_word] = _flatten_ids(
            encoding.ids for encoding in other_encodings
        )
        ids = np.empty(counts.sum(), np.uint32)
        is_word_token = np.repeat(is_word, counts)
        ids[is_word_token], ids[~is_word_token] = word_ids, other_ids
        return ids, counts

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        end_flags = np.frombuffer(raw.translate(self._may_end), np.uint8)
        start_flags = np.frombuffer(raw.translate(self._may_start), np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = end_flags[:-1] & start_flags[1:]
        # Non-ASCII whitespace starts with these lead bytes, and whitespace runs must not be split.
        is_split[2:] &= data[:-1] != 0xC2
        is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        # A single newline between a word and a letter becomes its own fragment.
        is_split[1:-1] |= (
            is_split[:-2]
            & (data[:-1] == ord("\n"))
            & (end_flags[1:] >= _BEFORE_PUNCTUATION)
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


def _flatten_ids(sequences: Iterable[Iterable[int]]) -> tuple[list[int], np.ndarray]:
    """Return all token ids as a flat list, along with the length of each sequence."""
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return ids, np.diff(offsets)


def _spelling(tokenizer: Tokenizer) -> list[str]:
    """Build a translation table from Latin-1 characters to their normalized, pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return [
        "".join(piece for piece, _ in pre_tokenize(normalize(chr(code))))
        for code in range(256)
    ]


def _build_split_tables(definition: dict) -> tuple[bytes, bytes]:
    """Build flag tables by byte value. A split is safe between two bytes whose flags share a bit."""
    end_flags, start_flags = np.zeros((2, 256), np.uint8)
    if _supports_fragment_caching(definition):
        reserved_chars = "".join(
            token["content"] for token in definition["added_tokens"]
        )
        end_flags[ord("!") :] = _BEFORE_SPACE
        end_flags[list(string.ascii_letters.encode())] |= _BEFORE_PUNCTUATION
        start_flags[list(WHITESPACE.encode())] = _BEFORE_SPACE
        start_flags[list(map(ord, set(string.punctuation) - set(reserved_chars)))] = (
            _BEFORE_PUNCTUATION
        )
    return end_flags.tobytes(), start_flags.tobytes()


def _supports_fragment_caching(definition: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        component = definition.get(name)
        steps = component.get(sequence_key, [component]) if component else []
        return [
            {key: step[key] for key in step if key != "trim_offsets"} for step in steps
        ]

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        content = token["content"]
        return not (
            is_context_sensitive or content.isalpha() or any(map(str.isspace, content))
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers")
        in (_BYTE_LEVEL_PRE_TOKENIZERS, _SPLIT_BYTE_LEVEL_PRE_TOKENIZERS)
        and all(map(is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )
