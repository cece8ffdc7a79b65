"""Batch tokenisation with a cache, so that each distinct word is tokenised only once."""

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendloom.llm.batches import build_binary_array, get_data_and_offsets

MAX_CACHE_BYTES = 48 << 20
_PARTS_PER_CALL = 500

# Options that make the matching of a special token depend on the surrounding text.
_CONTEXT_SENSITIVE_OPTIONS = ("lstrip", "rstrip", "single_word")

# Byte classes. The last is the UTF-8 lead byte of a non-ASCII character that cannot be whitespace.
_OTHER, _WHITE_SPACE, _ALPHANUMERIC, _PUNCTUATION, _VISIBLE_LEAD = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\r")] = _WHITE_SPACE
_BYTE_CLASSES[list((ascii_letters + digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE_LEAD


class BatchTokeniser:
    """Encodes texts to the same ids as a ``tokenizers`` definition with ``add_special_tokens=False``.

    Byte-level BPE never merges across certain boundaries, so texts are split there and each part's ids are cached.
    Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_are_safe = _is_plain_byte_level(json.loads(definition))
        self._markers = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = pa.schema(
            {"part": pa.large_binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text into them."""
        data, text_offsets = get_data_and_offsets(texts)
        is_split = (
            _find_safe_split_points(data, self._markers)
            if self._cuts_are_safe
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        parts = build_binary_array(data, split_points).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(parts.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        hits = self._cache.filter(pc.is_in(self._cache["part"], parts))
        misses = parts.filter(pc.invert(pc.is_in(parts, hits["part"].combine_chunks())))
        new_entries = pa.table(
            [misses, pa.array(self._tokenised(misses), pa.list_(pa.uint32()))],
            schema=hits.schema,
        )
        lookup = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._cache = (
            pa.concat_tables([self._cache, new_entries])
            if self._cache.nbytes < MAX_CACHE_BYTES
            else lookup
        )
        return (
            lookup["ids"]
            .take(pc.index_in(parts, lookup["part"].combine_chunks()))
            .combine_chunks()
        )

    def _tokenised(self, parts: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(parts), _PARTS_PER_CALL):
            batch = parts[start : start + _PARTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            strings = [part.decode(errors="replace") for part in batch]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            )


@lru_cache(maxsize=1)
def worker_tokeniser(definition: str) -> BatchTokeniser:
    """Return the tokeniser, and therefore the cache, shared by all tasks in a Python worker.

    Tokenizer parallelism is disabled because Spark already runs one worker per core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchTokeniser(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token[option]
            for token in definition.get("added_tokens", [])
            for option in _CONTEXT_SENSITIVE_OPTIONS
        )
    )


def _find_safe_split_points(
    data: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where the byte-level pre-tokenizer splits in any context."""
    content = data.tobytes()
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (prev_class == _ALPHANUMERIC) & (next_class == _PUNCTUATION)
    is_split[1:-1] |= (prev_class > _WHITE_SPACE) & (next_class == _WHITE_SPACE)
    is_split[:-2] |= (data[:-1] == ord(" ")) & (next_class > _WHITE_SPACE)
    # Never split inside or just before a special token: it terminates the preceding text, including its whitespace.
    for token in special_tokens:
        start = -1
        while (start := content.find(token, start + 1)) >= 0:
            is_split[max(start - 1, 0) : start + len(token)] = False
    return is_split
