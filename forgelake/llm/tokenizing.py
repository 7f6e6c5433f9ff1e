"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgelake.llm.arrays import lengths_to_offsets, concat_ranges
from forgelake.llm.text import RaggedArray, between, is_space, to_utf8_bytes

# The cache is cleared once it exceeds this many pieces or token ids.
_CACHED_PIECES = 450_000
_CACHED_IDS = 4_000_000
_PIECES_PER_CALL = 64


class CachingTokenizer:
    """Produce the same ids as ``tokenizers`` does for whole texts, without special tokens, but several times faster.

    Byte-level BPE never merges across a boundary where whitespace follows a printable character. Texts are split at
    these boundaries, and only uncached pieces are encoded. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so the library's thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts_at_spaces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._known = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        if not self._cuts_at_spaces:
            return self._call_library(texts.fill_null("").to_pylist())
        if len(self._pieces) > _CACHED_PIECES or len(self._known.values) > _CACHED_IDS:
            self._forget()

        data, offsets = to_utf8_bytes(texts)
        is_boundary = np.append(is_space(data), True) & _follows_printable_char(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._number(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._known.offsets[cache_indices]
        lengths = (self._known.offsets[cache_indices + 1] - starts)[piece_indices]
        ids = self._known.values[concat_ranges(starts[piece_indices], lengths)]
        return RaggedArray(
            ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )

    def _number(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses.

        Pieces that can be concatenated without changing their token ids are encoded together. The resulting ids are
        split back into pieces using each token's byte length.
        """
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().astype(np.int64)
        )
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])

        data, offsets = to_utf8_bytes(new_pieces)
        can_concat = (np.append(is_space(data), False) & _follows_printable_char(data))[
            offsets
        ]
        can_concat[::_PIECES_PER_CALL] = False
        chunk_offsets = offsets[~can_concat].tolist()
        raw = data.tobytes()
        ids = self._call_library(
            [
                raw[start:end].decode()
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ]
        ).values
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        cached_ids, cached_offsets = self._known
        self._known = RaggedArray(
            np.append(cached_ids, ids),
            np.append(cached_offsets, len(cached_ids) + ends),
        )
        return cache_indices

    def _call_library(self, texts: list[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets([len(row) for row in ids]),
        )


def _follows_printable_char(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries preceded by printable ASCII or a character from U+00C0 to U+07FF."""
    mask = np.append(False, between(data, 0x21, 0x7E))
    mask[2:] |= between(data[:-1], 0xC3, 0xDF)
    return mask


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
