"""Vectorized word splitting and hashing over the UTF-8 bytes of text batches, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import (
    GOLDEN_GAMMA,
    find_run_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Texts are processed in slices of about this size to bound task memory regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length values per text, with those of text ``i`` stored in ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges of words. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = find_run_offsets(byte_offsets // max_bytes)
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def to_utf8_bytes(texts: pa.Array, prefix: bytes = b"") -> RaggedArray:
    """Return the bytes of each text with ``prefix`` prepended. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(
        pa.scalar(prefix, binary.type), binary, pa.scalar(b"", binary.type)
    )
    offsets = (
        np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
        if len(joined)
        else np.zeros(1, np.int64)
    )
    return RaggedArray(
        np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def between(data: np.ndarray, lower: int, upper: int) -> np.ndarray:
    """Return a mask of the bytes between ``lower`` and ``upper``, inclusive."""
    return data - np.uint8(lower) <= np.uint8(upper - lower)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | between(data, 0x09, 0x0D)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (between(data, ord("A"), ord("Z")).view(np.uint8) * np.uint8(0x20))


def find_spans(mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, which must be false at the first byte of each text."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts = np.ascontiguousarray(edges[::2])
    return Spans(starts, edges[1::2] - starts, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(chunks) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Hash each string with the same hash function used for the words of a text."""
    data, offsets = to_utf8_bytes(pa.array(list(strings), pa.string()))
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_utf8_bytes(texts, b" ")
    return np.diff(find_spans(~is_space(data), offsets).offsets)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text after splitting on ASCII whitespace and lowercasing ASCII letters."""
    data, offsets = to_utf8_bytes(texts, b" ")
    words = find_spans(~is_space(data), offsets)
    return RaggedArray(
        hash_spans(lower_ascii(data), words.starts, words.lengths), words.offsets
    )


class Terms(NamedTuple):
    """Words without punctuation, as ``spans`` into the original (``written``) and lowercased (``folded``) bytes."""

    written: np.ndarray
    folded: np.ndarray
    spans: Spans

    def hashes(self) -> np.ndarray:
        """Return the hash of each lowercased term."""
        return hash_spans(self.folded, self.spans.starts, self.spans.lengths)


def split_terms(texts: pa.Array) -> Terms:
    """Split texts on whitespace and on ASCII, Latin-1 and general punctuation. ``1,250.5`` stays one term.

    ASCII and Latin-1 letters are case-folded. Other scripts are left unchanged.
    """
    data, offsets = to_utf8_bytes(texts, b" ")
    folded = lower_ascii(data)
    accented = np.flatnonzero(data == 0xC3) + 1
    folded[accented[between(data[accented], 0x80, 0x9E)]] |= 0x20

    is_digit = between(data, ord("0"), ord("9"))
    in_term = is_digit | between(folded, ord("a"), ord("z")) | (data >= 0x80)
    in_term[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    latin1_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data[general_punct + 1] <= 0x82]
    in_term[latin1_punct[:, None] + np.arange(2)] = False
    in_term[general_punct[:, None] + np.arange(3)] = False
    return Terms(data, folded, find_spans(in_term, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = hashes.copy()
    for step in range(1, width):
        windows ^= windows >> np.uint64(29)
        windows *= GOLDEN_GAMMA
        windows += padded[step : step + len(hashes)]
    return mix64(windows)
