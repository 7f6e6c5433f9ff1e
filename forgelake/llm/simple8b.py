"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids, with escapes and independent blocks.

The top 4 bits of each 64-bit word are a selector that determines how the other 60 are divided into equal-width slots,
with the first value in the lowest bits. A slot stores ``id + 1``. Zero is the escape code for a large id, which is
stored in a separate array so that it does not widen the neighbouring slots. No word spans two blocks of ``BLOCK_IDS``
ids, and each block's word and escape offsets are recorded, so any range can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forgelake.llm.arrays import lengths_to_offsets, group_indices_by_key

# Values per word and bits per value for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 480
FIRST_ESCAPED_ID = (1 << 15) - 1

_SELECTOR_SHIFT = np.uint64(60)


class PackedIds(NamedTuple):
    """Encoded ids. ``escapes`` stores ``id - FIRST_ESCAPED_ID`` for each escaped id; the offsets are per block."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


# Serialized dtype of each :class:`PackedIds` field.
LAYOUT = {
    "words": "<u8",
    "escapes": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
}


def encode(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    escape_positions = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    values = ids.astype(np.uint16) + np.uint16(1)
    values[escape_positions] = 0
    block_starts = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    selectors = _densest_selectors(values)
    starts = _word_starts(selectors, block_starts)
    words = selectors[starts].astype(np.uint64) << _SELECTOR_SHIFT
    for selector, word_idx in group_indices_by_key(selectors[starts]):
        positions = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][positions].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_idx] |= payload
    escapes = ids[escape_positions] - FIRST_ESCAPED_ID
    return PackedIds(
        words,
        escapes,
        np.searchsorted(starts, block_starts),
        np.searchsorted(escape_positions, block_starts),
    )


def decode(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint32)
    for selector, word_idx in group_indices_by_key(selectors):
        payload = words[word_idx]
        positions = offsets[word_idx]
        width = np.uint64(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[slot:][positions] = payload & (
                (np.uint64(1) << width) - np.uint64(1)
            )
            payload >>= width
    ids = values - np.uint32(1)
    ids[values == 0] = (
        packed.escapes[
            packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
        ]
        + FIRST_ESCAPED_ID
    )
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    num_blocks = -(-len(values) // BLOCK_IDS)
    sentinel = np.iinfo(np.uint16).max
    padded = np.full(num_blocks * BLOCK_IDS, sentinel, np.uint16)
    padded[: len(values)] = values
    rolling_max = padded.reshape(num_blocks, BLOCK_IDS)
    window = 1
    selectors = np.full(rolling_max.shape, len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        rolling_max = np.maximum(
            rolling_max[:, : window - count], rolling_max[:, count - window :]
        )
        window = count
        fits = rolling_max < min(1 << width, sentinel)
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the start position of each word, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    position = block_starts[:-1]
    end = block_starts[1:]
    while len(position):
        is_start[position] = True
        position = position + COUNTS[selectors[position]]
        in_bounds = position < end
        position = position[in_bounds]
        end = end[in_bounds]
    return np.flatnonzero(is_start)
