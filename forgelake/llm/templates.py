"""Convert texts to templates with typed placeholders for numbers, names and units, and extract sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    lengths_to_offsets,
    to_list_array,
)
from forgelake.llm.text import hash_strings, split_terms, window_hashes

LITERAL, NUMBER, NAME, UNIT = range(4)

# Numbers written as words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half""".split()

# Units of length, mass, volume, time, currency and other measures. Each also matches with a trailing "s".
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup pint quart second sec
    minute min hour hr day week month year cent dollar euro yen rupee percent degree mph kph watt volt""".split()

# Words that commonly start sentences and questions. They are not treated as names when capitalized.
SENTENCE_STARTERS = """a an the this that these those each every all some both i you he she it we they his her its our their my
    your there here if when while after before since because and but or so then now how what which who why where in on
    at by for from to of with as is are was were do does did can will would find calculate compute determine solve let
    suppose given assume""".split()

WINDOW_SCHEMA = "position bigint, templated boolean, window bigint, slots array<bigint>, literals array<bigint>"

_TERM_KINDS = {
    **dict.fromkeys(SENTENCE_STARTERS, LITERAL),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **{unit + suffix: UNIT for unit in UNITS for suffix in ("", "s")},
}
_LISTED, _LISTED_KINDS = map(
    np.array, zip(*sorted(zip(hash_strings(_TERM_KINDS), _TERM_KINDS.values())))
)


class Templates(NamedTuple):
    """A tokenized batch of texts: the hash of each lowercased term, its kind, and each text's start offset."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def canonicalize(texts: pa.Array) -> Templates:
    """Tokenize each text and classify its terms as literals, numbers, names or units.

    A number starts with a digit or is in ``NUMBER_WORDS``. A unit is a ``UNITS`` term directly after a number. A name
    is any other term that starts with an uppercase letter but does not end with one, excluding ``SENTENCE_STARTERS``.
    """
    terms = split_terms(texts)
    (starts, lengths, offsets), values = terms.spans, terms.hashes()
    first_bytes = terms.written[starts]
    is_upper = terms.written != terms.folded
    kinds = np.zeros(len(values), np.uint8)
    kinds[
        is_upper[starts + (first_bytes == 0xC3)] & ~is_upper[starts + lengths - 1]
    ] = NAME
    kinds[first_bytes <= ord("9")] = NUMBER

    lookup_idx = lookup_sorted(_LISTED, values)
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    matched_kinds = _LISTED_KINDS[lookup_idx[matched_idx]]
    kinds[matched_idx[matched_kinds != UNIT]] = matched_kinds[matched_kinds != UNIT]
    unit_idx = np.setdiff1d(matched_idx[matched_kinds == UNIT], offsets)
    kinds[unit_idx[kinds[unit_idx - 1] == NUMBER]] = UNIT
    return Templates(values, kinds, offsets)


def iter_windows(
    templates: Templates,
    widths: Sequence[int],
    select_positions: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, int, pa.RecordBatch]]:
    """Yield (text indices, window width, ``WINDOW_SCHEMA`` batch) for both literal and templated windows.

    ``select_positions`` takes the window hashes at all positions and returns the positions to keep. For a templated
    window, ``slots`` holds the placeholder values and ``literals`` holds the positions of its other terms in the text.
    """
    values, kinds, offsets = templates
    is_slot = kinds != LITERAL
    for templated in (False, True):
        terms = np.where(is_slot, kinds * GOLDEN_GAMMA, values) if templated else values
        for width in widths:
            hashes = window_hashes(terms, width)
            starts = select_positions(hashes)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[text_idx + 1]
            starts = starts[in_bounds]
            text_idx = text_idx[in_bounds]
            term_idx = starts[:, None] + np.arange(width)
            slot_mask = is_slot[term_idx] & templated
            literal_mask = ~is_slot[term_idx] & templated
            columns = {
                "position": starts - offsets[text_idx],
                "templated": np.full(len(starts), templated),
                "window": hashes[starts].view(np.int64),
                "slots": to_list_array(
                    values[term_idx[slot_mask]].view(np.int64),
                    lengths_to_offsets(slot_mask.sum(axis=1)),
                ),
                "literals": to_list_array(
                    (term_idx - offsets[text_idx, None])[literal_mask],
                    lengths_to_offsets(literal_mask.sum(axis=1)),
                ),
            }
            yield text_idx, width, pa.record_batch(columns)
