"""Lexicon and regex voters (labelling functions) for the toxicity model, and word features shared by its classifier."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelake.llm.arrays import (
    representative_indices,
    factorize,
    lookup_sorted,
    offsets_to_segment_ids,
)
from forgelake.llm.label_model import SILENT, STRONG, WEAK
from forgelake.llm.text import hash_spans, hash_strings, split_terms

# Common abusive words, by category and language.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin halfwit brainless fool",
    "contempt": "loser losers pathetic worthless useless clown clowns jerk creep freak coward",
    "disgust": "disgusting scum scumbag trash garbage filth filthy vermin parasite repulsive",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead prick wanker crap",
    "german": "dummkopf trottel vollidiot depp arschloch abschaum versager mistkerl scheiße widerlich",
    "french": "crétin imbécile abruti connard connasse salaud ordure débile minable merde",
    "spanish": "idiota estúpido estúpida imbécil gilipollas pendejo cabrón escoria asqueroso mierda",
}

# RE2 patterns for abuse that single-word lookups cannot detect.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re)? (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|stupid|disgrace)",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll| am going to| are going to|'m gonna) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope you die|go to hell|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|nobody (?:likes|wants) you|waste of (?:space|oxygen))\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|id[1!]ot|idi0t|m0r[o0]n|stup[1!]d|l0ser)",
    "shouting": r"[A-Z]{4} [A-Z]{3,}!{2}",
}

# A word has one hash key per form: the whole word (0), and each prefix of these byte lengths shorter than the word.
FORMS = (0, 4, 5, 6, 7, 8, 9)

# Evidence is divided by sqrt(word count + _LENGTH_PRIOR). A strong vote takes about two matches in 150 words.
_LENGTH_PRIOR = 32
_STRONG_EVIDENCE = 0.1


def builtin_lexicons() -> dict[str, np.ndarray]:
    """Return the sorted hash keys of each lexicon in ``LEXICONS``."""
    return {
        name: np.sort(hash_strings(words.split()).view(np.int64))
        for name, words in LEXICONS.items()
    }


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class BagOfWords:
    """Case-folded, punctuation-free words of a batch of texts, with hash keys for each distinct word's ``FORMS``."""

    def __init__(self, texts: pa.Array):
        terms = split_terms(texts)
        unique_hashes, self._words = factorize(terms.hashes())
        representatives = representative_indices(self._words)
        starts = terms.spans.starts[representatives]
        lengths = terms.spans.lengths[representatives]
        self._texts = texts
        self._owners = offsets_to_segment_ids(terms.spans.offsets)
        self._damping = np.sqrt(np.diff(terms.spans.offsets) + _LENGTH_PRIOR)
        keys = np.zeros((len(unique_hashes), len(FORMS)), np.uint64)
        keys[:, 0] = unique_hashes
        for column, prefix_len in enumerate(FORMS[1:], 1):
            long_words = np.flatnonzero(lengths > prefix_len)
            keys[long_words, column] = ~hash_spans(
                terms.folded, starts[long_words], np.full(len(long_words), prefix_len)
            )
        self.keys = keys.view(np.int64)

    def uses(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text id, word id, count) arrays for the distinct words selected by ``word_mask``."""
        selected = np.flatnonzero(word_mask[self._words])
        pairs, counts = np.unique(
            self._owners[selected] * len(self.keys) + self._words[selected],
            return_counts=True,
        )
        return *np.divmod(pairs, max(len(self.keys), 1)), counts

    def features(self, sorted_keys: np.ndarray) -> Features:
        """Return the log-scaled, length-normalized term frequency features for each text and key."""
        key_indices = lookup_sorted(sorted_keys, self.keys.ravel()).reshape(
            self.keys.shape
        )
        text_ids, word_ids, counts = self.uses((key_indices >= 0).any(axis=1))
        pair_idx, form_idx = np.nonzero(key_indices[word_ids] >= 0)
        return Features(
            text_ids[pair_idx],
            key_indices[word_ids[pair_idx], form_idx],
            np.log1p(counts[pair_idx]) / self._damping[text_ids[pair_idx]],
        )

    def evidence(self, lexicons: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return an evidence matrix with one row per text and one column per lexicon, then per regex in ``PATTERNS``.

        A word counts once per lexicon, even if several of its forms match.
        """
        keys = np.unique(np.concatenate(list(lexicons.values())))
        key_indices = lookup_sorted(keys, self.keys.ravel()).reshape(self.keys.shape)
        text_ids, word_ids, counts = self.uses((key_indices >= 0).any(axis=1))
        values = np.log1p(counts) / self._damping[text_ids]
        columns = []
        for lexicon_keys in lexicons.values():
            hits = np.append(lookup_sorted(lexicon_keys, keys) >= 0, False)[
                key_indices[word_ids]
            ].any(axis=1)
            columns.append(np.bincount(text_ids, values * hits, len(self._texts)))
        for pattern in PATTERNS.values():
            matches = pc.match_substring_regex(self._texts, pattern).fill_null(False)
            columns.append(_STRONG_EVIDENCE * matches.to_numpy(zero_copy_only=False))
        return np.column_stack(columns)

    def votes(self, lexicons: Mapping[str, np.ndarray]) -> np.ndarray:
        """Threshold the evidence into ``STRONG``, ``WEAK`` or ``SILENT`` (abstain) votes."""
        evidence = self.evidence(lexicons)
        return np.select(
            [evidence >= _STRONG_EVIDENCE, evidence > 0], [STRONG, WEAK], SILENT
        )
