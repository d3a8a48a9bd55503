"""Cheap, noisy labelling functions (voters) for toxicity. Each voter either flags a text or abstains."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow.compute as pc

from tallyhouse.llm.arrays import HashIndex, bounds_to_row_indices, row_sums
from tallyhouse.llm.lexicons import count_longest_terms
from tallyhouse.llm.texts import Texts

# Common abusive English words, by category. Other words and languages are learned from labelled documents.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass idiot idiotic idiots imbecile moron moronic morons stupid".split(),
    "contempt": "loser losers lowlife pathetic scum scumbag trash worthless".split(),
    "disgust": "disgusting filth filthy repulsive revolting vermin vile".split(),
    "mockery": "buffoon clown clowns fool fools freak jerk".split(),
    "profanity": "asshole bastard bitch bullshit fuck fucking shit".split(),
}

# RE2 patterns for phrases that often indicate abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:total|complete)|an (?:utter|absolute))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants|asked) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|hope you die)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}[*@#$]{2,}[a-z]{1,3}\b",
    "shouting": r"\bYOU(?: [A-Z]{2,})+!",
}

# Minimum matches across all lexicons for each frequency voter. One match may be benign; several rarely are.
_FREQUENCIES = {"repeated": 2, "persistent": 4}

# A document's votes are packed into one integer bitmask, and the label model processes every distinct bitmask.
_MAX_VOTERS = 20


class Voters:
    """Lexicon voters (given as term hashes), then pattern and frequency voters. Each word matches its longest term."""

    def __init__(self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]):
        self.names = [*lexicons, *patterns, *_FREQUENCIES]
        if len(self.names) > _MAX_VOTERS:
            raise ValueError(f"there can be at most {_MAX_VOTERS} voters")
        self.terms = HashIndex(
            np.concatenate([np.empty(0, np.uint64), *lexicons.values()])
        )
        self._term_ballots = np.zeros(len(self.terms), np.int64)
        for voter_index, terms in enumerate(lexicons.values()):
            self._term_ballots[self.terms.find(terms)[1]] |= 1 << voter_index
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))

    def ballots(self, texts: Texts) -> np.ndarray:
        """Return a vote bitmask for each text, with bit `i` set if voter `i` flags any part of it."""
        term_counts = count_longest_terms(self.terms, texts.plain_words())
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks,
            bounds_to_row_indices(term_counts.bounds),
            self._term_ballots[term_counts.features],
        )
        full_texts = texts.whole().contents()
        for voter_index, pattern in self._patterns.items():
            vote_masks[
                pc.match_substring_regex(full_texts, pattern).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << voter_index)
        for name, min_count in _FREQUENCIES.items():
            vote_masks[
                row_sums(term_counts.values, term_counts.bounds) >= min_count
            ] |= 1 << self.names.index(name)
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1
