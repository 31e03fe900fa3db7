"""Cheap, noisy labeling functions for toxicity: seed lexicons, regexes and mined lexicons."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.terms import Vocabulary, select_predictive_terms

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool idiot idiots imbecile moron morons stupid",
    "contempt": "despicable disgusting pathetic repulsive useless vile worthless",
    "name_calling": "clown coward creep freak jerk liar loser losers scumbag",
    "dehumanizing": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
}
# Phrases and typing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a (?:total|complete))\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|beat) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"\bYOU(?: [A-Z']+){2,}!",
}
_MINED_PRECISION = 0.8
# Minimum evidence for a term to be included and to count as high confidence, respectively.
_MINED_EVIDENCE, _SURE_EVIDENCE = 8.0, 16.0


def mine_lexicons(labeled_df: DataFrame, max_terms: int) -> dict[str, np.ndarray]:
    """Mine four toxicity lexicons from a sample: words and stems, each at two confidence levels."""
    terms, evidence = select_predictive_terms(
        labeled_df, _MINED_PRECISION, _MINED_EVIDENCE, max_terms
    )
    is_confident = evidence >= _SURE_EVIDENCE
    is_stem = terms & 1 == 1
    return {
        "sure_words": terms[is_confident & ~is_stem],
        "sure_stems": terms[is_confident & is_stem],
        "likely_words": terms[~is_confident & ~is_stem],
        "likely_stems": terms[~is_confident & is_stem],
    }


class LabelingFunctions:
    """One labeling function (LF) per lexicon and per pattern, plus one for multiple mined words.

    A single mined word may be a false positive, but two in the same text rarely are.
    """

    def __init__(
        self,
        seed_lexicons: Mapping[str, np.ndarray],
        mined_lexicons: Mapping[str, np.ndarray],
        patterns: Mapping[str, str],
    ) -> None:
        self.names = [*seed_lexicons, *mined_lexicons, "several_mined_words", *patterns]
        if len(self.names) > 24:
            raise ValueError(
                "more than 24 voters would have too many patterns of votes to fetch"
            )
        lexicons = [*seed_lexicons.values(), *mined_lexicons.values()]
        self._patterns = list(patterns.values())
        self._vocabulary = Vocabulary(np.concatenate(lexicons))
        self._listed_by = sum(
            np.isin(self._vocabulary.terms, terms).astype(np.int64) << lf_idx
            for lf_idx, terms in enumerate(lexicons)
        )
        self._mined_word = (self._listed_by >> len(seed_lexicons) > 0) & (
            self._vocabulary.terms & 1 == 0
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with a bit set for each labeling function that fires."""
        rows, term_idx = self._vocabulary.find(texts)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, rows, self._listed_by[term_idx])
        has_multiple_mined = (
            np.bincount(rows[self._mined_word[term_idx]], minlength=len(texts)) > 1
        )
        matches = (
            pc.match_substring_regex(texts.fill_null(""), regex)
            for regex in self._patterns
        )
        for lf_idx, fired in enumerate(
            [has_multiple_mined, *matches], self.names.index("several_mined_words")
        ):
            votes |= np.asarray(fired).astype(np.int64) << lf_idx
        return votes

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from :meth:`vote` into one column per labeling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1
