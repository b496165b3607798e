"""Lexicon and regex labelling functions that vote "toxic" or abstain, plus feature extraction."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.lexicon import WordCounts

# Common insults and swear words, by category and language.
LEXICONS = {
    "stupidity": "cretin dumb dumbass idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown coward jerk loser losers lowlife pathetic worthless",
    "disgust": "disgusting filth repulsive scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit",
    "german": "abschaum arschloch drecksau dummkopf mistkerl trottel versager vollidiot",
    "french": "abruti connard connasse crétin enfoiré imbécile salaud salope",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}

# RE2 patterns for abusive phrases, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?: are|'re)? (?:such |just )?(?:an? )?(?:idiot|moron|loser|disgrace)",
    "threat": r"\bi(?: will|'ll|'m going to|'m gonna) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|go die|hope you die|drop dead)\b",
    "dismissal": r"\b(?:shut up|go to hell|nobody likes you|screw you|you suck)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

# Words in the learned lexicon are hash-partitioned across this many voters.
LEARNED_VOTERS = 6
# Thresholds for the two voters that pool all lexicons: distinct insult count and insult ratio.
MIN_DISTINCT_INSULTS = 2
MIN_INSULT_SHARE = 0.004

VOTERS = (
    *LEXICONS,
    *(f"learned_{i}" for i in range(LEARNED_VOTERS)),
    *PATTERNS,
    "several_insults",
    "dense_insults",
)

_SHARE_THRESHOLDS = (0.001, 0.002, 0.004, 0.008)
_COUNT_THRESHOLDS = (1, 2, 3, 5)
SUMMARY_FEATURE_COUNT = (
    len(_SHARE_THRESHOLDS) + 2 * len(_COUNT_THRESHOLDS) + len(PATTERNS)
)


@dataclass(frozen=True)
class VoterOutput:
    """A batch's votes and sparse features, as COO (`rows`, `features`, `values`) sorted by row."""

    votes: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


class VoterEnsemble:
    """Applies all voters. `hints` are extra terms used as classifier features, not for voting."""

    def __init__(self, learned: Sequence[str] = (), hints: Sequence[str] = ()):
        builtin_terms = [
            (i, word)
            for i, words in enumerate(LEXICONS.values())
            for word in words.split()
        ]
        self._lexicon_of = np.array([lexicon_id for lexicon_id, _ in builtin_terms])
        self._lexicon_size = len(builtin_terms) + len(learned)
        self.terms = [*(f"{word} " for _, word in builtin_terms), *learned, *hints]
        self.feature_count = SUMMARY_FEATURE_COUNT + len(self.terms)

    def read(self, texts: pa.Array) -> VoterOutput:
        word_counts = WordCounts.of(texts)
        lowercased = pc.ascii_lower(texts)
        entry_ids, term_ids = word_counts.matches(pa.array(self.terms))
        in_lexicon = term_ids < self._lexicon_size
        insult_entries = np.unique(entry_ids[in_lexicon])
        distinct_insults = np.bincount(
            word_counts.rows[insult_entries], minlength=len(texts)
        )
        total_insults = np.bincount(
            word_counts.rows[insult_entries],
            word_counts.uses[insult_entries],
            len(texts),
        )
        insult_share = total_insults / np.maximum(word_counts.lengths, 1)
        pattern_matches = [
            np.asarray(pc.match_substring_regex(lowercased, p))
            for p in PATTERNS.values()
        ]

        lexicon_votes = self._lexicon_votes(
            word_counts, entry_ids[in_lexicon], term_ids[in_lexicon]
        )
        pooled_votes = [
            distinct_insults >= MIN_DISTINCT_INSULTS,
            insult_share >= MIN_INSULT_SHARE,
        ]
        votes = np.column_stack(
            [lexicon_votes, *pattern_matches, *pooled_votes]
        ).astype(int)

        indicators = [insult_share >= threshold for threshold in _SHARE_THRESHOLDS]
        indicators += [
            count >= threshold
            for count in (distinct_insults, total_insults)
            for threshold in _COUNT_THRESHOLDS
        ]
        summary_rows, summary_features = np.nonzero(
            np.column_stack([*indicators, *pattern_matches])
        )
        term_rows, term_ids, support = word_counts.support(entry_ids, term_ids)
        rows = np.concatenate([summary_rows, term_rows])
        features = np.concatenate([summary_features, SUMMARY_FEATURE_COUNT + term_ids])
        values = np.concatenate([np.ones(len(summary_features)), support])
        order = np.argsort(rows, kind="stable")
        return VoterOutput(votes, rows[order], features[order], values[order])

    def _lexicon_votes(
        self, word_counts: WordCounts, entry_ids: np.ndarray, term_ids: np.ndarray
    ) -> np.ndarray:
        matched_words = word_counts.spellings.take(
            word_counts.words[entry_ids]
        ).to_pylist()
        hash_buckets = np.array(
            [zlib.crc32(word.encode()) % LEARNED_VOTERS for word in matched_words], int
        )
        lexicon_ids = self._lexicon_of.take(term_ids, mode="clip")
        voter_ids = np.where(
            term_ids < len(self._lexicon_of), lexicon_ids, len(LEXICONS) + hash_buckets
        )
        votes = np.zeros(
            (len(word_counts.lengths), len(LEXICONS) + LEARNED_VOTERS), bool
        )
        votes[word_counts.rows[entry_ids], voter_ids] = True
        return votes
