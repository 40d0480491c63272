"""Cheap, noisy labelling functions that flag toxic text using lexicons and regular expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import TokenizedTexts, lengths_to_offsets, expand_ranges

WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"
MAX_LABELLING_FUNCTIONS = 18

# Common abusive English terms, by category. A trailing * marks a prefix match.
LEXICONS = {
    "insults": (
        "idiot*",
        "moron*",
        "imbecile*",
        "cretin*",
        "dumbass*",
        "jerk",
        "loser*",
        "clown",
        "stupid",
    ),
    "dehumanising": ("scum", "scumbag*", "vermin", "subhuman*", "filth", "trash"),
    "contempt": ("pathetic", "worthless", "disgusting", "despicable", "repulsive"),
    "profanity": (
        "fuck*",
        "motherfuck*",
        "shit",
        "shitty",
        "asshole*",
        "bastard*",
        "bitch*",
    ),
}

# Patterns for common abusive phrases, matched against lower-case text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such )?(?:an? |so )?(?:fool|liar|joke|disgrace|dumb|ugly|useless)\b",
    "dismissal": r"\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "threat": r"\b(?:i(?:'ll| will) (?:kill|hurt|beat) you|kill yourself|hope you die)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#@!1]+t\b|b[*#@!1]+tch)",
}

# Labelling functions based on the total hit count across all lexicons and patterns.
AGGREGATE_RULES = ("repeated", "dense")
_DENSITY_THRESHOLD = 1.0
_DAMPING_WORDS = 50


@dataclass(frozen=True)
class LabellingFunctionSet:
    """A set of labelling functions, each of which either labels a text as toxic or abstains."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"A panel has at most {MAX_LABELLING_FUNCTIONS} voters, which bounds the combinations of votes."
            )

    @property
    def names(self) -> list[str]:
        """The labelling function names, ordered by position in the vote bitmask."""
        return [*self.lexicons, *self.patterns, *AGGREGATE_RULES]

    def unlisted(self, terms: Sequence[str]) -> list[str]:
        """Return the words or prefixes in ``terms`` that no lexicon matches."""
        in_lexicon = self._in_any_lexicon(
            pa.array([term.rstrip("*") for term in terms], pa.string())
        )
        return list(compress(terms, ~in_lexicon))

    def hits(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Count the matches of each lexicon and pattern per text.

        The last column is the total, in which a word matching several lexicons counts once.
        """
        in_lexicon = self._in_any_lexicon(words.vocabulary)[words.codes]
        rows = words.rows[in_lexicon]
        matches = words.vocabulary.take(words.codes[in_lexicon])
        by_lexicon = [
            np.bincount(rows, _matches_lexicon(matches, entries), len(texts))
            for entries in self.lexicons.values()
        ]
        lowercased = pc.ascii_lower(texts)
        by_pattern = [
            pc.count_substring_regex(lowercased, pattern).to_numpy()
            for pattern in self.patterns.values()
        ]
        return np.column_stack(
            [
                *by_lexicon,
                *by_pattern,
                np.bincount(rows, minlength=len(texts)) + sum(by_pattern),
            ]
        )

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return the labelling function votes for each text as an integer bitmask."""
        words = extract_lowercase_words(texts)
        hits = self.hits(texts, words)
        is_dense = (
            hits[:, -1]
            * compute_hit_weight(np.bincount(words.rows, minlength=len(texts)))
            >= _DENSITY_THRESHOLD
        )
        votes = np.column_stack([hits[:, :-1] > 0, hits[:, -1] > 1, is_dense])
        return pa.array(votes @ (1 << np.arange(votes.shape[1])))

    def _in_any_lexicon(self, words: pa.Array) -> np.ndarray:
        return _matches_lexicon(words, chain.from_iterable(self.lexicons.values()))


def compute_hit_weight(word_counts: np.ndarray) -> np.ndarray:
    """Return the length-normalised weight of one hit: about 1 for short texts and less for longer ones."""
    return 10 / np.sqrt(word_counts + _DAMPING_WORDS)


def extract_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case alphanumeric words. The regex runs only on distinct whitespace-delimited tokens."""
    tokens = TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))
    words = TokenizedTexts.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), WORD_BREAK)
    )
    words_per_token = np.bincount(words.rows, minlength=len(tokens.vocabulary))
    counts = words_per_token[tokens.codes]
    codes = words.codes[
        expand_ranges(lengths_to_offsets(words_per_token)[tokens.codes], counts)
    ]
    return TokenizedTexts(words.vocabulary, codes, tokens.rows.repeat(counts))


def _matches_lexicon(words: pa.Array, entries: Iterable[str]) -> np.ndarray:
    alternation = "|".join(
        re.escape(entry.rstrip("*")) + ".*" * entry.endswith("*") for entry in entries
    )
    return pc.match_substring_regex(words, f"^(?:{alternation})$").to_numpy(
        zero_copy_only=False
    )
