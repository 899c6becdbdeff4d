"""Detect candidate secrets and extract numeric features from them. This code runs on executors."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

CONTEXT_CHARACTERS = 60

# Substrings of identifiers that typically hold credentials.
SECRET_KEYWORDS = (
    "passw",
    "pwd",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
)

# Path substrings that indicate sample data rather than production config.
SAMPLE_PATH_KEYWORDS = ("test", "example", "sample", "mock", "fixture", "doc", "readme")

# Matches a value assigned to a secret-like identifier, a password in a URL, or a long base64-like token.
_CANDIDATE_PATTERN = re.compile(
    rf"""(?i:{"|".join(SECRET_KEYWORDS)})\w{{0,20}}["']?[ \t]{{0,3}}[:=]>?[ \t]{{0,3}}["']?(?P<assigned>[^\s"',;]{{6,}})"""
    r"""|://[^\s/:@]{1,64}:(?P<in_address>[^\s/@]{6,256})@"""
    r"""|(?<![\w+/-])(?P<run>[\w+/-]{16,}={0,2})(?![\w+/=-]|["']?[ \t]{0,3}[:=])""",
    re.ASCII,
)
_NON_PROSE_PATTERN = re.compile(r"[0-9]|.[A-Z]")
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*")

_NUM_CHAR_CLASSES = 4
_MIN_WORD, _MAX_WORD = 3, 16
_WORDS_BEFORE, _WORDS_AFTER = 3, 2
_SLOTS_BEFORE = 64
_SLOTS_AFTER = 16
_PATH_SLOTS = 16


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each candidate's (start, end). To exclude prose, long tokens need a digit or a non-initial capital."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        if match.lastgroup != "run" or _NON_PROSE_PATTERN.search(match["run"]):
            yield match.span(match.lastgroup)


class SecretFeatureExtractor:
    """Extracts features from findings, using a dictionary of words in the corpus's languages."""

    def __init__(self, dictionary: Iterable[str]):
        self.dictionary = frozenset(dictionary)
        self.letter_pairs = frozenset(
            bigram for word in self.dictionary for bigram in pairwise(word)
        )

    def features(
        self, candidate: str, before: str, after: str, path: str
    ) -> list[float]:
        """Return the feature vector: length, character transitions, dictionary coverage, path and context words."""
        words_before = _split_identifiers(before)[-_WORDS_BEFORE:]
        words_after = _split_identifiers(after)[:_WORDS_AFTER]
        return [
            len(candidate),
            *self.transitions(candidate),
            self.coverage(candidate),
            any(keyword in path.lower() for keyword in SAMPLE_PATH_KEYWORDS),
            *_hash_word_features(_split_identifiers(path), _PATH_SLOTS),
            any(
                keyword in word for word in words_before for keyword in SECRET_KEYWORDS
            ),
            before.rstrip(" \t\"'>").endswith(("=", ":")),
            *_hash_word_features(words_before, _SLOTS_BEFORE),
            *_hash_word_features(words_after, _SLOTS_AFTER),
        ]

    def transitions(self, candidate: str) -> list[float]:
        """Return character class transition frequencies, bigram pattern ratios and Shannon entropy."""
        bigrams = list(pairwise(candidate))
        transition_counts = Counter(
            _NUM_CHAR_CLASSES * _get_char_class(first) + _get_char_class(second)
            for first, second in bigrams
        )
        counts = [
            *(
                transition_counts[transition]
                for transition in range(_NUM_CHAR_CLASSES**2)
            ),
            sum(first == second for first, second in bigrams),
            sum(ord(second) - ord(first) == 1 for first, second in bigrams),
            sum(bigram in self.letter_pairs for bigram in pairwise(candidate.lower())),
            len(set(bigrams)),
        ]
        entropy = -sum(
            n / len(candidate) * math.log2(n / len(candidate))
            for n in Counter(candidate).values()
        )
        return [*(count / max(len(bigrams), 1) for count in counts), entropy]

    def coverage(self, candidate: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowercased = candidate.lower()
        num_covered = 0
        covered_end = 0
        for start in range(len(lowercased)):
            ends = range(
                min(start + _MAX_WORD, len(lowercased)),
                max(start + _MIN_WORD - 1, covered_end),
                -1,
            )
            if end := next(
                (end for end in ends if lowercased[start:end] in self.dictionary), None
            ):
                num_covered = num_covered + end - max(start, covered_end)
                covered_end = end
        return num_covered / max(len(lowercased), 1)


def _get_char_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _split_identifiers(text: str) -> list[str]:
    """Tokenize text into lowercase words, splitting ``camelCase`` and ``snake_case`` identifiers."""
    return [part.lower() for part in _IDENTIFIER_PART_PATTERN.findall(text)]


def _hash_word_features(words: Sequence[str], num_buckets: int) -> list[bool]:
    active_buckets = {zlib.crc32(word.encode()) % num_buckets for word in words}
    return [bucket in active_buckets for bucket in range(num_buckets)]
