"""Candidate segment generation and segment-level features for PII detection.

A token is an alphanumeric sequence or any other single visible character. A candidate is up to
``MAX_TOKENS`` consecutive tokens on one line containing an anchor: a digit, an ``@`` or the word
"dot". The model is semi-Markov because features such as a segment's overall shape, digit count and
checksum do not decompose into per-token features.
"""

from collections.abc import Sequence

import numpy as np

from flowsieve.llm.arrays import hash_columns, hash_slices, lengths_to_offsets
from flowsieve.llm.pii_patterns import LUHN_DOUBLES
from flowsieve.llm.texts import code_points, is_space

MAX_TOKENS = 16
CONTEXT_TOKENS = 3
FEATURE_BUCKETS = 1 << 17
# Matches every text that contains a candidate.
ANCHOR_PATTERN = "(?i)[0-9@]|(^|[^a-z])dot($|[^a-z])"

# Token classes. All other tokens use their code point as their class.
WORD, NUMBER, MIXED, AT, DOT = range(-5, 0)


def _between(characters: np.ndarray, low: str, high: str) -> np.ndarray:
    return (characters >= ord(low)) & (characters <= ord(high))


def _word_hash(word: str) -> np.ndarray:
    characters, offsets = code_points([word])
    return hash_slices(characters, offsets[:1], offsets[1:])


class Tokens:
    """A tokenized batch of texts, padded with newline tokens so context never crosses texts.

    Line breaks within a text are also tokens. ``rows`` holds each token's text index, and
    ``starts`` and ``ends`` hold its character offsets in that text.
    """

    def __init__(self, texts: Sequence[str]):
        padding = "\n" * CONTEXT_TOKENS
        characters, offsets = code_points([padding + text + padding for text in texts])
        characters = np.where(
            _between(characters, "A", "Z"), characters + 32, characters
        )
        is_digit = _between(characters, "0", "9")
        in_word = (
            is_digit | _between(characters, "a", "z") | _between(characters, "À", "ԯ")
        )
        in_token = ~is_space(characters) | (characters == ord("\n"))
        starts = np.flatnonzero(in_token & ~(in_word & np.roll(in_word, 1)))
        ends = np.flatnonzero(in_token & ~(in_word & np.roll(in_word, -1))) + 1

        self.rows = np.searchsorted(offsets, starts, side="right") - 1
        self.starts, self.ends = (
            positions - offsets[self.rows] - len(padding)
            for positions in (starts, ends)
        )
        self.words = hash_slices(characters, starts, ends)
        self.spaced = starts != np.roll(ends, 1)

        digit_positions = np.flatnonzero(is_digit)
        digit_counts = np.searchsorted(digit_positions, ends) - np.searchsorted(
            digit_positions, starts
        )
        lengths = ends - starts
        is_at = self.words == _word_hash("at")
        is_dot = self.words == _word_hash("dot")
        self.classes = np.select(
            [digit_counts == lengths, digit_counts > 0, is_at, is_dot, in_word[starts]],
            [NUMBER, MIXED, AT, DOT, WORD],
            characters[starts].astype(np.int64),
        )
        is_number = self.classes == NUMBER
        is_word = self.classes == WORD
        length_buckets = np.where(
            is_number,
            np.minimum(lengths, 20),
            (digit_counts > 0) * np.minimum(lengths // 10, 3),
        )
        self.shapes = hash_columns(self.classes, length_buckets)

        packed_prefix = sum(
            characters.take(starts + i, mode="clip") << 8 * (2 - i) for i in range(3)
        )
        above_255 = (lengths > 3) | (lengths == 3) & (
            packed_prefix > int.from_bytes(b"255")
        )
        per_token_counts = {
            "anchors": (digit_counts > 0) | is_dot | (self.classes == ord("@")),
            "breaks": self.classes == ord("\n"),
            "digits": digit_counts,
            "words": is_word,
            "numbers": is_number,
            "large numbers": is_number & above_255,
            "ats": is_at | (self.classes == ord("@")),
            "dots": is_dot | (self.classes == ord(".")),
            "colons": self.classes == ord(":"),
            "spaces": self.spaced,
            "loose words": is_word & np.roll(in_word[starts] & ~is_at & ~is_dot, 1),
        }
        self._before = {
            name: lengths_to_offsets(counts)
            for name, counts in per_token_counts.items()
        }
        digit_values = characters[digit_positions] - ord("0")
        doubled = np.array(LUHN_DOUBLES)[digit_values]
        parity = np.arange(len(digit_values)) % 2
        self._luhn_before = np.array(
            [
                lengths_to_offsets(np.where(parity == i, doubled, digit_values))
                for i in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.rows)

    def candidates(self, length: int) -> np.ndarray:
        """Return the start token index of every candidate segment of ``length`` tokens."""
        anchors = self._before["anchors"]
        line_breaks = self._before["breaks"]
        has_anchor = anchors[length:] > anchors[:-length]
        return np.flatnonzero(
            has_anchor & (line_breaks[length:] == line_breaks[:-length])
        )

    def features(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return hashed features for segments of ``length`` tokens, one column per segment."""
        last = starts + length - 1
        ends = starts + length
        lengths = np.full(len(starts), length)

        def clipped_count(name: str, max_count: int, skip: int = 0) -> np.ndarray:
            return np.minimum(
                self._before[name][ends] - self._before[name][starts + skip], max_count
            )

        digits = clipped_count("digits", 24)
        words = clipped_count("words", 3)
        dots = clipped_count("dots", 5)
        spaces = clipped_count("spaces", 8, skip=1)
        adjacent_words = clipped_count("loose words", 2, skip=1)
        digit_starts = self._before["digits"][starts]
        digit_ends = self._before["digits"][ends]
        is_luhn_valid = (
            self._luhn_before[digit_ends % 2, digit_ends]
            - self._luhn_before[digit_ends % 2, digit_starts]
        ) % 10 == 0
        left_context = self.classes[starts - 1] * ~self.spaced[starts]
        right_context = self.classes[ends] * ~self.spaced[ends]
        templates = [
            (np.zeros(len(starts)),),
            (hash_slices(self.shapes, starts, ends), spaces),
            (hash_slices(self.classes.view(np.uint64), starts, ends),),
            (lengths, spaces),
            (adjacent_words,),
            (digits, words),
            (digits, is_luhn_valid, words > 0),
            (clipped_count("ats", 2), dots > 0, adjacent_words),
            (clipped_count("numbers", 6), clipped_count("large numbers", 1), dots),
            (clipped_count("colons", 8), spaces > 0, lengths),
            (self.shapes[starts],),
            (self.shapes[last],),
            (self.words[last],),
            (left_context, self.classes[starts]),
            (right_context, self.classes[last]),
            (
                left_context,
                self.classes[starts - 2]
                * (left_context != 0)
                * ~self.spaced[starts - 1],
            ),
            (
                right_context,
                self.classes[ends + 1] * (right_context != 0) * ~self.spaced[ends + 1],
            ),
            (self.shapes[starts - 1], self.classes[starts]),
            (self.shapes[ends], self.classes[last]),
        ]
        hashes = [
            hash_columns(*columns, seed=seed) for seed, columns in enumerate(templates)
        ]
        context_words = [
            self.words[starts - distance] for distance in range(1, CONTEXT_TOKENS + 1)
        ]
        return (np.array(hashes + context_words) % FEATURE_BUCKETS).astype(np.int32)
