"""Estimate password strength from the minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# A selection of common passwords, most frequent first.
COMMON_PASSWORDS = (
    "password 123456 qwerty letmein welcome admin login master dragon monkey football baseball "
    "iloveyou sunshine princess shadow superman batman trustno1 hunter secret summer winter "
    "freedom whatever starwars computer soccer hockey charlie michael jordan root"
).split()

# US keyboard layout (unshifted and shifted) and leetspeak substitutions.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
LEET_SUBSTITUTIONS = str.maketrans("4@310$5!7", "aaeiossit")

MAX_WORD_LENGTH = 24
# Per-segment overhead for encoding which of the five patterns it matches.
SEGMENT_BITS = log2(5)

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), bits)
    for pattern, bits in [
        (_YEAR, log2(200)),
        (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", log2(200 * 366)),
        (rf"{_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)", log2(200 * 366)),
        (rf"{_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)", log2(200 * 366)),
    ]
]
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    """A substring's span, the pattern it matches and its guess cost under that pattern."""

    pattern: str
    start: int
    end: int
    bits: float


def character_bits(character: str) -> float:
    """Return the brute-force cost of a character, based on the size of its character class."""
    return log2(10 if character.isdigit() else 26 if character.islower() else 52)


def with_prefixes(ranks: dict[str, int]) -> dict[str, int]:
    """Add unranked word prefixes with rank 0, which tells the matcher to keep extending."""
    return {word[:end]: 0 for word in ranks for end in range(3, len(word))} | ranks


def rank_words(words: Iterable[str]) -> dict[str, int]:
    """Map each distinct word to its 1-based rank and add prefix entries (see `with_prefixes`)."""
    return with_prefixes(
        {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
    )


def normalized_variants(value: str) -> list[str]:
    """Return the lowercase variants for dictionary lookup, with and without leetspeak decoding."""
    lowercased = value.encode().lower().decode()
    return list(dict.fromkeys([lowercased, lowercased.translate(LEET_SUBSTITUTIONS)]))


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for variant in normalized_variants(value):
        for start in range(len(value)):
            for end in range(start + 3, len(value) + 1):
                if (rank := ranks.get(variant[start:end])) is None:
                    break
                if rank:
                    n_changed = sum(
                        a != b for a, b in zip(variant[start:end], value[start:end])
                    )
                    yield Segment("word", start, end, log2(rank) + n_changed)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        yield from (
            Segment("date", *match.span(1), bits) for match in pattern.finditer(value)
        )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit_bits = sum(
            segment.bits for segment in cheapest_segmentation(match[1], ranks)
        )
        yield Segment(
            "repeat", *match.span(), unit_bits + log2(len(match[0]) // len(match[1]))
        )


def _key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[next_key],
    )
    return next_row - row, next_column - column


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    offsets = [_key_offset(*keys) for keys in zip(value, value[1:])]
    for start in range(len(offsets)):
        bits = log2(sum(map(len, KEYBOARD)))
        for last in range(start, min(start + MAX_WORD_LENGTH, len(offsets))):
            if offsets[last] not in _ADJACENT_KEY_OFFSETS:
                break
            if last == start or offsets[last] != offsets[last - 1]:
                bits += log2(len(_ADJACENT_KEY_OFFSETS))
            if last >= start + 2:
                yield Segment("walk", start, last + 2, bits + log2(last + 2 - start))


def find_pattern_segments(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all segments that match a dictionary word, date, repeat or keyboard walk."""
    return chain(
        _match_dictionary_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def cheapest_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Split a value into pattern and brute-force segments at minimum cost, in linear time.

    `ranks` is a ranked dictionary built by `rank_words`.
    """
    segments_by_end = defaultdict(list)
    for segment in find_pattern_segments(value, ranks):
        segments_by_end[segment.end].append(segment)

    # best[i] holds the minimum cost of value[:i] and its last segment. Only the cheapest
    # brute-force segment ending at each position needs to be extended.
    best: list[tuple[float, Segment | None]] = [(0.0, None)]
    brute = Segment("brute", 0, 0, inf)
    for end, character in enumerate(value, 1):
        if best[end - 1][0] < best[brute.start][0] + brute.bits:
            brute = Segment("brute", end - 1, end - 1, 0.0)
        brute = Segment(
            "brute", brute.start, end, brute.bits + character_bits(character)
        )
        candidates = (brute, *segments_by_end.pop(end, ()))
        best.append(
            min(
                (best[seg.start][0] + seg.bits + SEGMENT_BITS, seg)
                for seg in candidates
            )
        )

    segments, end = [], len(value)
    while end:
        segments.append(best[end][1])
        end = segments[-1].start
    return segments[::-1]


def guess_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation in bits."""
    return sum(segment.bits + SEGMENT_BITS for segment in segments)
