"""Compilation of text templates with optional and replaceable regions into word-level NFAs.

Templates use the SPDX license template markup:

- `<<beginOptional>> ... <<endOptional>>` may be omitted, and may contain nested regions.
- `<<var;name="...";match="...">>` is replaceable. Its `match` is `.+`, `.*` or `.{m,n}` for any
  words, with m and n counted in words, or alternatives such as `software|work|source code`.

Everything else is mandatory. Case, punctuation and layout are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_MARKUP = re.compile(r"(<<.*?>>)", re.DOTALL)
_REPLACEABLE = re.compile(r'<<var;.*?match="([^"]*)".*>>', re.DOTALL)


def tokenize(text: str) -> list[str]:
    """Split text into runs of letters and digits, lowercasing only A-Z."""
    return _WORD.findall(text.encode().lower().decode())


class _NfaFragment(NamedTuple):
    """A compiled template fragment with its first states, last states and mandatory words."""

    can_be_empty: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    mandatory: frozenset[str] = frozenset()


class _TemplateCompiler:
    """Glushkov's construction: one state per word of the template, and no epsilon transitions."""

    def __init__(self) -> None:
        self.accepts: list[str | None] = []
        self.follows: list[set[int]] = []

    def word(self, word: str | None) -> _NfaFragment:
        """Add a state that matches `word`, or any word if it is None."""
        self.accepts.append(word)
        self.follows.append(set())
        state = frozenset([len(self.accepts) - 1])
        return _NfaFragment(False, state, state, frozenset([word] if word else []))

    def sequence(self, fragments: Iterable[_NfaFragment]) -> _NfaFragment:
        result = _NfaFragment()
        for fragment in fragments:
            for state in result.last:
                self.follows[state] |= fragment.first
            result = _NfaFragment(
                result.can_be_empty and fragment.can_be_empty,
                result.first | fragment.first if result.can_be_empty else result.first,
                result.last | fragment.last if fragment.can_be_empty else fragment.last,
                result.mandatory | fragment.mandatory,
            )
        return result

    def optional(self, fragment: _NfaFragment) -> _NfaFragment:
        return _NfaFragment(True, fragment.first, fragment.last)

    def replaceable(self, pattern: str) -> _NfaFragment:
        if pattern in (".+", ".*"):
            loop = self.word(None)
            self.sequence([loop, loop])
            return loop if pattern == ".+" else self.optional(loop)
        if quantifier := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
            min_words, max_words = map(int, quantifier.groups())
            optional_tail = _NfaFragment()
            for _ in range(max_words - min_words):
                optional_tail = self.optional(
                    self.sequence([self.word(None), optional_tail])
                )
            return self.sequence(
                [*(self.word(None) for _ in range(min_words)), optional_tail]
            )
        if re.search(r"[][()*+?{}\\]", pattern):
            raise ValueError(f"a replaceable region cannot match {pattern!r}")
        branches = [
            self.sequence(map(self.word, tokenize(text))) for text in pattern.split("|")
        ]
        can_be_empty, first, last, mandatory = zip(*branches)
        return _NfaFragment(
            any(can_be_empty),
            frozenset.union(*first),
            frozenset.union(*last),
            frozenset.intersection(*mandatory),
        )

    def template(self, markup: str) -> _NfaFragment:
        region_stack: list[list[_NfaFragment]] = [[]]
        for token in _MARKUP.split(markup):
            if token == "<<beginOptional>>":
                region_stack.append([])
            elif token == "<<endOptional>>" and len(region_stack) > 1:
                inner = self.sequence(region_stack.pop())
                region_stack[-1].append(self.optional(inner))
            elif var_match := _REPLACEABLE.fullmatch(token):
                region_stack[-1].append(self.replaceable(var_match[1]))
            elif token.startswith("<<"):
                raise ValueError(f"unexpected markup {token}")
            else:
                region_stack[-1].extend(map(self.word, tokenize(token)))
        if len(region_stack) > 1:
            raise ValueError("an optional region is not closed")
        return self.sequence(region_stack[0])


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) over words."""

    accepts: Sequence[str | None]
    follows: Sequence[set[int]]
    first: frozenset[int]
    last: frozenset[int]
    mandatory: frozenset[str]

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        """Compile a template, which must contain at least one mandatory word."""
        compiler = _TemplateCompiler()
        root = compiler.template(markup)
        if not root.mandatory:
            raise ValueError("a template needs at least one mandatory word")
        return cls(
            compiler.accepts, compiler.follows, root.first, root.last, root.mandatory
        )

    def _matches(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield the longest matching span for each end position, in a single pass."""
        start_words = {self.accepts[state] for state in self.first}
        start_by_state: dict[int, int] = {}
        for position, word in enumerate(words):
            if not (start_by_state or word in start_words or None in start_words):
                continue
            transitions = [
                (start, self.follows[state]) for state, start in start_by_state.items()
            ]
            start_by_state = {}
            for start, states in [*transitions, (position, self.first)]:
                for state in states:
                    if self.accepts[state] in (word, None):
                        start_by_state[state] = min(
                            start, start_by_state.get(state, start)
                        )
            if final_states := self.last & start_by_state.keys():
                yield min(start_by_state[state] for state in final_states), position + 1

    def find(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return the matching spans as (start, exclusive end), merging any that overlap."""
        spans: list[tuple[int, int]] = []
        for start, end in self._matches(words):
            while spans and start < spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans
