"""Match many terms in a single pass over a text using an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile

import ahocorasick

# A term ending in this wildcard is a stem that takes a suffix of 1 to ``MAX_SUFFIX_LENGTH`` chars.
SUFFIX_WILDCARD = "*"
MAX_SUFFIX_LENGTH = 4


class TermMatcher:
    """Matches terms as whole words, with word boundaries defined by ``is_word_char``."""

    def __init__(self, terms: Iterable[str], is_word_char: Callable[[str], bool]):
        self._joins = is_word_char
        self._terms = set(terms)
        self._automaton = ahocorasick.Automaton()
        for keyword in {term.removesuffix(SUFFIX_WILDCARD) for term in self._terms}:
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def find(
        self, text: str, search_text: str | None = None
    ) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` for every match, including overlapping ones.

        A stem's match includes its suffix. If given, ``search_text`` is searched instead and must
        have the same length; word boundaries are still determined from ``text``.
        """
        if not len(self._automaton):
            return
        for last_index, keyword in self._automaton.iter(search_text or text):
            start = last_index + 1 - len(keyword)
            end = last_index + 1
            if start and self._joins(text[start - 1]):
                continue
            suffix_length = len(
                list(takewhile(self._joins, text[end : end + MAX_SUFFIX_LENGTH + 1]))
            )
            term = keyword + SUFFIX_WILDCARD if suffix_length else keyword
            if suffix_length <= MAX_SUFFIX_LENGTH and term in self._terms:
                yield start, end + suffix_length, term
