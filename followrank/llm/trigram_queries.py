"""Trigram queries: what a text must contain for a regular expression to match.

A query is a set of clauses. Each clause is a set of trigrams, one of which at
least must occur; all clauses must hold. A pattern without any clause can
match texts of any content.
"""

from __future__ import annotations

import re
from itertools import product
from re import _constants as kinds
from re import _parser as parser

Clauses = frozenset[frozenset[str]]

#: Alternatives of a literal run that are followed one by one; a part with more is taken as unknown.
MOST_STRINGS = 64


def _strings(nodes) -> tuple[set[str] | None, Clauses]:
    """All strings that the nodes can match, or None if there are too many, and the clauses found on the way."""
    runs: set[str] | None = {""}
    clauses: set[frozenset[str]] = set()

    def close(strings: set[str] | None) -> None:
        if strings and all(len(s) >= 3 for s in strings):
            # Each alternative needs all its trigrams; one from each is what their union surely holds.
            if len(strings) == 1:
                (only,) = strings
                clauses.update(frozenset([only[i : i + 3]]) for i in range(len(only) - 2))
            else:
                clauses.add(frozenset(s[:3] for s in strings))
                clauses.add(frozenset(s[-3:] for s in strings))

    whole = True
    for kind, value in nodes:
        part: set[str] | None = None
        if kind is kinds.LITERAL:
            part = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is kinds.SUBPATTERN:
            part, inner = _strings(value[3])
            clauses.update(inner)
        elif kind is kinds.BRANCH:
            found = [_strings(branch) for branch in value[1]]
            if all(strings is not None for strings, _ in found):
                part = set().union(*(strings for strings, _ in found))
            elif all(inner for _, inner in found):
                for picked in product(*(inner for _, inner in found)):
                    clauses.add(frozenset().union(*picked))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
            low, high, repeated = value
            strings, inner = _strings(repeated)
            if low:
                clauses.update(inner)
            if strings is not None and low == high == 1:
                part = strings
            elif strings is not None and (low, high) == (0, 1):
                part = strings | {""}
            elif low:
                close(strings)
        elif kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):  # these match places, not characters
            part = {""}
        joined = None if runs is None or part is None or len(runs) * len(part) > MOST_STRINGS else {a + b for a, b in product(runs, part)}
        if joined is None:
            close(runs)
            whole, runs = False, part if part is not None else {""}
        else:
            runs = joined
    if whole:
        return runs, frozenset(clauses)
    close(runs)
    return None, frozenset(clauses)


def trigram_clauses(pattern: str) -> Clauses:
    """The clauses of a pattern, in lower case, so they hold for matches in either case."""
    strings, clauses = _strings(parser.parse(pattern))
    if strings is not None:
        _, closed = _strings([*parser.parse(pattern), (kinds.ANY, None)])
        clauses |= closed
    return clauses


def compiled(pattern: str, any_case: bool) -> re.Pattern:
    """The pattern; only the letters A-Z have two cases."""
    return re.compile(pattern, re.ASCII | re.IGNORECASE if any_case else re.ASCII)
