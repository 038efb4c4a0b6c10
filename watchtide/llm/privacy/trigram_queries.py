"""Derive the trigrams that a text must contain for a regular expression to match it.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax
tree from Python's regex parser. Trigrams are lower case. Unsupported constructs, such as Java-only
syntax, add no constraints, so a query never produces false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

# Limits on the strings tracked per subexpression and the characters expanded per character class.
_MAX_STRINGS, _MAX_CHARACTERS = 32, 6
# Syntax that Java and Python interpret differently: nested or intersected classes, and the \v escape.
_AMBIGUOUS_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v")


class Clause(NamedTuple):
    """A conjunction (``all``) or disjunction (``any``) of trigrams and nested clauses."""

    needs: str
    parts: tuple["Clause | str", ...]


MATCH_ALL = Clause("all", ())


class _RegexInfo(NamedTuple):
    """The exact ``strings`` a subexpression can match (None if unknown or too many) and its required ``clause``."""

    strings: frozenset[str] | None
    clause: Clause | str = MATCH_ALL

    def required(self) -> Clause | str:
        if self.strings is None:
            return self.clause
        string_queries = (
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(self.strings)
        )
        return _all_of([self.clause, _any_of(string_queries)])


_UNKNOWN = _RegexInfo(None)
_EMPTY = _RegexInfo(frozenset([""]))


def _all_of(parts: Iterable[Clause | str]) -> Clause | str:
    unique_parts = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return unique_parts[0] if len(unique_parts) == 1 else Clause("all", unique_parts)


def _any_of(parts: Iterable[Clause | str]) -> Clause | str:
    unique_parts = tuple(dict.fromkeys(parts))
    if MATCH_ALL in unique_parts:
        return MATCH_ALL
    return unique_parts[0] if len(unique_parts) == 1 else Clause("any", unique_parts)


def _analyse_char_class(members: list) -> _RegexInfo:
    code_points = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _UNKNOWN
        code_points += (
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
    if len(code_points) > _MAX_CHARACTERS or max(code_points) > 127:
        return _UNKNOWN
    return _RegexInfo(frozenset(chr(code_point).lower() for code_point in code_points))


def _alternate(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.strings is not None for branch in branches):
        strings = frozenset().union(*(branch.strings for branch in branches))
        if len(strings) <= _MAX_STRINGS:
            return _RegexInfo(strings)
    return _RegexInfo(None, _any_of(branch.required() for branch in branches))


def _concatenate(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    """Take the cross product of adjacent string sets, starting a new clause if it is unknown or too large."""
    clauses, current = [], _EMPTY
    for part in parts:
        both_exact = current.strings is not None and part.strings is not None
        if both_exact and len(current.strings) * len(part.strings) <= _MAX_STRINGS:
            current = _RegexInfo(
                frozenset(
                    left + right for left in current.strings for right in part.strings
                )
            )
        else:
            clauses.append(current.required())
            current = part
    return (
        _RegexInfo(None, _all_of([*clauses, current.required()]))
        if clauses
        else current
    )


def _analyse(nodes: Iterable[tuple]) -> _RegexInfo:
    return _concatenate(_analyse_node(*node) for node in nodes)


def _analyse_node(opcode, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
        case syntax.SUBPATTERN:
            return _analyse(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyse(value)
        case syntax.BRANCH:
            return _alternate([_analyse(branch) for branch in value[1]])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyse(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _alternate([_EMPTY, body])
            unrolled_repeats = min(min_repeats, 3)
            return _concatenate(
                [body] * unrolled_repeats
                + [_UNKNOWN] * (max_repeats > unrolled_repeats)
            )
    return _UNKNOWN


def build_trigram_query(pattern: str) -> Clause | str:
    """Return a query that every lower-cased match satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyse(parser.parse(pattern)).required()
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Clause | str) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )
