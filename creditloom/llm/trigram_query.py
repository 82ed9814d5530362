"""Compile a regular expression into a query for the trigrams that any matching text must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
printable ASCII. A query may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Size limits for expanding a character class or subpattern into a set of exact strings.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the subqueries in ``parts``. A trigram matches if the text contains it."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the subqueries in ``parts``."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the set of all strings it can match, or a query as a fallback.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for ``pattern``.

    Returns ``MATCH_ALL`` if the pattern requires no trigrams or uses Java-only syntax.
    """
    # Java parses a bracket inside a class as a nested class, and treats (?x) whitespace differently.
    if re.search(r"\[\^?\]?[^\]]*(\[|&&)|\(\?[a-z]*x", re.sub(r"\\.", "_", pattern)):
        return MATCH_ALL
    with warnings.catch_warnings(action="ignore", category=FutureWarning):
        try:
            return _as_query(_analyse_sequence(syntax.parse(pattern)))
        except re.error:
            return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[idx : idx + 3] for idx in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(items: Iterable[tuple]) -> _MatchInfo:
    """Expand adjacent items together to capture trigrams that span item boundaries."""
    conjuncts, exact_strings = [], {""}
    for info in (step for item in items for step in _analyse_item(*item)):
        if not isinstance(info, set):
            conjuncts += [exact_strings, info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_item(opcode, argument) -> Iterator[_MatchInfo]:
    """Yield match info for each consecutive part of one parsed regex item."""
    match opcode:
        case syntax.LITERAL:
            yield _analyse_char_class([(opcode, argument)])
        case syntax.IN:
            yield _analyse_char_class(argument)
        case syntax.SUBPATTERN:
            yield _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            yield _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            body_info = _analyse_sequence(body)
            unroll_count = min(min_repeats, 3)
            yield from [body_info] * unroll_count
            if max_repeats > unroll_count:
                yield (
                    _analyse_alternation([body_info, {""}])
                    if max_repeats == unroll_count + 1
                    else MATCH_ALL
                )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            yield {""}
        case _:
            yield MATCH_ALL


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_char_class(members: Iterable[tuple]) -> _MatchInfo:
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode == syntax.RANGE else (argument, argument)
        if first < ord(" ") or last > ord("~"):
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
