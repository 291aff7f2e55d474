"""Extract the byte trigrams that every match of a regex must contain (based on Cox, 2012).

A query is either a trigram or a tuple of ``"and"`` or ``"or"`` followed by its clauses. ASCII
letters in trigrams are lowercased. Patterns are parsed with ``re._parser``, which is a private API
and may change between Python versions.
"""

from re import _constants as op
from re import _parser

Query = bytes | tuple
ANY_TEXT: Query = ("and",)

_MAX_ALTERNATIVES = 16


def required_trigrams(pattern: str, flags: int = 0) -> Query:
    """Return a query that every matching text satisfies, or ``ANY_TEXT`` if nothing is required."""
    return _analyze_sequence(_parser.parse(pattern, flags))[1]


def trigrams_in(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(trigrams_in, query[1:]))


def _all_of(clauses: list[Query]) -> Query:
    clauses = list(dict.fromkeys(clause for clause in clauses if clause != ANY_TEXT))
    return clauses[0] if len(clauses) == 1 else ("and", *clauses)


def _any_of(clauses: list[Query]) -> Query:
    return (
        ANY_TEXT
        if ANY_TEXT in clauses
        else clauses[0] if len(clauses) == 1 else ("or", *clauses)
    )


def _query_from_strings(strings: set[bytes]) -> Query:
    return _any_of(
        [_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    )


def _analyze_sequence(items) -> tuple[set[bytes] | None, Query]:
    """Return the items' exact match set (``None`` if unknown or too large) and trigram query."""
    exact_set, clauses, is_exact = {b""}, [], True
    for kind, argument in items:
        strings, query = _analyze_item(kind, argument)
        if strings and len(exact_set) * len(strings) <= _MAX_ALTERNATIVES:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in strings}
        else:
            clauses += [_query_from_strings(exact_set), query]
            exact_set, is_exact = strings or {b""}, False
    return exact_set if is_exact else None, _all_of(
        [*clauses, _query_from_strings(exact_set)]
    )


def _analyze_item(kind, argument) -> tuple[set[bytes] | None, Query]:
    if kind is op.LITERAL:
        return {chr(argument).encode().lower()}, ANY_TEXT
    if kind is op.IN and all(member_kind is op.LITERAL for member_kind, _ in argument):
        return {chr(code).encode().lower() for _, code in argument}, ANY_TEXT
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {b""}, ANY_TEXT
    if kind is op.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if kind is op.BRANCH:
        strings, queries = zip(*map(_analyze_sequence, argument[1]))
        return set().union(*strings) if all(strings) else None, _any_of(list(queries))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        strings, query = _analyze_sequence(body)
        if min_repeats:
            return None, query
        if max_repeats == 1 and strings:
            return strings | {b""}, ANY_TEXT
    return None, ANY_TEXT
