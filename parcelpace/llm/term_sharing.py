"""Common subexpression elimination for query scoring, so shared term sets are summed only once.

A query's score is a sum over its terms, so a set of terms shared by two queries is a common
subexpression. The terms of every query are sorted in the same order, most widely used first, and
recurring adjacent pairs are replaced by a new symbol until no pair recurs (based on Re-Pair,
Larsson and Moffat, 2000). The symbols worth materializing become the internal nodes of a directed
acyclic graph whose roots are the queries.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

from parcelpace.llm.words import lengths_to_offsets, concat_ranges

# A term id and its frequency in a query.
TermUse = tuple[int, int]

# Adding a whole accumulator costs about as much as adding postings for this fraction of documents.
_MIN_SHARING_BENEFIT = 1 / 16


class SharingGraph:
    """DAG with one score accumulator per node. Nodes 0 to ``n_queries - 1`` are the queries."""

    def __init__(self, queries: Sequence[Sequence[TermUse]], coverage: Sequence[float]):
        """Build the DAG for ``queries``; ``coverage`` is the fraction of documents per term."""
        uses, sequences = _index_term_uses(queries)
        pairs = _merge_recurring_pairs(sequences, first_symbol=len(uses))
        symbol_coverage = [coverage[term] for term, _ in uses]
        for left, right in pairs.values():
            symbol_coverage.append(symbol_coverage[left] + symbol_coverage[right])
        ref_counts = Counter(chain(*sequences, *pairs.values()))
        shared_symbols = sorted(
            s
            for s, n in ref_counts.items()
            if n > 1 and symbol_coverage[s] >= _MIN_SHARING_BENEFIT
        )
        nodes = {symbol: len(queries) + n for n, symbol in enumerate(shared_symbols)}

        def expand_operands(symbols: Iterable[int]) -> Iterator[int]:
            for symbol in symbols:
                is_inlined = symbol in pairs and symbol not in nodes
                yield from expand_operands(pairs[symbol]) if is_inlined else [symbol]

        term_edges = [
            (*uses[symbol], nodes[symbol])
            for symbol in shared_symbols
            if symbol not in pairs
        ]
        depths, steps = Counter(), defaultdict(list)
        internal_nodes = [
            (nodes[symbol], pairs[symbol])
            for symbol in shared_symbols
            if symbol in pairs
        ]
        for node, symbols in [*internal_nodes, *enumerate(sequences)]:
            operands = list(expand_operands(symbols))
            term_edges += [
                (*uses[symbol], node) for symbol in operands if symbol not in nodes
            ]
            children = [nodes[symbol] for symbol in operands if symbol in nodes]
            depths[node] = 1 + max((depths[child] for child in children), default=0)
            for child_index, child in enumerate(children):
                steps[depths[node], child_index].append((node, child))

        self.n_queries = len(queries)
        self.n_nodes = len(queries) + len(nodes)
        self.n_feeds = len(term_edges)
        terms, self._repeats, self._fed = (
            np.array(sorted(term_edges), np.int64).reshape(-1, 3).T
        )
        self._first_feeds = lengths_to_offsets(
            np.bincount(terms, minlength=len(coverage))
        )
        self._steps = [np.array(steps[step]).T for step in sorted(steps)]

    def scores(
        self,
        terms: np.ndarray,
        columns: np.ndarray,
        impacts: np.ndarray,
        n_columns: int,
    ) -> np.ndarray:
        """Compute the score matrix from postings, with a row per query and column per document."""
        n_edges = self._first_feeds[terms + 1] - self._first_feeds[terms]
        edges = concat_ranges(self._first_feeds[terms], n_edges)
        flat_indices = self._fed[edges] * n_columns + np.repeat(columns, n_edges)
        sums = np.zeros((self.n_nodes, n_columns), np.int64)
        np.add.at(
            sums.reshape(-1),
            flat_indices,
            self._repeats[edges] * np.repeat(impacts, n_edges),
        )
        for parents, children in self._steps:
            sums[parents] += sums[children]
        return sums[: self.n_queries]


def _index_term_uses(
    queries: Sequence[Sequence[TermUse]],
) -> tuple[list[TermUse], list[list[int]]]:
    """Return the distinct term uses, and each query as a sorted list of their indices.

    Uses that occur in exactly the same queries get consecutive indices, so they are always paired.
    """
    query_ids = defaultdict(list)
    for query_id, query in enumerate(queries):
        for use in query:
            query_ids[use].append(query_id)
    uses = sorted(
        query_ids, key=lambda use: (-len(query_ids[use]), query_ids[use], use)
    )
    symbols = {use: symbol for symbol, use in enumerate(uses)}
    return uses, [sorted(map(symbols.get, query)) for query in queries]


def _merge_recurring_pairs(
    sequences: list[list[int]], first_symbol: int
) -> dict[int, tuple[int, int]]:
    """Replace recurring adjacent pairs with new symbols in place; return the symbol-to-pair map."""
    symbols: dict[tuple[int, int], int] = {}
    while True:
        counts = Counter(chain.from_iterable(map(pairwise, sequences)))
        # The hash breaks ties pseudo-randomly, so long shared runs shrink by a fraction each pass.
        pair_priorities = {
            pair: (n, hash(pair), pair) for pair, n in counts.items() if n > 1
        }
        if not pair_priorities:
            return {symbol: pair for pair, symbol in symbols.items()}
        for sequence in sequences:
            adjacent_pairs = list(pairwise(sequence))
            priorities = [
                (),
                *(pair_priorities.get(pair, ()) for pair in adjacent_pairs),
                (),
            ]
            for i, pair in enumerate(adjacent_pairs):
                if priorities[i] < priorities[i + 1] > priorities[i + 2]:
                    sequence[i] = symbols.setdefault(pair, first_symbol + len(symbols))
                    sequence[i + 1] = None
            sequence[:] = [symbol for symbol in sequence if symbol is not None]
