"""Top-k scoring of one document shard, run inside each ``similarity`` task.

Given the rarest term shared by a query and a document, their score is at most that term's product
plus the contribution of the more frequent terms. That contribution is bounded both by the vectors'
prefix norms (Cauchy-Schwarz) and by those terms' maximum weights. A document is scored only if its
upper bound reaches a score achieved by k others. Blocks of similar postings are pruned first.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERY_BATCH_SIZE = 64
_POSTINGS_PER_BLOCK = 48

# Evaluating one candidate costs about as much as accumulating this many postings.
_CANDIDATE_COST = 50

# Parallel arrays of query indices, document indices and scores, ordered by query and document.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def score_shard(
    queries: pa.Table, documents: pa.Table, k: int, margin: float
) -> pa.Table:
    """Return the top ``k`` (``doc``, ``score``) per ``query`` that meet its threshold, ``bar``.

    Both tables store vectors as ``entries`` of ``term`` and ``weight``. Scores within ``margin`` of
    the k-th are also returned, for the caller to rank. Ties are broken by the smallest ``doc``.
    """
    documents = documents.sort_by("doc")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(documents):
        index = _ShardIndex(documents)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            for query_ids, docs, scores in index.matches(batch, k, margin):
                top_k = _select_top_k_candidates(query_ids, scores, k, margin)
                results.append((start + query_ids[top_k], docs[top_k], scores[top_k]))
    query_ids, docs, scores = map(np.concatenate, zip(*results))
    columns = [queries["query"].take(query_ids), documents["doc"].take(docs), scores]
    return pa.table(columns, names=["query", "doc", "score"])


class _SparseVectors:
    """Sparse vectors in CSR layout, sorted by row id (``owners``) and term id (``places``)."""

    def __init__(
        self, count: int, row_ids: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ):
        order = np.argsort(row_ids << 32 | term_ids)
        self.count = count
        self.owners = row_ids[order]
        self.places = term_ids[order]
        self.weights = weights[order]
        self.offsets = np.searchsorted(self.owners, np.arange(count + 1))

    def sums_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums within each vector, plus a rounding tolerance."""
        cumulative = np.append(0, values.cumsum())
        return (
            cumulative[:-1]
            - cumulative[self.offsets[self.owners]]
            + 1e-12 * cumulative[-1]
        )


class _ShardIndex:
    """Inverted index of one shard. Term ids are assigned by descending document frequency.

    Postings are sorted by term and block. ``_postings`` stores their weights and prefix norms, and
    ``_blocks`` the per-block maximum of each. ``_term_blocks``, ``_block_postings`` and
    ``_term_postings`` are offset arrays marking the start of each term's blocks, and so on.
    """

    def __init__(self, documents: pa.Table) -> None:
        row_ids, terms, weights = _flatten_entries(documents)
        self._terms = {
            term: code for code, term in enumerate(terms.dictionary.to_pylist())
        }
        codes = terms.indices.to_numpy()
        self._places = np.argsort(np.argsort(-np.bincount(codes), kind="stable"))
        self._docs = docs = _SparseVectors(
            len(documents), row_ids, self._places[codes], weights
        )
        prefix_norms = np.sqrt(docs.sums_before(docs.weights**2))

        # Each block is a cell in a per-term grid of weight and prefix norm, highest weight first.
        num_bands = np.ceil(np.sqrt(np.bincount(docs.places) / _POSTINGS_PER_BLOCK))[
            docs.places
        ]
        cells = np.floor(abs(1 - docs.weights) * num_bands) * (
            num_bands + 1
        ) + np.floor(prefix_norms * num_bands)
        blocks = docs.places * (cells.max() + 1) + cells
        order = np.argsort(blocks)
        starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
        self._holders = docs.owners[order]
        self._postings = docs.weights[order], prefix_norms[order]
        self._blocks = [
            np.maximum.reduceat(values, starts) for values in self._postings
        ]
        self._block_postings = np.append(starts, len(order))
        self._term_blocks = np.append(
            0, np.bincount(docs.places[order[starts]]).cumsum()
        )
        self._term_postings = self._block_postings[self._term_blocks]
        self._peaks = np.maximum.reduceat(self._blocks[0], self._term_blocks[:-1])

    def matches(self, batch: pa.Table, k: int, margin: float) -> Iterator[Matches]:
        """Yield at least all matches within ``margin`` of a query's threshold and k-th best score."""
        queries = self._known_terms(batch)
        row_ids = queries.owners
        term_ids = queries.places
        positive_weights = np.maximum(queries.weights, 0)
        thresholds = (
            np.maximum(batch["bar"].to_numpy(), self._attained(queries, k)) - margin
        )
        query_prefix_norms = np.sqrt(queries.sums_before(positive_weights**2))
        max_prefix_scores = queries.sums_before(
            positive_weights * self._peaks[term_ids]
        )
        entry_thresholds = thresholds[row_ids]

        def expand_and_prune(entries, groups, offsets, weights, prefix_norms):
            range_ids, candidates = _expand_ranges(offsets[groups], offsets[groups + 1])
            entries = entries[range_ids]
            prefix_bounds = np.minimum(
                query_prefix_norms[entries] * prefix_norms[candidates],
                max_prefix_scores[entries],
            )
            selected = np.flatnonzero(
                positive_weights[entries] * weights[candidates] + prefix_bounds
                >= entry_thresholds[entries]
            )
            return entries[selected], candidates[selected]

        entries = np.flatnonzero(
            (positive_weights > 0)
            & (np.hypot(positive_weights, query_prefix_norms) >= entry_thresholds)
        )
        entries, blocks = expand_and_prune(
            entries, term_ids[entries], self._term_blocks, *self._blocks
        )
        # The bound prunes little for queries with only frequent terms; exhaustive scoring is faster.
        candidate_counts = np.bincount(
            row_ids[entries], _group_sizes(self._block_postings, blocks), queries.count
        )
        posting_counts = np.bincount(
            row_ids, _group_sizes(self._term_postings, term_ids), queries.count
        )
        use_exhaustive = (
            candidate_counts * _CANDIDATE_COST > posting_counts + self._docs.count
        )
        for query_id in np.flatnonzero(use_exhaustive):
            yield self._add_up(queries, query_id, k, thresholds[query_id], margin)

        use_pruning = ~use_exhaustive[row_ids[entries]]
        entries, blocks = entries[use_pruning], blocks[use_pruning]
        entries, postings = expand_and_prune(
            entries, blocks, self._block_postings, *self._postings
        )
        pairs = np.unique(row_ids[entries] * self._docs.count + self._holders[postings])
        query_ids, docs = np.divmod(pairs, self._docs.count)
        scores = self._scores(queries, query_ids, docs)
        meets_threshold = scores >= thresholds[query_ids]
        yield query_ids[meets_threshold], docs[meets_threshold], scores[meets_threshold]

    def _known_terms(self, batch: pa.Table) -> _SparseVectors:
        row_ids, terms, weights = _flatten_entries(batch)
        shard_codes = [
            self._terms.get(term, -1) for term in terms.dictionary.to_pylist()
        ]
        codes = np.array(shard_codes)[terms.indices]
        is_known = codes >= 0
        return _SparseVectors(
            len(batch),
            row_ids[is_known],
            self._places[codes[is_known]],
            weights[is_known],
        )

    def _attained(self, queries: _SparseVectors, k: int) -> np.ndarray:
        """Return each query's k-th best score among the top postings of its highest-impact term."""
        top_entries, _ = _top(
            queries.owners, queries.weights * self._peaks[queries.places], 1
        )
        starts, ends = (
            self._term_postings[queries.places[top_entries] + shift] for shift in (0, 1)
        )
        range_ids, postings = _expand_ranges(starts, np.minimum(ends, starts + 4 * k))
        query_ids = queries.owners[top_entries][range_ids]
        scores = self._scores(queries, query_ids, self._holders[postings])
        _, kth = _top(query_ids, scores, k)
        return np.bincount(query_ids[kth], scores[kth], queries.count)

    def _scores(
        self, queries: _SparseVectors, query_ids: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's exact score using a dense matrix limited to the queries' terms."""
        columns = np.zeros(len(self._terms), np.int32)
        columns[queries.places] = np.arange(len(queries.places)) + 1
        query_matrix = np.zeros((queries.count, len(queries.places) + 1))
        query_matrix[queries.owners, columns[queries.places]] = queries.weights
        pairs, doc_entries = _expand_ranges(
            self._docs.offsets[docs], self._docs.offsets[docs + 1]
        )
        products = (
            query_matrix[query_ids[pairs], columns[self._docs.places[doc_entries]]]
            * self._docs.weights[doc_entries]
        )
        return np.bincount(pairs, products)

    def _add_up(
        self, queries: _SparseVectors, query_id: int, k: int, bar: float, margin: float
    ) -> Matches:
        scores = np.zeros(self._docs.count)
        for entry in range(*queries.offsets[query_id : query_id + 2]):
            postings = slice(*self._term_postings[queries.places[entry] :][:2])
            np.add.at(
                scores,
                self._holders[postings],
                queries.weights[entry] * self._postings[0][postings],
            )
        docs = np.flatnonzero(scores > max(bar, 0))
        if len(docs) > k:
            docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k] - margin]
        return np.full(len(docs), query_id), docs, scores[docs]


def _flatten_entries(
    vectors: pa.Table,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Flatten the vectors' entries into parallel arrays of row indices, terms and weights."""
    entries = vectors["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    row_ids = np.arange(len(entries)).repeat(entries.value_lengths())
    return row_ids, terms.dictionary_encode(), weights.to_numpy()


def _group_sizes(offsets: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return offsets[groups + 1] - offsets[groups]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = ends - starts
    range_ids = np.arange(len(sizes)).repeat(sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - sizes.cumsum())[range_ids]


def _top(
    groups: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each sorted group's top k values and its k-th. Ties keep input order."""
    order = np.lexsort((-values, groups))
    ranks = np.arange(1, len(groups) + 1) - np.searchsorted(groups, groups)
    return order[ranks <= k], order[ranks == k]


def _select_top_k_candidates(
    groups: np.ndarray, values: np.ndarray, k: int, margin: float
) -> np.ndarray:
    """Return each group's top-k indices plus near ties within ``margin``, at most k per value."""
    order = np.lexsort((-values, groups))
    kth = _top(groups, values, k)[1]
    thresholds = np.bincount(groups[kth], values[kth], _QUERY_BATCH_SIZE) - margin
    is_excess_tie = np.zeros(len(order), bool)
    is_excess_tie[order[k:]] = (values[order[k:]] == values[order[:-k]]) & (
        groups[k:] == groups[:-k]
    )
    return np.flatnonzero((values >= thresholds[groups]) & ~is_excess_tie)
