"""Code lengths under prediction by partial matching (PPM): escape method C with exclusion (Moffat, 1990).

An n-gram is a byte and the ``order`` bytes before it, packed into an integer with the last byte least significant.
A context tree is a list of levels starting from the empty context, each a dictionary of sorted arrays.
"""

import numpy as np

from stationlake.llm.buffers import search_sorted

ContextTree = list[dict[str, np.ndarray]]


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> ContextTree:
    """Build statistics for all contexts of up to ``order`` bytes from the highest-order n-gram counts."""
    tree = []
    for depth in range(order + 1):
        suffixes, suffix_idx = np.unique(
            _last_bytes(ngrams, depth + 1), return_inverse=True
        )
        suffix_counts = np.bincount(suffix_idx, counts)
        contexts, context_idx, n_symbols = np.unique(
            suffixes >> 8, return_inverse=True, return_counts=True
        )
        level = {
            "grams": suffixes,
            "counts": suffix_counts,
            "contexts": contexts,
            "escapes": n_symbols,
        }
        level["masses"] = np.bincount(context_idx, suffix_counts) + n_symbols
        # An escape rules out this context's symbols, so their counts can be excluded from the parent context.
        parent_counts = (
            tree[-1]["counts"][
                np.searchsorted(tree[-1]["grams"], _last_bytes(suffixes, depth))
            ]
            if tree
            else None
        )
        level["excluded"] = np.bincount(context_idx, parent_counts)
        tree.append(level)
    return tree


def code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    uncoded = np.ones(len(ngrams), bool)
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams, depth + 1)
        context_idx, context_found = search_sorted(level["contexts"], suffixes >> 8)
        ngram_idx, symbol_found = search_sorted(level["grams"], suffixes)
        counts = np.where(
            symbol_found, level["counts"][ngram_idx], level["escapes"][context_idx]
        )
        active = uncoded & context_found
        bits[active] += np.log2(
            (level["masses"][context_idx] - excluded)[active] / counts[active]
        )
        excluded = np.where(context_found, level["excluded"][context_idx], 0)
        uncoded &= ~symbol_found
    bits[uncoded] += np.log2(256 - excluded[uncoded])
    return bits
