"""BPE merging of a single word, using a min-heap of candidate pairs and a linked list of symbols."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

GONE = -1

# Merge ranks, indexed by left symbol and then by right symbol.
PairRanks = list[dict[int, int]]


def merge_in_place(
    symbols: list[int], ranks: PairRanks, merged_symbols: Sequence[int]
) -> int:
    """Merge the leftmost lowest-rank pair until none remain, and return the number of merges.

    The merged symbol, ``merged_symbols[rank]``, replaces the left symbol, and the right symbol is
    set to the tombstone ``GONE``. Each heap entry packs a rank and a position into one integer;
    stale entries are skipped when popped. Runs in O(n log n) for a word of n symbols.
    """
    length, heap = len(symbols), []
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    for pos, (symbol, next_symbol) in enumerate(pairwise(symbols)):
        if (rank := ranks[symbol].get(next_symbol)) is not None:
            heap.append(rank * length + pos)
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), length)
        right = next_pos[left]
        if right == length or ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged = symbols[left] = merged_symbols[rank]
        successor = next_pos[left] = next_pos[right]
        prev_pos[successor] = left
        symbols[right], next_pos[right] = GONE, length
        num_merges += 1
        if (
            successor != length
            and (rank := ranks[merged].get(symbols[successor])) is not None
        ):
            heappush(heap, rank * length + left)
        if left and (rank := ranks[symbols[prev_pos[left]]].get(merged)) is not None:
            heappush(heap, rank * length + prev_pos[left])
    return num_merges
