"""Align passages between two texts from their shared seeds, using collinear chaining and gapped extension."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

# X-drop threshold: stop extending once the score falls more than this many edits below the best score.
MAX_DROP = 4


class Anchor(NamedTuple):
    """A seed match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """The word span from ``start`` to ``end`` in a text, aligned to a source span with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def matches(self) -> int:
        return self.end - self.start - self.edits

    def similarity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MaxFenwickTree:
    """A Fenwick tree of (value, item) pairs that answers prefix maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._tree = [(-inf, -1)] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        tree, node = self._tree, index + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    def before(self, index: int) -> tuple[float, int]:
        tree, best = self._tree, self._tree[0]
        while index:
            if tree[index] > best:
                best = tree[index]
            index &= index - 1
        return best


def compute_chain_scores(
    anchors: Sequence[Anchor], anchor_score: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and its predecessor's index (-1 if none).

    A chain is strictly increasing in both texts. Each anchor adds ``anchor_score``, and each step has a gap penalty
    of 1 per word advanced in either text. The penalty separates into one term per endpoint, so finding the best
    predecessor is a prefix maximum query. Anchors must be sorted by start, then by descending source start.
    """
    source_starts = sorted({anchor.source_start for anchor in anchors})
    tree = MaxFenwickTree(len(source_starts))
    scores, predecessors = [], []
    for anchor_idx, (start, source_start, _) in enumerate(anchors):
        source_rank = bisect_left(source_starts, source_start)
        prefix_max, predecessor = tree.before(source_rank)
        prefix_score = prefix_max - start - source_start
        scores.append(anchor_score + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        tree.raise_to(source_rank, (scores[-1] + start + source_start, anchor_idx))
    return scores, predecessors


def find_collinear_chains(
    anchors: Iterable[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains, best score first. Consecutive anchors start at most ``max_gap`` words apart."""
    anchors = sorted(
        anchors, key=lambda anchor: (anchor.start, -anchor.source_start, anchor.length)
    )
    gaps = (
        gap
        for a, b in pairwise(anchors)
        for gap in (b.start - a.start, b.source_start - a.source_start)
    )
    if anchors and all(0 < gap <= max_gap for gap in gaps):
        # Fast path: anchors that are all collinear and within max_gap already form the optimal chain.
        yield anchors
        return
    scores, predecessors = compute_chain_scores(anchors, 2 * max_gap + 1)
    unassigned = set(range(len(anchors)))
    for anchor_idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while anchor_idx in unassigned:
            anchor = anchors[anchor_idx]
            if (
                chain
                and max(
                    chain[-1].start - anchor.start,
                    chain[-1].source_start - anchor.source_start,
                )
                > max_gap
            ):
                break
            chain.append(anchor)
            unassigned.remove(anchor_idx)
            anchor_idx = predecessors[anchor_idx]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence, source: Sequence, chain: Iterable[Anchor], min_similarity: float
) -> list[Alignment]:
    """Return the alignments along a chain with a similarity of at least ``min_similarity``.

    Each anchor that is not yet covered is verified word by word and extended in both directions. Adjacent
    alignments are merged if the edit cost of the gap between them does not exceed the match count of either.
    """
    alignments: list[Alignment] = []
    for start, source_start, length in chain:
        prev_end, prev_source_end = (
            (alignments[-1].end, alignments[-1].source_end) if alignments else (0, 0)
        )
        seed = words[start : start + length]
        if (
            start + length <= prev_end
            or len(seed) < length
            or seed != source[source_start : source_start + length]
        ):
            continue
        left = words[prev_end:start][::-1]
        source_left = source[prev_source_end:source_start][::-1]
        left_len, source_left_len, left_edits = _extend_alignment(
            left, source_left, 0, 0, min_similarity
        )
        end, source_end, edits = _extend_alignment(
            words, source, start, source_start, min_similarity
        )
        alignments.append(
            Alignment(
                start - left_len,
                end,
                source_start - source_left_len,
                source_end,
                left_edits + edits,
            )
        )
        while len(alignments) > 1 and (
            merged := _merge_alignments(*alignments[-2:], min_similarity)
        ):
            alignments[-2:] = [merged]
    return alignments


def _extend_alignment(
    words: Sequence,
    source: Sequence,
    start: int,
    source_start: int,
    min_similarity: float,
) -> tuple[int, int, int]:
    """Return ``(end, source_end, edits)`` of the best extension, using furthest-reaching diagonals (Ukkonen, 1985).

    Each edit scores -1 and each word scores ``1 - min_similarity``, so every added segment meets the similarity
    threshold on its own.
    """
    best = (start, source_start, 0)
    best_score = 0.0
    edits = 0
    wavefront = {source_start - start: start}
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, end in wavefront.items():
            limit = min(len(words), len(source) - diagonal)
            while end < limit and words[end] == source[end + diagonal]:
                end += 1
            score = (1 - min_similarity) * (end - start) - edits
            if end > limit or score < best_score - MAX_DROP:
                continue
            if score >= best_score:
                best = (end, end + diagonal, edits)
                best_score = score
            for next_diagonal, next_end in (
                (diagonal, end + 1),
                (diagonal - 1, end + 1),
                (diagonal + 1, end),
            ):
                if next_wavefront.get(next_diagonal, -1) < next_end:
                    next_wavefront[next_diagonal] = next_end
        wavefront, edits = next_wavefront, edits + 1
    return best


def _merge_alignments(
    first: Alignment, second: Alignment, min_similarity: float
) -> Alignment | None:
    gap = second.start - first.end
    source_gap = second.source_start - first.source_end
    gap_cost = max(gap, source_gap, abs(gap - source_gap))
    merged = first._replace(
        end=second.end,
        source_end=second.source_end,
        edits=first.edits + gap_cost + second.edits,
    )
    return (
        merged
        if gap_cost <= min(first.matches(), second.matches())
        and merged.similarity() >= min_similarity
        else None
    )
