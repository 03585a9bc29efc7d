"""Check whether a single shared seed is part of a matching passage, using the edit distances of its two flanks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from thermospell.llm.chaining import Alignment, Anchor

# Floating-point tolerance, so that a passage exactly at the similarity threshold is accepted.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class FlankAligner:
    """Finds spans around a seed that start and end on matching words and meet the length and similarity thresholds.

    Unlike gapped extension, it scores the span as a whole, so matches in the middle can offset edits near the ends.
    The search is exhaustive up to twice ``min_words``; a longer span can be split into two parts, one of which is
    at least as similar.
    """

    min_words: int
    min_similarity: float
    seed_words: int

    @property
    def most_edits(self) -> int:
        return int(2 * self.min_words * (1 - self.min_similarity) + TOLERANCE)

    @property
    def reach(self) -> int:
        """Flank length in words."""
        return 2 * self.min_words - self.seed_words

    @cached_property
    def _prices(self) -> tuple[int, int]:
        """Per-word reward and per-edit penalty: small integers that reproduce the similarity test for every span."""
        lengths = range(1, 2 * self.reach + self.seed_words + 1)
        edit_ratios = (
            (int((1 - self.min_similarity) * length + TOLERANCE), length)
            for length in lengths
        )
        return max(edit_ratios, key=lambda ratio: ratio[0] / ratio[1])

    @property
    def _hopeless(self) -> np.integer:
        """Sentinel score too low for the other flank to offset, in a dtype wide enough for any sum of scores."""
        score = -2 * self._prices[1] * (self.reach + self.seed_words)
        return np.min_scalar_type(4 * score).type(score)

    def have_enough_words(
        self, is_shared: np.ndarray, is_valid_end: np.ndarray
    ) -> np.ndarray:
        """Prefilter pairs, with no false negatives, by which words around the seed also occur in the other text.

        Both arrays are 0/1 masks indexed by (distance from seed, side, text pair).
        """
        reward, penalty = map(type(self._hopeless), self._prices)
        scores = np.zeros((self.reach + 1, *is_shared.shape[1:]), reward.dtype)
        np.add(is_shared * penalty, reward - penalty, out=scores[1:])
        for length in range(self.reach):
            scores[length + 1] += scores[length]
        scores[1:] += (is_valid_end ^ 1) * self._hopeless
        return self._add_up(scores[:, 0], scores[:, 1])

    def share_passages(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that share a passage.

        Each row contains the word codes of a seed and its flanks, padded with 0.
        """
        scores = self._best_scores(
            np.hstack(self._flanks(query)), np.hstack(self._flanks(source))
        )
        return self._add_up(*np.split(scores, 2, axis=2)).any(axis=0)

    def passage_around(
        self, words: Sequence, source: Sequence, seed: Anchor
    ) -> Alignment | None:
        """Return the passage with the largest remaining edit budget around an exactly matching seed, or None."""
        word_codes = {None: 0}

        def encode_window(text: Sequence, start: int) -> np.ndarray:
            positions = range(start - self.reach, start + self.seed_words + self.reach)
            window = (text[pos] if 0 <= pos < len(text) else None for pos in positions)
            return np.array(
                [[word_codes.setdefault(word, len(word_codes)) for word in window]]
            )

        flanks = self._flanks(encode_window(words, seed.start)), self._flanks(
            encode_window(source, seed.source_start)
        )
        left, right = map(self._best_ends, *flanks)
        right[:2] += self.seed_words
        length, source_length, edits = left[:, :, None] + right[:, None, :]
        slack = (1 - self.min_similarity) * np.maximum(length, source_length) - edits
        slack[length < self.min_words] = -np.inf
        left_idx, right_idx = np.unravel_index(slack.argmax(), slack.shape)
        if slack[left_idx, right_idx] < -TOLERANCE:
            return None
        start, source_start = (seed[:2] - left[:2, left_idx]).tolist()
        end, source_end = (seed[:2] + right[:2, right_idx]).tolist()
        return Alignment(
            start, end, source_start, source_end, int(edits[left_idx, right_idx])
        )

    def _add_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left and right flanks form a valid passage, given their best scores per length."""
        min_flank_words = self.min_words - self.seed_words
        best_right = right[min_flank_words:].max(axis=0)
        best_total = left[min_flank_words:].max(axis=0) + right.max(axis=0)
        for length in range(min_flank_words):
            np.maximum(best_right, right[min_flank_words - length], out=best_right)
            np.maximum(best_total, left[length] + best_right, out=best_total)
        return best_total >= -self._prices[0] * self.seed_words

    def _best_scores(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return the best scores of flanks that end on a matching word.

        The result is indexed by (length, text whose words are rewarded, column). The banded edit distance matrix
        is filled one antidiagonal at a time, because the cells of an antidiagonal are independent.
        """
        (reward, penalty), band, flank_len = self._prices, self.most_edits, self.reach
        dtype = np.min_scalar_type((penalty + 2 * reward + 1) * (band + 2)).type
        sentinel = dtype(np.iinfo(dtype).max)
        reversed_source = source[::-1].copy()
        # Latest cell of each diagonal, padded on both sides. The main diagonal is at index band + 1.
        edits = (
            np.abs(np.arange(-band - 1, band + 2))
            .astype(dtype)[:, None]
            .repeat(query.shape[1], axis=1)
        )
        diag_offsets = (
            (reward * np.arange(len(edits)))
            .astype(dtype)[:, None]
            .repeat(query.shape[1], axis=1)
        )
        query_costs, source_costs = costs = np.full((2, *query.shape), sentinel)
        for antidiag in range(2, 2 * flank_len + 1):
            low = max(1, antidiag - flank_len, (antidiag - band + 1) // 2)
            high = min(flank_len, antidiag - 1, (antidiag + band) // 2)
            start = 2 * low - antidiag + band + 1
            end = 2 * high - antidiag + band + 2
            rows = slice(low - 1, high)
            mismatch = (
                query[rows]
                != reversed_source[
                    flank_len - antidiag + low : flank_len - antidiag + high + 1
                ]
            )
            cells = edits[start:end:2]
            indel_base = np.minimum(
                edits[start - 1 : end - 1 : 2], edits[1:][start:end:2]
            )
            np.minimum(cells + mismatch.view(np.uint8), indel_base + 1, out=cells)
            mask = (mismatch | (cells > band)).view(np.uint8) * sentinel
            cost = cells * dtype(penalty)
            np.minimum(query_costs[rows], cost | mask, out=query_costs[rows])
            np.minimum(
                source_costs[rows],
                (cost + diag_offsets[start:end:2]) | mask,
                out=source_costs[rows],
            )
            if antidiag % 8 == 0 and edits.min() > band:
                break
        scores = np.zeros((2, flank_len + 1, query.shape[1]), self._hopeless.dtype)
        rewards = reward * np.add.outer(
            [0, band + 1], np.arange(1, flank_len + 1)
        ).astype(scores.dtype)
        scores[:, 1:] = np.where(
            (costs < sentinel) & (query > 0),
            rewards[:, :, None] - costs,
            self._hopeless,
        )
        return scores.swapaxes(0, 1)

    def _flanks(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right flanks, ordered outwards from the seed, with one column per input row."""
        return (
            windows[:, : self.reach][:, ::-1].T.copy(),
            windows[:, -self.reach :].T.copy(),
        )

    def _best_ends(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Align one pair of flanks and return the best endpoints for each length.

        Only endpoints on a matching word qualify. The result's rows are query length, source length and edit count.
        """
        is_match = (query == source.T) & (query > 0)
        lengths = np.arange(self.reach + 1)
        # Subtracting the source length makes skipping source words free, so each row is a cumulative minimum.
        edits = np.outer(lengths, lengths == 0)
        for prev_row, row, row_matches in zip(edits, edits[1:], is_match):
            np.minimum(prev_row[:-1] - row_matches, prev_row[1:] + 1, out=row[1:])
            np.minimum.accumulate(row, out=row)
        edits += lengths
        is_end = np.pad(is_match, (1, 0)) & (edits <= self.most_edits)
        is_end[0, 0] = True
        slack = np.where(
            is_end, (1 - self.min_similarity) * np.indices(edits.shape) - edits, -np.inf
        )
        is_end &= (slack >= slack.max(axis=2, keepdims=True) - TOLERANCE).any(axis=0)
        return np.array([*is_end.nonzero(), edits[is_end]])
