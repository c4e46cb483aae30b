"""A hierarchical index of 64-bit codes in Gray order, based on the HA-Index of Tang et al. (2015).

Neighbours in Gray order share many bits. Each internal node stores the bits common to all codes in
its subtree as a mask and a pattern, so those bits are compared once for the whole subtree.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# Maximum number of node pairs expanded at once, which bounds memory use during a search.
FRONTIER_PAIRS = 16_384

_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)


def gray_codes(ranks: np.ndarray) -> np.ndarray:
    """Convert ranks in Gray order to their Gray codes."""
    return ranks ^ (ranks >> 1)


def shared_bits(codes: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Return the mask and pattern of the bits on which all codes agree."""
    pattern = np.bitwise_and.reduce(codes)
    return ~(pattern ^ np.bitwise_or.reduce(codes)), pattern


class GrayIndex:
    """Tree of masks and patterns, stored by level from the leaf codes up to a single root."""

    def __init__(self, codes: np.ndarray):
        and_bits = or_bits = codes
        self.levels = [(~np.zeros_like(codes), codes)]
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            self.levels.append((~(and_bits ^ or_bits), and_bits))

    def groups(
        self, max_distance: int, key_mask: int, split_index: int | None = None
    ) -> np.ndarray:
        """Return, for each code, the lowest index in its connected component.

        Two codes are linked if they agree on `key_mask` and their Hamming distance is at most
        `max_distance`. If `split_index` is given, only pairs with one code on each side count.
        """
        roots = np.arange(len(self.levels[0][0]))
        for left, right in self._close_pairs(
            max_distance, np.uint64(key_mask), split_index
        ):
            roots = _union_groups(roots, left, right)
        return roots

    def _close_pairs(
        self, max_distance: int, key_mask: np.uint64, split_index: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching leaf pairs, accumulating Hamming distance over each level's fixed bits."""
        root = np.zeros(1, np.int64)
        frontier = [
            (
                len(self.levels),
                root,
                root,
                np.zeros(1, np.uint64),
                np.zeros(1, np.uint8),
            )
        ]
        while frontier:
            parent_level, left, right, counted_mask, distances = frontier.pop()
            level = parent_level - 1
            masks, patterns = self.levels[level]
            left = (left[:, None] * FAN_OUT + _LEFT_CHILD).ravel()
            right = (right[:, None] * FAN_OUT + _RIGHT_CHILD).ravel()
            is_valid = (left <= right) & (right < len(masks))
            if split_index is not None:
                width = FAN_OUT**level
                is_valid &= (left * width < split_index) & (
                    (right + 1) * width > split_index
                )
            valid = np.flatnonzero(is_valid)
            left = left[valid]
            right = right[valid]
            parents = valid // FAN_OUT**2
            fixed_mask = masks[left] & masks[right]
            diff_bits = (
                (patterns[left] ^ patterns[right]) & fixed_mask & ~counted_mask[parents]
            )
            distances = distances[parents] + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & key_mask == 0)
            )
            if level == 0:
                yield left[matches], right[matches]
                continue
            for start in range(0, len(matches), FRONTIER_PAIRS):
                chunk = matches[start : start + FRONTIER_PAIRS]
                frontier.append(
                    (
                        level,
                        left[chunk],
                        right[chunk],
                        fixed_mask[chunk],
                        distances[chunk],
                    )
                )


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's groups, compressing paths so every entry is its group's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
