"""Bin-pack one shard of lengths using bin completion (Korf 2002, 2003).

Each level of the search fills the bin containing the largest remaining length, trying only
undominated completions. The best-fit-decreasing packing is the initial incumbent. A branch is
pruned once it wastes more capacity than a packing with one bin fewer would allow.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def pack_lengths(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing found within `steps` steps, never worse than best-fit decreasing."""
    return _BinCompletionSearch(lengths, capacity, steps).improve(
        best_fit_decreasing(lengths, capacity)
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin it fits in."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        target_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(target_bin)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total length plus waste forced by large items."""
    small = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for residual in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small and small[-1] <= residual:
            carry += small.pop()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Branch-and-bound search that tracks unpacked lengths as `counts` and a bitset, `stock`."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.total = sum(lengths)
        self.least = bin_count_lower_bound(lengths, capacity)
        self.counts, self.stock = [0] * (capacity + 1), 0
        self._put_back(lengths)
        self._tabulated_stock, self._leftovers = None, 0

    def improve(self, best: list[Bin]) -> list[Bin]:
        """Search depth first until `best` is proved optimal or the step budget is exhausted."""
        path, branches, waste = [], [], 0
        while len(best) > self.least and self.steps > 0:
            max_waste = (len(best) - 1) * self.capacity - self.total - waste
            if not self.stock and max_waste >= 0:
                best = list(path)
                continue
            if len(branches) == len(path):
                branches.append(self._completions(max_waste))
            candidate = next(branches[-1], None) if max_waste >= 0 else None
            if candidate and self.capacity - sum(candidate) <= max_waste:
                self._take(candidate)
                path.append(candidate)
                waste += self.capacity - sum(candidate)
            elif path:
                branches.pop()
                self._put_back(path[-1])
                waste -= self.capacity - sum(path.pop())
            else:
                break
        return best

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest length, by increasing waste."""
        largest = self.stock.bit_length() - 1
        for waste in range(min(max_waste, self.capacity - largest) + 1):
            for items in self._fillings((largest,), self.capacity - largest - waste):
                if not self._is_dominated(items, waste):
                    yield items

    def _fillings(self, items: Bin, residual: int) -> Iterator[Bin]:
        """Yield each way to fill `residual` exactly with non-increasing lengths, largest first."""
        stack = [(items, residual, self._options(items, residual))]
        while stack and self.steps > 0:
            self.steps -= 1
            items, residual, options = stack.pop()
            if not residual:
                yield items
            elif options:
                length = options.bit_length() - 1
                stack.append((items, residual, options ^ (1 << length)))
                items = (*items, length)
                residual = residual - length
                stack.append((items, residual, self._options(items, residual)))

    def _options(self, items: Bin, residual: int) -> int:
        """Return a bitset of valid next lengths that leave a reachable sum as the residual."""
        last = items[-1]
        max_length = last - (items.count(last) == self.counts[last])
        if self._tabulated_stock != self.stock:
            self._tabulate_sums()
        return (
            self.stock
            & _bits_up_to(max_length)
            & (self._leftovers >> (self.capacity - residual))
        )

    def _tabulate_sums(self) -> None:
        """Cache a bitset of residuals reachable with unlimited copies of each unpacked length."""
        sums, residuals = 1, 1 << self.capacity
        while unreached := self.stock & ~sums:
            self.steps -= 1
            multiple = (unreached & -unreached).bit_length() - 1
            while multiple <= self.capacity:
                sums |= (sums << multiple) & _bits_up_to(self.capacity)
                residuals |= residuals >> multiple
                multiple *= 2
        self._tabulated_stock, self._leftovers = self.stock, residuals

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check if an unpacked length could be added, or replace a subset with no larger a sum."""
        singles = sums = 0
        for length in items[1:]:
            sums |= (sums | singles) << length
            singles |= 1 << length
        # Swapping equal lengths is a no-op, so a single item needs a strictly larger replacement.
        dominating_lengths = (
            _dilate_bits(sums, waste + 1) | _dilate_bits(singles | 1, waste) << 1
        )
        self._take(items)
        is_dominated = bool(dominating_lengths & self.stock)
        self._put_back(items)
        return is_dominated

    def _take(self, lengths: Sequence[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.stock ^= 1 << length

    def _put_back(self, lengths: Sequence[int]) -> None:
        for length in lengths:
            self.counts[length] += 1
            self.stock |= 1 << length


def _bits_up_to(highest_bit: int) -> int:
    return (2 << highest_bit) - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of `width` bits towards the most significant end."""
    run_length = 1
    while run_length < width:
        bits |= bits << min(run_length, width - run_length)
        run_length *= 2
    return bits if width else 0
