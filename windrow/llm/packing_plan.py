"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

The sequence capacity bounds the number of distinct lengths, so cost is independent of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

# The piece lengths in one sequence, in order.
Pattern = tuple[int, ...]

_MAX_PARTS = 3

# Number of increments in which exact patterns are released to see if best fit needs their pieces.
_MAX_BACKTRACKS = 16


def plan_patterns(length_counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to fill with each pattern so that every piece is packed.

    Pieces that fill a sequence exactly are combined first, and the rest are packed by best fit.
    The first pass can consume short pieces that best fit needs to fill its gaps, so the patterns
    with the shortest pieces are released for repacking when that reduces the sequence count.
    """
    exact = _plan_exact_patterns(length_counts, capacity)
    # A pair that exactly fills a sequence is part of some optimal packing, so it is never released.
    releasable = sorted((pattern for pattern in exact if len(pattern) > 2), key=min)

    def repack(released: list[Pattern]) -> Counter[Pattern]:
        retained = exact - Counter({p: exact[p] for p in released})
        residual = Counter(length_counts)
        for pattern, repeats in retained.items():
            _consume(residual, pattern, repeats)
        return retained + _best_fit_decreasing(+residual, capacity)

    sizes = sorted(
        {
            len(releasable) * step // _MAX_BACKTRACKS
            for step in range(_MAX_BACKTRACKS + 1)
        }
    )
    return min((repack(releasable[:size]) for size in sizes), key=Counter.total)


def _plan_exact_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Greedily build exact-fit patterns from the longest remaining length and up to three pieces.

    Each pattern is repeated as many times as the available pieces allow.
    """
    available = Counter(length_counts)
    patterns = Counter()
    sum_index = _SumIndex(available)
    for longest in sorted(available, reverse=True):
        while pattern := _find_exact_pattern(longest, capacity, available, sum_index):
            patterns[pattern] = _max_pattern_repeats(pattern, available)
            _consume(available, pattern, patterns[pattern])
        del available[longest]
    return patterns


class _SumIndex:
    """Maps a target sum and number of parts to the candidate lengths for the largest part.

    Entries are built lazily, and candidates are pruned once they yield no combination. Available
    counts only decrease, so a failed candidate never needs to be retried.
    """

    def __init__(self, available: Counter[int]):
        self._stock = available
        self._lengths = sorted(available)
        self._leads: dict[tuple[int, int], dict[int, None]] = {}

    def combinations(self, total: int, num_parts: int) -> Iterator[Pattern]:
        """Yield available lengths summing to `total`, even splits first to save short pieces."""
        if num_parts == 1:
            if self._stock[total]:
                yield (total,)
            return
        if (total, num_parts) not in self._leads:
            start, end = (
                bisect_left(self._lengths, bound)
                for bound in (total / num_parts, total)
            )
            self._leads[total, num_parts] = dict.fromkeys(self._lengths[start:end])
        candidates = self._leads[total, num_parts]
        for length in list(candidates):
            rest = None
            for rest in (
                self.combinations(total - length, num_parts - 1)
                if self._stock[length]
                else ()
            ):
                yield (length, *rest)
            if rest is None:
                del candidates[length]


def _find_exact_pattern(
    longest: int, capacity: int, available: Counter[int], sum_index: _SumIndex
) -> Pattern:
    """Return an available exact-fit pattern starting with `longest`, or `()` if there is none."""
    max_prefix_size = min(capacity // longest, available[longest])
    # Repeat short pieces in the prefix until up to three more can fill the remaining gap.
    for prefix_size in range(
        max(1, capacity // longest - _MAX_PARTS), max_prefix_size + 1
    ):
        prefix = (longest,) * prefix_size
        gap = capacity - longest * prefix_size
        if not gap:
            return prefix
        for num_parts in range(1, _MAX_PARTS + 1):
            for complement in sum_index.combinations(gap, num_parts):
                if _max_pattern_repeats(prefix + complement, available):
                    return prefix + complement
    return ()


def _max_pattern_repeats(pattern: Pattern, available: Counter[int]) -> int:
    return min(available[length] // count for length, count in Counter(pattern).items())


def _consume(available: Counter[int], pattern: Pattern, repeats: int) -> None:
    for length, count in Counter(pattern).items():
        available[length] -= count * repeats


def _best_fit_decreasing(
    length_counts: Counter[int], capacity: int
) -> Counter[Pattern]:
    """Pack pieces by best-fit decreasing, updating sequences with the same pattern as a batch."""
    patterns_by_gap: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    gaps: list[int] = []

    def add_pattern(pattern: Pattern, repeats: int) -> None:
        gap = capacity - sum(pattern)
        if repeats and pattern:
            if not patterns_by_gap[gap]:
                insort(gaps, gap)
            patterns_by_gap[gap][pattern] += repeats

    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(gaps, length)
            pattern, repeats, gap = (), remaining, capacity
            if best_fit_index < len(gaps):
                gap = gaps[best_fit_index]
                pattern, repeats = patterns_by_gap[gap].popitem()
                if not patterns_by_gap[gap]:
                    del gaps[best_fit_index]
            pieces_per_sequence = min(gap // length, remaining)
            num_sequences = min(repeats, remaining // pieces_per_sequence)
            add_pattern(pattern, repeats - num_sequences)
            add_pattern(pattern + (length,) * pieces_per_sequence, num_sequences)
            remaining -= num_sequences * pieces_per_sequence
    return Counter(
        {
            pattern: n
            for group in patterns_by_gap.values()
            for pattern, n in group.items()
        }
    )
