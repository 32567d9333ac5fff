"""NumPy helpers for the records that one task holds."""

import numpy as np

# 2^64 divided by the golden ratio: its multiples spread consecutive numbers evenly.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_structured_array(layout: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """A structured array from its fields. The first gives the length; missing ones are zero."""
    made = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        made[name] = values
    return made


def sort_by(rows: np.ndarray, field: str, then: str | None = None) -> np.ndarray:
    """Records in the order of a field. Only its ties pay for a sort by the second one."""
    order = np.argsort(rows[field])
    if then:
        runs = Runs(rows[field][order])
        tied = np.flatnonzero(runs.spread(runs.sizes > 1))
        chosen = order[tied]
        order[tied] = chosen[np.lexsort((rows[then][chosen], rows[field][chosen]))]
    return rows.take(order)


def distinct(rows: np.ndarray, field: str, then: str) -> np.ndarray:
    """One record for each pair of values of two fields, in their order."""
    rows = sort_by(rows, field, then)
    return rows.compress(_run_start_mask(rows[field]) | _run_start_mask(rows[then]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def hash_uint64(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values whose high bits are evenly distributed."""
    return numbers.astype(np.uint64) * _GOLDEN_RATIO_MULTIPLIER


class Runs:
    """The runs of equal values in a sorted array."""

    def __init__(self, values: np.ndarray):
        self.starts = np.flatnonzero(_run_start_mask(values))
        self.sizes = np.diff(self.starts, append=len(values))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One aggregate per run, of values that are aligned with the sorted array."""
        return operation.reduceat(values, self.starts)

    def spread(self, per_run: np.ndarray) -> np.ndarray:
        """Each run's value, once for each of its members."""
        return np.repeat(per_run, self.sizes)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
