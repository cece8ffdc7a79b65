"""Pack a document's outcome counters for every step of every filter permutation into one big integer.

The outcomes depend only on the document's bitmask of failed filters. Adding two packed integers adds all their
fields at once, so the counters for a whole corpus are a single sum with one term per mask.
"""

from collections.abc import Iterable
from functools import lru_cache
from itertools import permutations

import numpy as np

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")
MAX_FILTERS = 6


class PackedOutcomes:
    """Packed counters for every mask of a given number of filters. Bit ``i`` of a mask is set if filter ``i`` fails."""

    def __init__(self, filters: int):
        if not 1 <= filters <= MAX_FILTERS:
            raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
        self.orders = list(permutations(range(filters)))
        self.steps = [(order, step) for order in self.orders for step in range(filters)]
        # A document adds at most 1 per permutation to a field, so even 2**63 documents cannot overflow into the next.
        self._field_bytes = 8 + (len(self.orders).bit_length() + 7) // 8
        self._integers = [self._packed(mask) for mask in range(1 << filters)]

    def total(self, masks: Iterable[int], doc_counts: Iterable[int]) -> int:
        return sum(
            count * self._integers[mask]
            for mask, count in zip(masks, doc_counts, strict=True)
        )

    def unpacked(self, total: int) -> dict[str, list[int]]:
        """Unpack ``total`` into a list of counters for each of the ``OUTCOMES``, in the order of ``steps``."""
        width = self._field_bytes
        buffer = total.to_bytes(len(self.steps) * len(OUTCOMES) * width, "little")
        fields = [
            int.from_bytes(buffer[start : start + width], "little")
            for start in range(0, len(buffer), width)
        ]
        return {
            name: fields[index :: len(OUTCOMES)] for index, name in enumerate(OUTCOMES)
        }

    def _packed(self, mask: int) -> int:
        filters = np.array(self.orders)
        fails = (mask >> filters) & 1
        cumulative_fails = fails.cumsum(axis=1)
        removed = fails * (cumulative_fails == 1)
        removals_by_filter = np.bincount(
            filters[removed == 1], minlength=filters.shape[1]
        )
        outcomes = {
            "kept": cumulative_fails == 0,
            "removed": removed,
            "redundant": fails - removed,
            "unique_fails": fails * (mask.bit_count() == 1),
            "shapley": removals_by_filter[filters],
        }
        fields = (
            np.stack([outcomes[name] for name in OUTCOMES], axis=-1).ravel().tolist()
        )
        return int.from_bytes(
            b"".join(field.to_bytes(self._field_bytes, "little") for field in fields),
            "little",
        )


@lru_cache(maxsize=1)
def packed_outcomes(filters: int) -> PackedOutcomes:
    """Return a cached lookup table, shared by all tasks in a Python worker."""
    return PackedOutcomes(filters)
