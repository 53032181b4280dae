"""A Bloom filter of 64-bit hashes, built with Spark and probed with vectorized lookups in tasks.

All bits for a hash fall in one 64-bit slot (Putze et al., 2007), so a lookup is one memory read
and the filter is built with a single ``bit_or`` per slot.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES_PER_SLOT = 2
_SLOT_BYTES = 8
# Each 6-bit group in a hash's low bits selects a bit in the slot; the high bits select the slot.
_SLOT_SHIFT = 24
_BIT_SHIFTS = range(0, _SLOT_SHIFT, 6)


class BloomFilter:
    """Bloom filter over ``count`` uniformly distributed hashes in the only column of ``hashes``.

    Its size is capped at ``max_bytes``, with a minimum of one slot. The false positive rate is
    about 0.1% at four bytes per hash, and rises if the cap allows less than that.
    """

    def __init__(self, hashes: DataFrame, count: int, max_bytes: int):
        num_slots = max(1, min(count // _HASHES_PER_SLOT, max_bytes // _SLOT_BYTES))
        hash_column = hashes[0]
        mask = reduce(
            Column.bitwiseOR, [_bit_mask(hash_column, shift) for shift in _BIT_SHIFTS]
        )
        by_slot = hashes.groupBy(
            F.shiftrightunsigned(hash_column, _SLOT_SHIFT) % num_slots
        )
        slot_indices, slot_masks = by_slot.agg(F.bit_or(mask)).toArrow().columns
        slots = np.zeros(num_slots, np.int64)
        slots[slot_indices.to_numpy()] = slot_masks.to_numpy()
        self._slots = hashes.sparkSession.sparkContext.broadcast(slots)

    def possible_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signed hashes that may be in the filter, in order, with no false negatives."""
        slots = self._slots.value
        slot_masks = slots[(hashes.view(np.uint64) >> _SLOT_SHIFT) % len(slots)]
        probes = (slot_masks >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
        return hashes[reduce(np.bitwise_and, probes, 1) == 1]


def _bit_mask(hash_column: Column, shift: int) -> Column:
    bit_index = F.shiftright(hash_column, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
