"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009).
"""

from collections.abc import Iterable
from itertools import count

from xxhash import xxh3_64_intdigest

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1, in two probes and without collisions.

    The first hash selects a bucket. Each bucket stores a seed for the second hash that maps all its
    keys to free slots. A single-key bucket stores the slot itself, encoded as a negative number.
    """

    def __init__(self, keys: Iterable[bytes]) -> None:
        distinct_keys = sorted(set(keys))
        if not distinct_keys:
            raise ValueError("a perfect hash needs at least one key")
        buckets = [[] for _ in range(len(distinct_keys) // _KEYS_PER_BUCKET + 1)]
        for key in distinct_keys:
            buckets[xxh3_64_intdigest(key) % len(buckets)].append(key)

        self.keys: list[bytes | None] = [None] * len(distinct_keys)
        self._seeds = [0] * len(buckets)
        free_slots = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket_id, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            seed = ~next(free_slots) if len(bucket) == 1 else self._free_seed(bucket)
            self._seeds[bucket_id] = seed
            for key in bucket:
                self.keys[self._place(key, seed)] = key

    def slot(self, key: bytes) -> int | None:
        """Return the index of the key in :attr:`keys`, or None if it is not present."""
        slot = self._place(key, self._seeds[xxh3_64_intdigest(key) % len(self._seeds)])
        return slot if self.keys[slot] == key else None

    def _place(self, key: bytes, seed: int) -> int:
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % len(self.keys)

    def _free_seed(self, bucket: list[bytes]) -> int:
        def is_collision_free(seed: int) -> bool:
            slots = {self._place(key, seed) for key in bucket}
            return len(slots) == len(bucket) and all(
                self.keys[slot] is None for slot in slots
            )

        return next(filter(is_collision_free, count(1)))
