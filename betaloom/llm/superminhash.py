"""SuperMinHash signatures (Ertl 2017).

Each set element generates one candidate value per signature slot: a rank from its own random permutation plus a random
fraction. Each slot stores the minimum candidate. As with MinHash, the probability that two sets match in a slot equals
their Jaccard similarity, but an element can rank first in only one slot, which lowers the variance. Candidates are
generated in ascending rank order, so a set terminates early once all its slots are filled: no later value is smaller.
"""

import numpy as np

from betaloom.llm.batches import splitmix64

EMPTY_SLOT = np.iinfo(np.uint64).max
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
HALF = np.uint64(32)
LOW_HALF = np.uint64(0xFFFFFFFF)


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature row per set from a flat array of the sets' 64-bit elements.

    Each value holds its rank in the high 32 bits and its fraction in the low 32. Each rank is vectorized across sets.
    """
    signatures = np.full((len(set_sizes), num_slots), EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(set_sizes)
    offsets = np.repeat(np.arange(len(set_sizes)) * num_slots, set_sizes)
    permutations = columns = None
    for rank in range(num_slots):
        hashes = splitmix64(
            elements + np.uint64((rank + 1) * SPLITMIX_INCREMENT % 2**64)
        )
        slots = ((hashes >> HALF) * np.uint64(num_slots - rank) >> HALF).view(
            np.int64
        ) + rank
        if permutations is not None:
            # One Fisher-Yates step per element. Entries are XORed with their index, so 0 means "not swapped".
            flat_indices = slots * permutations.shape[1] + columns
            permuted_slots = permutations.take(flat_indices) ^ slots
            permutations.put(
                flat_indices, permutations[rank].take(columns) ^ slots ^ rank
            )
            slots = permuted_slots
        np.minimum.at(
            signatures.reshape(-1),
            offsets + slots,
            hashes & LOW_HALF | np.uint64(rank) << HALF,
        )

        is_active = signatures[active_sets].max(axis=1) == EMPTY_SLOT
        if not is_active.all():
            mask = np.repeat(is_active, set_sizes[active_sets])
            active_sets = active_sets[is_active]
            elements = elements[mask]
            offsets = offsets[mask]
            slots = slots[mask]
            columns = None if columns is None else columns[mask]
        if not len(active_sets):
            break
        if permutations is None:
            # Large sets are complete after the first rank, so only store permutations for the elements of small sets.
            permutations = np.zeros(
                (num_slots, len(slots)), np.min_scalar_type(num_slots - 1)
            )
            columns = np.arange(len(slots))
            permutations[slots, columns] = slots
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal values in different bands produce different keys."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64(keys) + row
    return splitmix64(keys).view(np.int64)
