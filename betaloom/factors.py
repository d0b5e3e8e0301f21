"""Risk factor names, factor groups and the normalised beta range."""

from collections.abc import Iterable

FACTOR_COUNT = 88

# File headers identify factors by number. Input files may contain additional all-digit factor names.
STANDARD_FACTORS = tuple(str(factor) for factor in range(1, FACTOR_COUNT + 1))

# Normalised betas are in the range [-BETA_LIMIT, BETA_LIMIT].
BETA_LIMIT = 1.5

# Manually defined factor groups as inclusive (first, last) ranges. Factor 69 is not in any group.
FACTOR_GROUPS = {
    "1-7 value": (1, 7),
    "8 growth": (8, 8),
    "9-23 volatility": (9, 23),
    "24-28 growth": (24, 28),
    "29 value": (29, 29),
    "30-31 commodities": (30, 31),
    "32-33 fixed income": (32, 33),
    "34-41 fixed income": (34, 41),
    "42 volatility": (42, 42),
    "43-53 index": (43, 53),
    "54-56 fixed income": (54, 56),
    "57-63 macro": (57, 63),
    "64-68 value": (64, 68),
    "70-72 volatility": (70, 72),
    "73-78 commodities": (73, 78),
    "79-88 sector": (79, 88),
}


def sort_distinct_factors(factors: Iterable[str]) -> list[str]:
    """Deduplicate all-digit names as strings and sort numerically. ``089`` is distinct from ``89`` and sorts first."""
    return sorted(
        set(factors), key=lambda name: (len(name.lstrip("0")), name.lstrip("0"), name)
    )
