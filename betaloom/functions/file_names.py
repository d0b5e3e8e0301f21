"""Column expressions for parsing, validating and sanitising file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    split,
    substr,
    try_to_date,
    url_decode,
    when,
)

MAX_NAME_BYTES = 255

_PORTABLE_CHARS = "A-Za-z0-9 ._()+,&@-"


def parse_file_date(file_name: Column, prefix: Column) -> Column:
    """Parse the date from ``<prefix>M_D_YYYY.csv``. Return null if the name does not match or the date is invalid."""
    suffix = substr(file_name, length(prefix) + 1)
    date_str = regexp_extract(
        suffix, r"\A([0-9]{1,2}_[0-9]{1,2}_(?!0000)[0-9]{4})\.csv\z", 1
    )
    return when(file_name.startswith(prefix), try_to_date(date_str, "M_d_yyyy"))


def is_safe_path(path: Column) -> Column:
    """Check whether a relative path stays within its base directory and every segment is a valid file name."""

    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & (octet_length(segment) <= MAX_NAME_BYTES)
            & ~segment.rlike(r"\p{Cc}")
        )

    return forall(split(path, "/"), is_valid_segment)


def sanitize_file_name(name: Column) -> Column:
    """Sanitise a name for use as a single path segment. Safe names are returned unchanged.

    Names that are empty, too long or hidden, or contain slashes or other non-portable characters, are cleaned and
    prefixed with a hash to avoid collisions. This prevents path traversal when output paths are derived from data.
    """
    cleaned_name = right(regexp_replace(name, f"[^{_PORTABLE_CHARS}]", "_"), lit(100))
    hashed_name = concat(md5(name), lit("-"), cleaned_name)
    return when(
        name.rlike(rf"\A[A-Za-z0-9][{_PORTABLE_CHARS}]{{0,199}}\z"), name
    ).otherwise(hashed_name)


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path or name from Spark's file metadata."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
