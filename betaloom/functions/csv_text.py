"""Column expressions for parsing and formatting CSV text.

Spark's CSV reader applies one header to every file in a scan, by position. Input schemas vary between files, so lines
are read as text and split here, allowing each to be matched to its own file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

# Field values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return line.isNull() | (ltrim(line) == "")


def has_open_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_record(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Quotes inside an unquoted field are treated as literals."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def format_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it if it contains a comma, quote or line break. Null becomes empty."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike('[,"\r\n]'), quoted), text, lit(""))


def leading_text(fields: Column, count: int) -> Column:
    """Format the first ``count`` fields as CSV, each followed by a comma. Missing fields are left empty."""
    return concat_ws(
        ",",
        *(
            format_csv_field(get_field(fields, lit(position + 1)))
            for position in range(count)
        ),
        lit(""),
    )


def join_numbers(numbers: Column) -> Column:
    """Serialise a numeric array as CSV fields that round-trip exactly. Nulls become empty fields."""
    return array_join(numbers.cast("array<string>"), ",", "")


def nullify_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*NULL_VALUES), field)


def find_position(items: Column, item: Column | str | bool) -> Column:
    """Return the 1-based position of the first occurrence of ``item``, or null if it is not found."""
    position = array_position(items, item).cast("int")
    return when(position > 0, position)


def get_field(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the value is missing or the position is out of bounds."""
    return nullify_missing(try_element_at(fields, position))


def parse_decimal(field: Column) -> Column:
    """Parse an ASCII decimal as a double, returning infinity on overflow and null for invalid input.

    A cast alone would also accept text such as ``1d``, ``0x1p3`` and ``Infinity``.
    """
    return when(field.rlike(r"\A[-+.0-9eE ]++\z"), field.try_cast("double"))


def is_factor_name(name: Column) -> Column:
    """Check whether a header name contains only ASCII digits."""
    return name.rlike(r"\A[0-9]+\z")
