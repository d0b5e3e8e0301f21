import csv
import itertools
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from betaloom.functions import csv_text
from betaloom.functions.file_names import parse_file_date, sanitize_file_name
from betaloom.functions.numbers import finite
from betaloom.runtime import create_local_df


def evaluate(spark, texts, expression) -> dict:
    return dict(
        create_local_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def generate_short_lines() -> list[str]:
    return [
        "".join(characters)
        for size in range(1, 7)
        for characters in itertools.product('a," ', repeat=size)
    ]


def parse_with_stdlib_csv(line: str) -> list[str] | None:
    """Parse a line with Python's csv module, returning None if an unclosed quote consumes the next line."""
    records = list(csv.reader([line, "next"]))
    return records[0] if len(records) == 2 else None


def test_split_record_matches_stdlib_csv_for_all_short_lines(spark):
    fields = when(
        ~csv_text.has_open_quote(col("text")), csv_text.split_record(col("text"))
    )
    assert evaluate(spark, generate_short_lines(), fields) == {
        line: parse_with_stdlib_csv(line) for line in generate_short_lines()
    }


def test_format_leading_fields_preserves_first_two_fields(spark):
    valid_lines = [
        line for line in generate_short_lines() if parse_with_stdlib_csv(line)
    ]
    prefix_expr = csv_text.leading_text(csv_text.split_record(col("text")), 2)
    for line, prefix in evaluate(spark, valid_lines, prefix_expr).items():
        assert parse_with_stdlib_csv(prefix + "x") == [
            *(parse_with_stdlib_csv(line) + [""])[:2],
            "x",
        ]


def test_very_long_fields_and_lines_do_not_overflow_the_stack(spark):
    line = '"' + 'a""' * 50_000 + '"' + ',"b"' * 20_000
    assert evaluate(spark, [line], F.size(csv_text.split_record(col("text")))) == {
        line: 20_001
    }
    assert list(
        evaluate(spark, [line + ',"'], csv_text.has_open_quote(col("text"))).values()
    ) == [True]


def test_parses_only_finite_ascii_decimals(spark):
    valid = {
        "1": 1.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "1d",
        "2f",
        "0x1p3",
        "1 2",
        "1,5",
        "1\t",
        "1\n",
        "٣",
    ]
    invalid += ["inf", "Infinity", "NaN", "1e999"]
    parsed = evaluate(
        spark, [*valid, *invalid], finite(csv_text.parse_decimal(col("text")))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_serialized_numbers_round_trip_exactly(spark):
    numbers = [0.1 + 0.2, 1e-300, -2 / 3, None, 123456789.125]
    line_df = create_local_df(spark, [(numbers,)], "numbers array<double>").select(
        csv_text.join_numbers(col("numbers"))
    )
    assert [
        float(field) if field else None for field in line_df.first()[0].split(",")
    ] == numbers


def test_parse_file_date_requires_exact_pattern_and_valid_date(spark):
    valid = {
        "a.b_1_2_2024.csv": date(2024, 1, 2),
        "a.b_02_29_2024.csv": date(2024, 2, 29),
    }
    invalid = [
        "a.b_02_29_2023.csv",
        "a.b_1_2_24.csv",
        "a.b_001_2_2024.csv",
        "axb_1_2_2024.csv",
        "A.b_1_2_2024.csv",
    ]
    invalid += [
        "a.b_1_2_2024.CSV",
        "a.b_1_2_2024.csv\n",
        "a.b_1_2_0000.csv",
        "a.b_a.b_1_2_2024.csv",
        "a",
    ]
    parsed = evaluate(
        spark, [*valid, *invalid], parse_file_date(col("text"), lit("a.b_"))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_sanitize_file_name_prevents_path_traversal_and_collisions(spark):
    # These synthetic file names are deliberately unsafe.
    unsafe_names = [
        "",
        ".",
        "..",
        "../x.csv",
        "a/b",
        "a\\b",
        "a:b",
        "_hidden",
        "größe",
        "grüße",
        "x" * 300,
        "x" * 301,
    ]
    names = evaluate(
        spark, [*unsafe_names, "SP500 (net).csv"], sanitize_file_name(col("text"))
    )
    assert names.pop("SP500 (net).csv") == "SP500 (net).csv"
    assert len(set(names.values())) == len(unsafe_names)
    assert all(
        name.isascii() and name[0].isalnum() and "/" not in name and len(name) < 200
        for name in names.values()
    )
