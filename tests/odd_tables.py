"""A small dataset that covers all input tables with many edge cases.

All data is synthetic, including the deliberately malformed CSV text and the unsafe file names.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from betaloom.factors import FACTOR_COUNT
from betaloom.sources.tables import SCHEMAS

FRIDAYS = [
    date(2023, 7, 7) + timedelta(weeks=week)
    for week in range(24)
    if week not in (9, 10, 11, 12, 13)
]
SYMBOLS = [
    "AA",
    "AAB",
    "BB",
    "CC",
    "DD",
    "EE",
    "FF",
    "GG",
    "HH",
    "II",
    "aa",
    " AA",
    "",
    "STRASSE",
    "😀",
    "￮",
    "%",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}

Tables = Mapping[str, Sequence[tuple]]


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables as Parquet, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_delivery_tables(
    prefix: str, files: Mapping[str, Sequence[str | None]]
) -> Tables:
    """Build the files and lines tables from a mapping of file paths to lines, where the first line is the header."""
    file_rows, line_rows = [], []
    for file_id, (path, (header, *body)) in enumerate(files.items(), start=1):
        folder, _, name = path.rpartition("/")
        file_rows.append(
            (
                file_id,
                folder,
                name,
                header,
                datetime(2024, 4, 1) - timedelta(hours=file_id // 2),
            )
        )
        line_rows += [
            (3 * (len(line_rows) + offset), file_id, text)
            for offset, text in enumerate(body)
        ]
    return {f"{prefix}_files": file_rows, f"{prefix}_lines": line_rows[::-1]}


def beta_row(
    symbol: str | None,
    day: date,
    betas: Sequence[float | None],
    name: str | None = None,
    delay: float = 1,
):
    """Build a beta_history row, padding the remaining factors with nulls."""
    return (
        symbol,
        name,
        day,
        *betas,
        *[None] * (FACTOR_COUNT - len(betas)),
        get_load_timestamp(day, delay),
    )


def holding_row(
    index_name: str, symbol: str, weight: float, day: date, delay: float = 1
):
    return index_name, symbol, weight, day, get_load_timestamp(day, delay)


def get_load_timestamp(day: date, delay: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(days=delay)


def make_snapshot_files() -> dict[str, list[str | None]]:
    rng = random.Random(1)

    def make_lines(column_count: int, bound: float) -> list[str]:
        betas = [
            [f"{rng.uniform(-bound, bound):.5f}" for _ in range(column_count)]
            for _ in SYMBOLS
        ]
        return [
            ",".join([symbol, f'"{symbol}, ""B"" Ltd"', *row])
            for symbol, row in zip(SYMBOLS, betas)
        ]

    def make_path(folder: str, suffix: str) -> str:
        return f"{folder}/master_factor_betas_{suffix}.csv"

    header = "Symbol,Company Name,1,2,3"
    return {
        make_path("raw", "01_05_2024"): [
            header,
            *make_lines(3, 4),
            "AA,Again,1,,NA",
            "AA,Again,1,,NA",
            "BB",
            "",
            "  ",
            None,
        ],
        make_path("raw", "01_12_2024"): [
            "Symbol,Company Name,3,2,1,90,Price",
            'AA,a"b,0.1,,7,NaN,"1e1"',
            'BB,"x"y,0.1,,,-3.5, 23. ',
            "CC,,,#N/A,null,+.25,-4E+1",
            "DD,d,0.1",
        ],
        make_path("raw", "01_19_2024"): [header, "AA,a,9,text,1", "BB,b,1,5,1d"],
        make_path("raw", "01_26_2024"): [header, "AA,a,1.5,-1.5,0", "BB,b,0.5,1,0.25"],
        make_path("raw", "02_02_2024"): ["Symbol,Company Name,1", "AA,a,3"],
        make_path("raw", "02_09_2024"): [header, "AA,a,3,4,"],
        make_path("raw", "02_16_2024"): [header, *make_lines(3, 4), 'BB,"cut ""off""'],
        make_path("raw", "02_23_2024"): [header],
        make_path("raw", "03_01_2024"): [
            "4,Symbol,1,1",
            "0.5,AA,5,1",
            "9,BB,2,7",
            "x,CC,4,3.5",
        ],
        make_path("raw", "latest"): [header, *make_lines(3, 9)],
        "raw/notes.txt": ["nothing here", "1,2,3,4"],
        make_path("raw/old", "01_05_2024"): [header, *make_lines(3, 4)],
        make_path("transformed", "1_5_2024"): [
            header,
            *make_lines(3, 1.5),
            "NA,no symbol,1,1,1",
        ],
        make_path("transformed", "01_19_2024"): [
            "Date,Company Name,Symbol,007,7,7,88,Symbol,,٣",
            "x,Alpha,AA,0.5,1e39,1,1e400,ZZ,1,1",
            "x,NULL,BB,0x1p1,0.25,2,Infinity,ZZ",
            "x,Gamma,CC,1\t,1 2,-0,1e-50",
        ],
        make_path("transformed", "12_08_2023"): [
            header,
            "AA,Renamed,1,,1",
            "AA,Renamed twice,0.5,,1",
            "NEW,New,0,0,0",
        ],
        make_path("transformed", "01_26_2024"): ["Symbol", "AA", "BB"],
        make_path("transformed", "02_02_2024"): ["Ticker,Name,1", "AA,a,1"],
        make_path("transformed", "02_09_2024"): [
            header,
            *make_lines(3, 1),
            "AA,a,1,1,1,",
        ],
        make_path("transformed", "02_30_2024"): [header, *make_lines(3, 2)],
        make_path("transformed", "03_08_2024"): ["Symbol,Company Name,91"],
        make_path("transformed", "03_15_2024"): ['Symbol,"Company', "AA,a"],
        "transformed/master_factor_betas_03_22_2024.CSV": [header, *make_lines(3, 1)],
        make_path("new_transformed", "01_05_2024"): [header, *make_lines(3, 1.5)],
        make_path("new_transformed", "02_02_2024"): [header, *make_lines(3, 1.6)],
        make_path("new_transformed", "12_08_2023"): [
            header,
            "AA,Older,0.25,1,1",
            ",Nameless,1,1,1",
        ],
        make_path("new_transformed", "12_01_2023"): [header, ",Nameless,1,1,1"],
        make_path("new_transformed", "11_24_2023"): [None],
        make_path("new_transformed", "11_17_2023"): ["  ", "AA,a,1"],
    }


def make_holdings_files() -> dict[str, list[str | None]]:
    valid_lines = ["Symbol,Weight", "AA,0.5", "BB,0.3", "CC,0.2"]
    return {
        "broad/BROAD_Holdings_01_05_2024.csv": [
            'Name,"Ticker, local",Weight (%)',
            '"a, b",AA,50%',
            "a,AA,1%0",
            "b,BB, 2.5e1 ",
            "c, AA,-5",
            "d,NA,900",
            "e,DD,",
            'f,EE,"1,5"',
            "g,FF,NA%",
            "h,GG,1e999",
            "footer",
            "",
            None,
        ],
        "broad/BROAD_Holdings_1_5_2024.csv": valid_lines,
        "broad/BROAD_Holdings_01_5_2024.csv": ["Symbol,Weight", "DD,1"],
        "broad/BROAD_Holdings_01_12_2024.csv": [
            "PCT,stock symbol,Benchmark Weight",
            "0.9%,AA,7",
            "1%,DD,7",
        ],
        "broad/BROAD_Holdings_01_19_2024.csv": valid_lines,
        "broad/BROAD_Holdings_01_26_2024.csv": [
            "Symbol,Weight",
            "AA,0.1",
            "AA,0.2",
            "BB,-0.3",
        ],
        "broad/BROAD_Holdings_02_02_2024.csv": valid_lines,
        "broad/BROAD_Holdings_02_09_2024.csv": valid_lines,
        "broad/BROAD_Holdings_03_01_2024.csv": valid_lines,
        "broad/BROAD_Holdings_11_24_2023.csv": ["Symbol,Weight", "GONE,1"],
        "broad/BROAD_Holdings_11_17_2023.csv": ["Symbol,Weight", "AA,bad"],
        "broad/BROAD_Holdings_04_05_2024.csv": ["Symbol,Pct,Weight", "AA,1,1"],
        "broad/BROAD_Holdings_04_12_2024.csv": ["Ticker Weight,Name", "AA,1"],
        "broad/BROAD_Holdings_04_19_2024.csv": ["Symbol,Shares", "AA,1"],
        "broad/BROAD_Holdings_04_26_2024.csv": ["Name,Weight", "AA,1"],
        "broad/BROAD_Holdings_05_03_2024.csv": [*valid_lines, "DD,0.1,extra"],
        "broad/BROAD_Holdings_05_10_2024.csv": ["Name,Shares", '"cut off'],
        "broad/BROAD_Holdings_05_17_2024.csv": [None],
        "broad/BROAD_Holdings_05_24_2024.csv": ["Symbol,Weight"],
        "broad/broad_Holdings_05_31_2024.csv": valid_lines,
        "broad/BROAD_Holdings_13_01_2024.csv": valid_lines,
        "broad/B.OAD_Holdings_01_05_2024.csv": valid_lines,
        "seven/007_Holdings_01_05_2024.csv": valid_lines,
        "seven/007_Holdings_06_02_2023.csv": ["Symbol,Weight", "GONE,1"],
        "größe/GRÖSSE 1=%20_Holdings_01_05_2024.csv": valid_lines,
        "unmatched/UNMATCHED_Holdings_01_05_2024.csv": ["Symbol,Weight", "GONE,1"],
        "rejected/REJECTED_Holdings.csv": valid_lines,
        "deep/er/est/NESTED_Holdings_01_05_2024.csv": valid_lines,
        "stray/STRAY_Holdings_01_05_2024.csv": valid_lines,
    }


def index_configs() -> list[tuple]:
    entries = [
        ("desk.json", "BROAD", "broad", "broad.csv"),
        (None, "BROAD", "elsewhere", "old.csv"),
        (None, "007", "nowhere", None),
        (None, "007", "seven", ""),
        (None, "B.OAD", "broad", "shared.csv"),
        ("desk.json", "TWIN", "twin", "shared.csv"),
        ("desk.json", "GRÖSSE 1=%20", "größe", "../größe+1 100%.csv"),
        ("desk.json", "UNMATCHED", "unmatched", None),
        ("desk.json", "REJECTED", "rejected", None),
        ("desk.json", "NESTED", "deep/er", None),
        ("desk.json", "A/B", "dee", "_hidden.csv.gz"),
        ("draft.json", "BROAD", "stray", None),
        ("draft.json", "STRAY", "", None),
        (None, None, "stray", None),
    ]
    table_paths = {
        "BROAD": ("_b", "all/b"),
        "TWIN": ("../t", "all"),
        "UNMATCHED": ("u", "u"),
        "007": ("7", "ü 7"),
    }
    return [
        (
            entry_id,
            file,
            name,
            name and name.title(),
            folder,
            None,
            *table_paths.get(name, (export and "h", "s")),
            export,
        )
        for entry_id, (file, name, folder, export) in enumerate(entries)
    ]


def beta_history() -> list[tuple]:
    rng, rows = random.Random(2), []
    for symbol_idx, symbol in enumerate([*SYMBOLS, None]):
        base_betas = [rng.uniform(-1, 1) for _ in range(FACTOR_COUNT)]
        for week, day in enumerate(FRIDAYS):
            if rng.random() < 0.1:
                continue
            betas = [beta + rng.gauss(0, 0.3) for beta in base_betas]
            for factor in rng.sample(range(FACTOR_COUNT), 4):
                betas[factor] = rng.choice([None, math.nan, math.inf, -math.inf])
            # Edge-case factors: constant, all null, varying only where the next factor is null, and with ties.
            betas[9], betas[10] = 0.1, None
            betas[11], betas[12] = (
                (0.3, rng.random()) if week % 2 else (rng.random(), None)
            )
            betas[13] = rng.choice([-1.5, -0.0, 0.0, 0.37, 1.5])
            name = (
                None
                if week < 2 and symbol_idx % 3 == 0
                else f"{symbol} {'Corp' if week < 5 else 'Assets'}"
            )
            rows.append(
                beta_row(symbol, day, betas, name, rng.choice([1, 1, 1, 6.999, 7, 30]))
            )
    day = FRIDAYS[3]
    return [
        *rows,
        *rows[5:8],
        beta_row("BB", day, [0.0, None, 1], "Zeta", 40),
        beta_row("BB", day, [-0.0, math.nan, 1], "Eta", 40),
        beta_row("BB", day, [0.0, 9, 1], None, 40),
        beta_row("BB", day, [-0.0, 9, 1], "😀", 40),
        beta_row("BB", day, [0.0, 9, 1], "￮", 40),
        beta_row("ONCE", day, [0.5, -0.5, None, 0.25]),
        beta_row("BLANK", day, []),
        beta_row("AA", date(2023, 6, 2), [1.0]),
    ]


def holdings_history() -> list[tuple]:
    rng, rows = random.Random(3), []
    for day in FRIDAYS:
        symbols = [
            symbol for symbol in [*SYMBOLS, "CASH", "BLANK"] if rng.random() < 0.8
        ]
        rows += [
            holding_row(
                "BROAD", symbol, rng.uniform(-0.02, 0.2), day, rng.choice([1, 1, 8])
            )
            for symbol in symbols
        ]
        rows += [
            holding_row("GRÖSSE 1=%20", symbol, 0.1, day)
            for symbol in SYMBOLS[:12]
            if rng.random() < 0.9
        ]
        rows += [
            holding_row("", symbol, weight, day)
            for symbol, weight in [("AA", 0.1), ("AA", 0.2), ("BB", 0.4)]
        ]
    for day in (FRIDAYS[2], FRIDAYS[-1]):
        rows += [
            holding_row("", "AA", -0.3, day, 9),
            holding_row("", "BB", -0.4, day, 9),
        ]
    month_ends = [
        date(2023, 6, 30),
        date(2023, 7, 1),
        date(2023, 8, 31),
        date(2023, 9, 29),
        date(2023, 9, 30),
    ]
    rows += [
        holding_row("MONTHLY", symbol, 0.25, day)
        for day in month_ends
        for symbol in SYMBOLS[:4]
    ]
    baskets = {
        "TWIN": SYMBOLS[:6],
        "B.OAD": SYMBOLS[:6],
        "A/B": SYMBOLS[1:8],
        "TINY": SYMBOLS[:4],
        "TINY TOO": SYMBOLS[:4],
        **{
            f"LINK{i}": [f"S{member}" for member in range(3 * i, 3 * i + 9)]
            for i in range(7)
        },
    }
    rows += [
        holding_row(name, symbol, 0.5, FRIDAYS[3])
        for name, members in baskets.items()
        for symbol in members
    ]
    rows += [
        holding_row("ZERO", "BB", 0.0, FRIDAYS[3]),
        holding_row("007", "AA", 1.0, date(2023, 6, 2)),
    ]
    return [*rows, *rows[:3]]


def report_requests() -> list[tuple]:
    early_date, late_date = FRIDAYS[2], FRIDAYS[10]
    requests = [
        ("BROAD", "aa", None, None, None),
        ("BROAD", "aa", None, None, None),
        ("BROAD", "Bb", [0, 3, 3, None, 89, 11, 10, 2, 88, 1], early_date, late_date),
        ("BROAD", "straße", [88, 1], early_date, None),
        ("BROAD", "AA", [], None, None),
        ("BROAD", "AA", [None, 4], late_date, early_date),
        ("BROAD", "blank", None, None, None),
        ("", "once", None, None, late_date),
        ("", "CC", [2], None, None),
        ("broad", "AA", None, None, None),
        ("LINK0", "AA", None, None, None),
        *(
            ("BROAD", ticker, None, None, None)
            for ticker in ["", "a", "A.*", "_", "aabbccddeeffgghhii%", "aa "]
        ),
        ("BROAD", None, None, None, None),
        ("", None, [1, 1, 7, 8, 69, 99, None], early_date, late_date),
        ("BROAD", None, [], None, None),
        ("BROAD", None, None, late_date, early_date),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def make_edge_case_tables() -> Tables:
    return {
        **make_delivery_tables("snapshot", make_snapshot_files()),
        **make_delivery_tables("holdings", make_holdings_files()),
        "index_configs": index_configs(),
        "beta_history": beta_history(),
        "holdings_history": holdings_history(),
        "report_requests": report_requests(),
    }
