"""Small student tables covering edge cases. All data, including malformed lines, is synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cohortstats.sources.tables import SCHEMAS
from tests.support import create_arrow_table

NAN, INF = float("nan"), float("inf")
EXPORT_HEADER = "student_id,school_id,Age,Race,Romantic,GoOut,AttendanceRate,GPA,study_hours,remarks"
RACES = ["Avrelo"] * 9 + ["Bontik"] * 4
RACES += [" avrelo", "AVRELO", "Fen, Talu", "É", "é", "NA", "", None]
REMARKS = [None] * 6
REMARKS += [
    'say "hi"',
    "back\\",
    '\\"',
    " padded ",
    "#1",
    "a,b",
    "🙂 ж",
    "\t",
    "x" * 30_000,
]
TERMS = [20221, 20222, 20241, 20242, None]

# The first timestamp falls in a daylight saving time gap in the tests' time zone.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12, 0, 0, 1),
]

UPLOADS = [
    [
        "\N{BYTE ORDER MARK}Student ID, Age ,Race,G.P.A.",
        "1,16,Avrelo,3.5",
        "1,16,Avrelo,3.5",
        '"2"," +17 ","Fen, ""T""",-0',
        "   ",
        "3,NA,n/a,NULL",
        "4,2147483648,x,1",
        "9223372036854775808,1,x,1",
        "-9223372036854775808,-2147483648,x,0000000000000000000000001",
        "5,\N{FULLWIDTH DIGIT THREE},x,1",
        "6,16,x,.5",
        "7,16,x,1e3",
        "8,16\t,x,1",
        '9,16,"open,1',
        '10,16,a"b,1',
        '11,16,"a" ,1',
        '12,16, "a",1',
        "13,16,x",
        "14,16,x,1,",
        "15,16," + '"' + 'a""' * 20_000 + '",2',
        "Student ID, Age ,Race,G.P.A.",
    ],
    [
        "gpa,GPA,,when,job,big",
        "1,x,,2024-02-29,TRUE,2147483648",
        "2.5,y,,2023-01-01,false,-1",
    ],
    ["gpa,when,flag", "1,2023-02-29,true", "2,2023-02-28,1"],
    ["age,mark", "16,3"],
    ['gpa,"age', "3,16"],
    ["  ", "3,16"],
    ["\N{BYTE ORDER MARK}", "3"],
    ['\N{BYTE ORDER MARK}"gpa"', '""', "4", "\N{BYTE ORDER MARK}4"],
    ["gpa,age"],
    [None, "3,16"],
    ["goout,gpa", *(f"{i % 7},{i / 100}" for i in range(300))],
]

THRESHOLD_SETS = {
    "usual": ["GoOut,3,false", "AttendanceRate,0.8,true"],
    "fractions": ["age,15.5,false", " AGE , 17.5 ,TRUE"],
    "padded_flag": ["gpa,3, true"],
    "contradiction": ["gpa,3,", "gpa,2,true"],
    "far_bounds": [
        "age,1e300,true",
        "goout,-3e9,false",
        "test_score,.5,false",
        "gpa,5.,true",
    ],
    "above_all": ["test_score,1e308,false"],
    "overflow": ["gpa,1e999,true"],
    "underscore": ["gpa,1_0,true"],
    "not_swept": ["study_hours,1,true"],
    "text_column": ["gpa,1,false", "race,1,true"],
    "it's \\ null": [None],
}


def write_edge_case_tables(folder: Path) -> None:
    """Write all eight tables. One school and one GPA each account for about a third of records."""
    rng = random.Random(5)
    records = [_random_record(rng, record_id) for record_id in range(-3, 1500)]
    records += [records[20]] * 400 + rng.sample(records, 60)
    rng.shuffle(records)
    corrections = [
        _random_correction(rng, correction_id) for correction_id in range(300)
    ]
    responses = [_random_response(rng, index) for index in range(200)]
    gpa_lists = [
        None,
        [],
        [None],
        [3.0],
        [NAN, 1.0],
        [NAN, NAN, 1.0],
        [0.0, -0.0, -1.0],
        [INF, INF],
    ]
    gpa_lists += [
        [rng.choice([None, 1.5, 2.0, 4.0]) for _ in range(size)] for size in range(30)
    ]
    tables = {
        "student_records": records,
        "record_corrections": corrections + corrections[:20],
        "student_surveys": responses + responses[:9],
        "class_gpa_lists": [
            (i, [None, 4, 7, 99][i % 4], gpas) for i, gpas in enumerate(gpa_lists)
        ],
        "schools": [_random_school(rng, school_id) for school_id in range(-2, 25)],
        "threshold_args": [
            (name, position, text)
            for name, texts in THRESHOLD_SETS.items()
            for position, text in enumerate(texts, start=1)
        ],
        "export_lines": line_rows(
            [
                _build_export_lines(records[:1200]),
                _build_export_lines([]),
                _build_export_lines(records[1200:]),
            ]
        ),
        "upload_lines": line_rows(UPLOADS),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write one student table to Parquet, with small row groups to allow data skipping."""
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]),
        folder / f"{name}.parquet",
        row_group_size=200,
    )


def line_rows(files: Sequence[Sequence[str | None]]) -> list[tuple]:
    """Convert files to (file_id, line_no, line_text) rows. A None entry skips that line number."""
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def record_row(record_id: int, **values) -> tuple:
    """Build a ``student_records`` row. Columns other than ``received_at`` default to null."""
    return _row(
        "student_records",
        {"record_id": record_id, "received_at": TIMESTAMPS[0], **values},
    )


def correction_row(
    correction_id: int, record_id: int, corrected_at: datetime, **values
) -> tuple:
    """Build a ``record_corrections`` row. Columns other than ``received_at`` default to null."""
    ids = {"correction_id": correction_id, "record_id": record_id}
    timestamps = {"corrected_at": corrected_at, "received_at": corrected_at}
    return _row("record_corrections", ids | timestamps | values)


def _row(table: str, values: dict) -> tuple:
    return tuple(values.get(column.split()[0]) for column in SCHEMAS[table].split(","))


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else default


def _values(rng: random.Random) -> tuple:
    """Generate the nine columns from student_id to gpa. Non-finite GPAs occur in only one group."""
    school_id = rng.choice([7, rng.randrange(6), rng.randrange(30)])
    gpa = rng.choice(
        [3.0, 3.0, 4.0, round(rng.uniform(2, 4), 1), *[rng.gauss(3, 0.4)] * 2]
    )
    is_non_finite = rng.random() < 0.01
    return (
        _maybe_edge_case(rng, rng.choice([1, rng.randrange(300), rng.randrange(300)])),
        28 if is_non_finite else _maybe_edge_case(rng, school_id),
        20221 if is_non_finite else rng.choice(TERMS),
        _maybe_edge_case(rng, rng.randint(14, 18), -1, 116),
        "Eskori" if is_non_finite else rng.choice(RACES),
        _maybe_edge_case(rng, rng.randint(0, 1), 2),
        9 if is_non_finite else _maybe_edge_case(rng, rng.randint(1, 5), 0),
        (
            None
            if school_id == 3
            else _maybe_edge_case(rng, rng.randrange(8, 21) / 20, 85.0, NAN, -0.0)
        ),
        (
            rng.choice([NAN, NAN, INF, -INF])
            if is_non_finite
            else (
                None
                if school_id == 4
                else _maybe_edge_case(rng, gpa, -1.0, 0.0, -0.0, 4.0000001, 1e4)
            )
        ),
    )


def _random_record(rng: random.Random, record_id: int) -> tuple:
    received_at = rng.choice(TIMESTAMPS)
    delay = rng.choice(
        [timedelta(hours=168), timedelta(hours=168, microseconds=1), -timedelta(1)]
    )
    return (
        record_id,
        *_values(rng),
        _maybe_edge_case(rng, round(rng.uniform(0, 5), 1), NAN, INF),
        _maybe_edge_case(rng, rng.randint(1, 5)),
        _maybe_edge_case(rng, float(rng.randint(30, 100)), NAN),
        rng.choice([True, False, None]),
        rng.choice(["basic", "Basic ", "degree", None]),
        rng.choice([*REMARKS, "", "two\r\nlines"]) if record_id < 200 else None,
        _maybe_edge_case(rng, received_at - delay),
        received_at,
    )


def _random_correction(rng: random.Random, correction_id: int) -> tuple:
    record_id = rng.choice([11, rng.randrange(100), rng.randrange(1400, 1600)])
    withdrawn = rng.choice([True, False, False, None])
    return (
        correction_id,
        record_id,
        withdrawn,
        *_values(rng),
        rng.choice(TIMESTAMPS),
        rng.choice(TIMESTAMPS),
    )


def _random_response(rng: random.Random, index: int) -> tuple:
    return (
        2**60 + index,
        _maybe_edge_case(rng, rng.randrange(150)),
        _maybe_edge_case(rng, date(2023, 3, rng.randint(1, 20))),
        _maybe_edge_case(rng, rng.choice(TIMESTAMPS)),
        *(_maybe_edge_case(rng, rng.randint(1, 5), 99) for _ in range(22)),
        3,
        None,
        *(_maybe_edge_case(rng, rng.randrange(5) / 2, NAN) for _ in range(4)),
        *(rng.choice([True, False, None]) for _ in range(3)),
        *(
            rng.choice(["bus", "Bus", " bus ", "", " ", "GÉO", "géo", None])
            for _ in range(5)
        ),
        1,
        None,
    )


def _random_school(rng: random.Random, school_id: int) -> tuple:
    name = rng.choice(["A", None])
    district = rng.choice([1, 2, None])
    return (school_id, name, district, rng.choice(["N", "n", None]), None)


def _build_export_lines(records: Sequence[tuple]) -> list[str]:
    lines = [EXPORT_HEADER, ""]
    for record in records:
        fields = [
            record[1],
            record[2],
            *record[4:11],
            (record[15] or "").replace("\r\n", " "),
        ]
        formatted_fields = [
            "NaN" if f != f else {INF: "Inf", -INF: "-Inf"}.get(f, f) for f in fields
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(formatted_fields)
        lines.append(
            buffer.getvalue().rstrip(",") if record[0] < 500 else buffer.getvalue()
        )
    return [*lines, "  "]
