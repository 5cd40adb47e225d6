"""Small edge-case portal tables with frequent nulls, ties, duplicates and extreme values.

All rows, including the malformed text, are synthetic test data.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from termlens import schemas

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1

_STUDENTS = [*range(1, 25), 0, -5, BIGINT_MAX, -BIGINT_MAX - 1]
_COURSES = [*range(100, 122), 0, -7, BIGINT_MAX]
_EDGE_CASE_WEEKS = [
    None,
    -3,
    0,
    1,
    2,
    52,
    53,
    54,
    63,
    64,
    70,
    99,
    INT_MAX,
    -INT_MAX - 1,
]
_CATEGORICAL_VALUES = {
    "namer_level": [2, 3, 4, 5, 2, 3, 4, 5, 0, 7, None],
    "name_vatt": [
        "Экзамен",
        "экзамен ",
        "Зачёт, устно",
        'Проект "Макет"',
        "a\\b",
        "",
        "NULL",
        "я" * 255,
        None,
    ],
    "depart": [1, 2, 3, 4, 5, 6, 7, 8, -1, 77, BIGINT_MAX, None],
    "name_osno": [1, 2, 1, 2, 0, 3, None],
    "name_formopril": [1, 2, None],
    "leveled": [1, 2, 3, 4, 9, None],
    "num_sem": [2, 4, 6, -1, None],
    "kurs": [1, 2, 5, 6, 7, 8, None],
    "date_vatt": [date(2024, 3, 5), date(2024, 12, 30), date(2021, 1, 1), None],
}

DEPARTMENTS = [
    (1, "Альфа"),
    (1, "Альфа"),
    (2, "Бета"),
    (2, "Бета-2"),
    (3, "Бета"),
    (4, None),
    (5, None),
    (5, "альфа"),
    (6, ""),
    (7, 'Центр "Луч", филиал'),
    (8, "Бета "),
    (-1, "\U0001d400"),
    (BIGINT_MAX, "Ａ"),
    (50, "Ёмкость"),
    (51, "Е\u0308мкость"),
    (52, "БETA"),
    (None, "Без кода"),
]

_RUN_BOUNDARIES = [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 6, 30, 1, 59, 59, 999999),
    datetime(2024, 6, 30, 2),
    datetime(2024, 7, 3, 2),
    datetime(2024, 7, 8, 2),
    datetime(2024, 7, 9),
]
_UNPARSEABLE_VALUES = [
    "",
    "н/д",
    "1 204",
    "1,234,5",
    "31.02.2024",
    "14.06.24",
    "2024-06-14",
    "1d",
    "0x10",
    "я" * 256,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every portal table, keyed by table name."""
    rng = Random(seed)
    enrolments = [
        (student, course)
        for student in _STUDENTS
        for course in rng.sample(_COURSES, rng.randint(1, 5))
    ]
    enrolments += [(None, 100), (3, None), (None, None), (None, 999)]
    logs = _generate_logs(rng, enrolments, weeks=range(6, 22))
    new_enrolments = [(student, rng.choice(_COURSES)) for student in range(30, 50)]
    staging_rows = [
        _format_export_row(rng, row, spoil=0.01) for row in rng.sample(logs, 200)
    ]
    string_columns = [
        field.name
        for field in schemas.LOOSE_LOGS
        if field.dataType.typeName() == "string"
    ]
    partially_typed_rows = [
        row | {name: staging_row[name] for name in string_columns}
        for row, staging_row in zip(logs, staging_rows)
    ]
    return {
        "user_logs": logs,
        "log_feed": _generate_messages(
            rng,
            _generate_logs(
                rng,
                enrolments[::2] + enrolments[-4:] + new_enrolments,
                weeks=range(19, 25),
            ),
        ),
        "user_logs_staging": staging_rows + staging_rows[:5],
        "user_logs_loose": partially_typed_rows + partially_typed_rows[:5],
        "log_csv_lines": _generate_log_files(rng, logs),
        "departments": DEPARTMENTS,
        "department_csv_lines": _build_archive_rows(
            [
                [
                    "id,name",
                    " 1,Альфа-новая",
                    "+2,",
                    "03,Гамма",
                    '3,"А, ""Б"""',
                    '6,""',
                    ",Без кода",
                    "77,Найденная",
                ],
                ["id,name", "7,Отвергнутая", "8,Маяки, буи"],
                ["5,Заголовок", "4,Дельта", "4,Дельта"],
            ]
        ),
    }


def _generate_logs(rng: Random, enrolments: list[tuple], weeks: range) -> list[dict]:
    rows = []
    for student, course in enrolments:
        defaults = {
            name: rng.choice(values) for name, values in _CATEGORICAL_VALUES.items()
        }
        counter_values = rng.choices(
            [[0, 0, 1, 2, 5, 40], [0, 3, -1, None], [0], [None], [-1]], [12, 4, 2, 1, 1]
        )[0]
        logged_weeks = [week for week in weeks if rng.random() < 0.7] + rng.sample(
            _EDGE_CASE_WEEKS, rng.randint(0, 3)
        )
        for week in rng.choices([logged_weeks, logged_weeks[-2:], [None]], [10, 2, 1])[
            0
        ]:
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                row = {"userid": student, "courseid": course, "num_week": week}
                row |= {name: rng.choice(counter_values) for name in schemas.COUNTERS}
                row |= {name: _generate_average(rng) for name in schemas.AVERAGES}
                row |= {
                    name: (
                        rng.choice(_CATEGORICAL_VALUES[name])
                        if rng.random() < 0.06
                        else defaults[name]
                    )
                    for name in defaults
                }
                if rng.random() < 0.004:
                    row |= dict.fromkeys(schemas.COUNTERS, INT_MAX)
                rows += [row] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def _generate_average(rng: Random) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([None, math.nan, math.inf, -math.inf, -50.0, 1e6])
    return round(rng.expovariate(0.3), rng.choice([0, 2]))


def _generate_messages(rng: Random, rows: list[dict]) -> list[dict]:
    def generate_sent_at() -> datetime:
        if rng.random() < 0.25:
            return rng.choice(_RUN_BOUNDARIES)
        return datetime(2024, 7, 1) + timedelta(minutes=30 * rng.randrange(7 * 48))

    messages = [
        {"message_id": 10**10 + index, "sent_at": generate_sent_at(), **row}
        for index, row in enumerate(rows)
    ]
    return messages + rng.choices(messages, k=40)


def _format_export_row(rng: Random, row: dict, spoil: float) -> dict:
    """Format a row's values as export strings, making each one unparseable with probability ``spoil``."""

    def format_value(value) -> str | None:
        if rng.random() < spoil:
            return rng.choice(_UNPARSEABLE_VALUES)
        if isinstance(value, date):
            return rng.choice(
                [f"{value:%d.%m.%Y}", f" {value.day}.{value.month}.{value.year} "]
            )
        if isinstance(value, float):
            variants = [
                f"{value}",
                f"{value} ".replace(".", ","),
                f"{value:.4E}".replace(".", ","),
            ]
            return rng.choice(variants) if math.isfinite(value) else "NaN"
        if isinstance(value, int):
            return rng.choice([f"{value}", f" {value} ", f"{value:+03d}"])
        return value

    return {name: format_value(row[name]) for name in schemas.LOGS.names}


def format_csv_line(values, quote_all: bool = False) -> str:
    """Format strings and nulls as a single CSV line."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        skip_quoting = value and not quote_all and not set(value) & set(',"')
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values))


def _generate_log_files(rng: Random, logs: list[dict]) -> list[tuple]:
    def sample_lines(
        count: int, spoil: float = 0.0, quote_all: bool = False
    ) -> list[str]:
        return [
            format_csv_line(_format_export_row(rng, row, spoil).values(), quote_all)
            for row in rng.sample(logs, count)
        ]

    header = ",".join(schemas.LOGS.names)
    (valid_line,) = sample_lines(1)
    valid_files = [
        [header, *sample_lines(120), valid_line, valid_line],
        ["﻿" + header.upper(), *sample_lines(60, quote_all=True)],
        [valid_line, valid_line, *sample_lines(20)],
        ["", *sample_lines(5)],
        [header],
    ]
    malformed_lines = [
        "",
        header,
        valid_line + ",1",
        valid_line.partition(",")[2],
        valid_line + '"',
        *sample_lines(2, spoil=0.3),
    ]
    return _build_archive_rows(
        valid_files
        + [
            [header, *sample_lines(3), line, *sample_lines(2)]
            for line in malformed_lines
        ]
    )


def _build_archive_rows(files: list[list[str]]) -> list[tuple]:
    """Return (file id, line number, line) rows in reverse order. Only the first file has consecutive line numbers."""
    rows = [
        (file_id, file_id * position, line)
        for file_id, lines in enumerate(files, start=1)
        for position, line in enumerate(lines, start=1)
    ]
    return rows[::-1]
