"""Golden dataset of ten log rows, small enough to compute the expected mart and reports by hand."""

from tests.support import make_log_row

DEPARTMENTS = [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]

LOGS = [
    make_log_row(
        student,
        course,
        week,
        events,
        depart=department,
        namer_level=grade,
        leveled=level,
        name_osno=funding,
    )
    for student, course, week, events, department, grade, level, funding in [
        (1, 10, 1, 10, 1, 4, 1, 1),
        (1, 10, 2, 0, 1, 4, 1, 1),
        (1, 10, 3, 10, 2, 5, 1, 1),
        (2, 10, 1, 3, 1, 2, 2, 2),
        (2, 10, 1, 4, 1, 2, 2, 2),
        (2, 10, 2, 5, 1, 2, 9, 2),
        (3, 10, 1, 0, 1, 3, 3, None),
        (1, 20, 1, None, 99, 5, 1, 1),
        (1, 20, 2, 1, 99, 5, 1, 1),
        (4, 20, 1, None, 2, None, 4, 3),
    ]
]
