"""Input tables with a high proportion of edge cases.

All data is synthetic, and many values and files are intentionally malformed.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date
from pathlib import Path
from tests.building import ARROW_SCHEMAS, append_input_file

STREETS = [
    *(f"Street {number}" for number in range(1, 25)),
    *(
        "Old Mill",
        "old mill",
        "Old-Mill",
        "Old\N{NO-BREAK SPACE}Mill",
        "\tOld Mill",
        " Old Mill ",
    ),
    *(
        "Old Mill\N{RIGHT-TO-LEFT MARK}",
        "Old Mil",
        'רמב"ם',
        "הדקל",
        "Quay, North",
        "#1",
        "-",
        "🌳 Row",
    ),
    *(
        "null",
        "NaN",
        "\ufeffMark",
        "a\x00b",
        "\t",
        "x" * 3_000,
        "x" * 2_999 + "y",
        "\N{FULLWIDTH TILDE}",
    ),
]
BOUNDARY_TIMES = [
    *("31/12/2022 23:59", "01/01/2023 0:00", "31/12/2023 00:00", "31/12/2023 0:01"),
    *("01/01/2024 0:00", "29/02/2024 8:00", "01/06/2003 8:00", "31/12/2099 23:00"),
    *("01/01/0001 0:00", "10/10/1582 8:00", "31/12/9999 23:59", "26/03/2023 2:30"),
]
INVALID_TIMES = [
    None,
    " ",
    "29/02/2023 8:00",
    "01/03/2023 24:00",
    " 01/03/2023 8:00",
    "1/3/2023 8:00",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    "0",
    "00",
    " 7 ",
    "+8",
    "-9",
    "1.5",
    "n/a",
    "2147483648",
    "-0",
    "\x015",
]
EDGE_CASE_AREAS = [None, math.nan, math.inf, 0.0, -0.0, 1e-300, -2.5, 100.0, 1e6]
EDGE_CASE_COORDINATES = [None, 0.0, -5.0, math.nan, math.inf]
EDGE_CASE_IMPORT_TIMES = [
    None,
    "",
    "01/06/2023 3:00:00",
    "01/06/2023 03:00:00",
    "31/12/9999 23:59:59",
]
EDGE_CASE_ADDRESSES = [None, " ", "OLD MILL", "Street 77", "🌲 Row"]


def write_empty_tables(data_dir: Path) -> str:
    for table_name in ARROW_SCHEMAS:
        append_input_file(
            data_dir,
            table_name,
            _make_policy_rows() if table_name == "compensation_policies" else [],
        )
    return str(data_dir)


def _make_policy_rows() -> list[dict]:
    year_bounds = (date(2023, 1, 1), date(2023, 12, 31))
    rows = [
        ("standard", *year_bounds, 100, 10_000, False, True, False, False),
        ("cheap", *year_bounds, 12.5, 500, False, False, False, False),
        ("corrected", *year_bounds, 100, 10_000, True, False, True, True),
        (
            "one day",
            year_bounds[1],
            year_bounds[1],
            100,
            10_000,
            True,
            True,
            False,
            False,
        ),
        (
            "backwards",
            year_bounds[1],
            year_bounds[0],
            100,
            10_000,
            True,
            True,
            False,
            True,
        ),
        (
            "decades",
            date(1960, 1, 1),
            date(2030, 1, 1),
            100,
            10_000,
            False,
            True,
            True,
            False,
        ),
    ]
    return [
        dict(zip(ARROW_SCHEMAS["compensation_policies"], (policy_id, *row)))
        for policy_id, row in enumerate(rows)
    ]
