"""Synthetic edge-case test rows for every input format. Many are deliberately malformed."""

from __future__ import annotations

from datetime import datetime, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
SUNDAY_NIGHT = datetime(2025, 8, 31, 23, 59, 59, 999_999, timezone.utc)
MONDAY = datetime(2025, 9, 1, tzinfo=timezone.utc)

EDGE_CASE_ROWS = {
    "ratings": [
        (None, 1, 3.0, MONDAY),
        (1, None, 3.0, MONDAY),
        (1, 1, None, MONDAY),
        (1, 1, nan, MONDAY),
        (1, 1, inf, MONDAY),
        (1, 1, 4.0, MONDAY),
        (1, 1, 4.0, MONDAY),
        (1, 1, 4.5, MONDAY),
        (1, 0, 1.0, None),
        (1, SMALLEST, 5.0, SUNDAY_NIGHT),
        (LARGEST, 1, 5.0, SUNDAY_NIGHT),
        (LARGEST, 0, -2.0, MONDAY),
        (LARGEST, LARGEST, 0.0, None),
        (0, SMALLEST, 2.0, MONDAY),
        *[(-5, movie_id, 0.1, MONDAY) for movie_id in (0, 1, 2)],
    ],
    "movies": [
        (1, None, None),
        (1, "Zebra", "A"),
        (1, "Émile", "B"),
        (LARGEST, None, None),
    ],
    "hot_movies": [
        (1, 9.9, "shared"),
        (0, nan, None),
        (2, inf, None),
        (SMALLEST, 9.9, None),
    ],
    "rec_requests": [
        (-1, None, None, None, MONDAY),
        (-1, None, None, None, MONDAY),
        (-2, 0, 1, 100, MONDAY),
        (-3, 0, SMALLEST, 1, MONDAY),
        (-4, 1, 1, -3, MONDAY),
        (-5, 404, 1, 500, MONDAY),
    ],
    "preferences": [
        *[(1, 1, 1.0), (1, 2, 2.0), (1, 3, nan), (1, 4, 5.0)],
        *[(2, 1, 0.1), (2, 2, 0.1), (2, 4, 0.1)],
        *[(SMALLEST, 1, 5.0), (SMALLEST, 2, 1.0), (SMALLEST, LARGEST, 3.0)],
        (3, 9, inf),
    ],
}

NUMERIC_LINES = [
    "",
    " ",
    ",,",
    "#1,1,3",
    "1,1",
    "1;1;3",
    "+1,001,2.",
    " 1 , 2 , .5e1 ,ignored",
    "\t1\t,\t4\t,\t3\t",
    "1,2,",
    "2,4, ",
    "2,4,4,9999999999",
    "2,2,4,10000000000",
    "2,1,1,-1",
    "7,7,",
    f"1,1,1,{int(MONDAY.timestamp())}",
    f"{SMALLEST},{LARGEST},-0",
    f"{LARGEST + 1},1,3",
    "1.0,1,3",
    "１,1,3",
    "1,1e1,3",
    *(
        f"1,5,{value}"
        for value in ("NaN", "Infinity", "1e999", "3d", "0x10", "1_0", ".", "3 4")
    ),
]

EDGE_CASE_LINES = {
    "preference_lines": NUMERIC_LINES,
    "rating_lines": NUMERIC_LINES,
    "named_rating_lines": [
        *NUMERIC_LINES,
        "é,1,3",
        "é,1,3",
        "Ann,1,3",
        "ann ,1,3",
        "🎬,1,3",
    ],
    "movie_lines": [
        "3",
        "x,Title",
        "1,",
        ' 2\t," Long Road, The ""II"" ",Drama',
        '4,"never closed, at all',
        '5, "not quoted, after a space"',
        '6,""',
        '6,""""',
        '7,"early" end,x',
        '8,"' + 'very "" long, ' * 2_000 + '"',
    ],
    "basket_lines": [
        "",
        ",,,",
        *["A,A,B,,", " , A,a,A", "_x,x_,x_y_z,Ｚ_1,🎁_1"] * 3,
        *["twice,A"] * 2,
        *[",".join(f"S_{i}" for i in range(8))] * 3,
    ],
}


def copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending edge-case rows to each."""
    for name in [*EDGE_CASE_ROWS, *EDGE_CASE_LINES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in EDGE_CASE_ROWS:
            records = [
                dict(zip(table.column_names, row, strict=True))
                for row in EDGE_CASE_ROWS[name]
            ]
        else:
            numbered_lines = enumerate(
                EDGE_CASE_LINES[name], pc.max(table["line_no"]).as_py() + 10
            )
            records = [
                {"line_no": n, "file_name": "odd.csv", "line": line}
                for n, line in numbered_lines
            ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
