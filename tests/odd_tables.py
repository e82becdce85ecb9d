"""Small synthetic test tables covering edge cases and malformed rows."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (nan, 0.0),
    (0.0, inf),
    (1e30, 2.0),
    (-1.1e9, 0.0),
]

# Deliberately malformed or unusual lines.
EDGE_CASE_POINT_LINES = [
    *(
        None,
        "",
        " \t",
        "x,y",
        "7",
        "1;2",
        "nan,0",
        "inf,0",
        "1.5f,2",
        "0x1p3,1",
        "1_000,2",
    ),
    *('"1","2"', ",", "1,", "1,,2", "1e30,0", "1e999,0", "1, 2", "３,1", "1,2 "),
    *("+.5,3.", " 007.1\t, 1.5E+01 ,extra,fields", "-0,-0.0", "2,3," + "z" * 5000),
]
EDGE_CASE_ITEM_LINES = [
    *(None, "", "\t ", "7.0", "1e3", "1_000", "0x1F", "4 5", "-", "+-3", " 7", "４"),
    *("7\x0b", "9223372036854775808", "-9223372036854775809", "1" * 4000),
    *(" 7 ", "+7", "0" * 40 + "7", "-0", "9223372036854775807", "-9223372036854775808"),
]


def make_edge_case_positions(rng: np.random.Generator) -> list[tuple[float, float]]:
    """Generate shuffled 2D positions that cover clustering edge cases.

    About a third are duplicates at the origin. The rest are a very dense cluster, a grid with
    tied distances, Gaussian blobs, uniform noise and outliers.
    """
    point_groups = [
        np.zeros((300, 2)) * rng.choice([-1.0, 1.0], (300, 2)),
        rng.normal((0.45, 0.1), 1e-7, (70, 2)),
        rng.integers(-30, -20, (120, 2)) * 0.125,
        rng.normal((3, -2), 0.45, (220, 2)),
        rng.normal((-31.9, 32), (1.2, 0.1), (130, 2)),
        rng.uniform(-6, 6, (90, 2)),
        [(400.0, -300.0), (400.0, -300.0), (-250.0, 90.0)],
    ]
    return [
        tuple(position)
        for position in rng.permutation(np.concatenate(point_groups)).tolist()
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = np.random.default_rng(7)

    def write(table_name: str, add_duplicates: bool = False, **columns) -> None:
        table = pa.table(columns)
        indices = np.arange(table.num_rows)
        if add_duplicates:
            indices = np.concatenate(
                [indices, rng.choice(indices, 60), np.full(len(indices) // 2, 11)]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), output_dir / f"{table_name}.parquet"
        )

    def make_ids(n: int) -> np.ndarray:
        sorted_ids = np.cumsum(rng.integers(1, 4, n)) - n
        return np.where(sorted_ids > n // 2, sorted_ids + 2**60, sorted_ids)

    def sample(values: list, n: int) -> list:
        return [values[index] for index in rng.integers(len(values), size=n)]

    def make_timestamps(n: int) -> list:
        # Use 30-minute steps over three days with a gap, so that some timestamps are equal and
        # others are exactly 24 hours apart.
        offsets = [
            timedelta(minutes=30 * step) for step in [*range(96), *range(144, 192)]
        ]
        return sample([None, *(datetime(2025, 3, 8) + offset for offset in offsets)], n)

    def make_stream_columns(n: int) -> dict:
        ports = pa.array(sample([1, 1, 1, 2, 3], n), pa.int32())
        return {
            "seq": make_ids(n),
            "batch_id": np.sort(rng.integers(0, 12, n) ** 2),
            "port": ports,
        }

    x, y = zip(*make_edge_case_positions(rng), *INVALID_POSITIONS)
    point_ids = make_ids(len(x))
    source_ids = [*sample([1, 1, 1, 2, None], len(x) - 8), 3, 4, *[5] * 6]
    write("points", point_id=point_ids, source_id=source_ids, x=x, y=y)
    reviewed_ids = sample([*point_ids[::3], 10**12], 400)
    noise_labels = sample([True, False, False, None], 400)
    write(
        "point_reviews",
        review_id=make_ids(400),
        point_id=reviewed_ids,
        is_noise=noise_labels,
    )

    x, y = zip(*make_edge_case_positions(rng), *INVALID_POSITIONS)
    arrival_id, batch_id, _ = make_stream_columns(len(x)).values()
    seen_at = make_timestamps(len(x))
    write(
        "point_feed",
        True,
        arrival_id=arrival_id,
        batch_id=batch_id,
        seen_at=seen_at,
        x=x,
        y=y,
    )

    x, y = zip(*rng.integers(-3, 4, (30, 2)).astype(float).tolist(), *INVALID_POSITIONS)
    plan_names = sample(["wide", "Wide", "wide ", "", None], len(x))
    write("sites", site_id=make_ids(len(x)), plan_name=plan_names, x=x, y=y)
    write("landmarks", landmark_id=make_ids(20), x=x[-20:], y=y[-20:])

    lines = [f"{x!r},{y!r}" for x, y in make_edge_case_positions(rng)]
    lines[500:500] = EDGE_CASE_POINT_LINES
    file_names = sorted(
        sample(["a.csv", "b.csv", "b.csv", "b.csv", "B.csv"], len(lines))
    )
    write("point_lines", line_id=make_ids(len(lines)), file_name=file_names, line=lines)

    boundary_values = [None, 0, -1, 2**63 - 1, -(2**63), 2**53, 2**53 + 1] * 5
    items = sample([*boundary_values, *[7] * 150, *[8] * 30, *range(100, 330)], 900)
    write(
        "item_arrivals",
        True,
        **make_stream_columns(900),
        sent_at=make_timestamps(900),
        item=items,
    )
    lines = [str(item) for item in items]
    lines[200:200] = EDGE_CASE_ITEM_LINES
    write("item_lines", True, **make_stream_columns(len(lines)), line=lines)

    values = sample([None, nan, 1e12, *rng.exponential(30, 150)], 400)
    write(
        "events",
        True,
        event_id=rng.integers(0, 100, 400),
        ts=make_timestamps(400),
        value=values,
    )
    return str(output_dir)
