"""Build small raw tables for tests: the same layouts as the real tables, written to a folder."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def write_tables(folder: str, **tables) -> str:
    """Write each keyword argument (a list of row dicts) as ``<name>.parquet`` in ``folder``."""
    schemas = {
        "point_lines": pa.schema([("src", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())]),
        "rect_lines": pa.schema([("src", pa.string()), ("line", pa.string())]),
        "seed_lines": pa.schema([("set_id", pa.int64()), ("line", pa.string())]),
        "window_args": pa.schema([("window_id", pa.int64())] + [(b, pa.int64()) for b in ("x1", "y1", "x2", "y2")]),
        "record_lines": pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    }
    os.makedirs(folder, exist_ok=True)
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(rows, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def points(*xy, src="pts/a.txt", landed_at=T0):
    return [{"src": src, "landed_at": landed_at, "line": f"{x},{y}"} for x, y in xy]


def rects(*specs, src="zones/r.txt"):
    return [{"src": src, "line": s} for s in specs]


def record_file(path: str, text: str):
    return [{"path": path, "line_no": i + 1, "line": line} for i, line in enumerate(text.split("\n"))]
