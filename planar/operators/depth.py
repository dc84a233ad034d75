"""How deep rectangles lie on top of each other.

The depth of a cell is the number of rectangles that cover it; asked is the largest depth
under each rectangle. Depth changes only at edges, so the map is cut into tiles with about
``SIDE`` distinct edges each way, however far apart these are. A tile keeps the changes at
its corners, at most four per rectangle and summed before they move, from which running
sums give all its depths. A rectangle then asks every tile that it touches for the maximum
within its bounds. Its rows thus number its tiles, not its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.operators.spatial import proper
from planar.session import stored

CORNERS = ("x1", "y1", "x2", "y2")
#: Distinct edges in each direction that a tile holds, about.
SIDE = 256
#: Rectangles that ask the same tile in one task; more are spread over several.
ASKING = 500_000
#: Rows made at once from wide rectangles.
ROWS_AT_ONCE = 1 << 20

_CELLS = [f"cell_{c}" for c in CORNERS]
_TILE = ["tile_x", "tile_y"]
_BOUNDS = ["from_x", "from_y", "to_x", "to_y"]
_FARTHEST = np.iinfo(np.int64).max


def _cell_of(corner: str, cell: int) -> Column:
    """floor(corner / cell) without leaving whole numbers."""
    return F.expr(f"`{corner}` div {cell}L - if(`{corner}` % {cell}L < 0, 1L, 0L)")


def _borders(boxes: DataFrame, low: str, high: str, side: int) -> np.ndarray:
    """Where the strips of one direction begin."""
    edges = boxes.select(F.explode(F.array(low, high)).alias("edge")).distinct()
    strips = -(-edges.count() // side)
    shares = F.array(*(F.lit(i / strips) for i in range(1, strips))) if strips > 1 else F.array(F.lit(0.0))
    cuts = edges.agg(F.percentile_approx("edge", shares, max(10_000, 20 * strips))).first()[0]
    return np.unique(np.array([-_FARTHEST - 1, *cuts], dtype=np.int64))


def _per_tile(boxes: DataFrame, across: np.ndarray, up: np.ndarray, schema: str, rows_of: Callable) -> DataFrame:
    """``rows_of(box columns, bounds in the tile, last cells of the tile)`` for every box and tile it touches."""
    last_x, last_y = (np.append(b[1:] - 1, _FARTHEST) for b in (across, up))
    names = [field.split()[0] for field in schema.split(", ")]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], dtype=np.int64)
            x1, y1, x2, y2 = columns[:4]
            i1, i2 = (np.searchsorted(across, v, side="right") - 1 for v in (x1, x2))
            j1, j2 = (np.searchsorted(up, v, side="right") - 1 for v in (y1, y2))
            high = j2 - j1 + 1
            ends = np.cumsum((i2 - i1 + 1) * high)
            for first in range(0, int(ends[-1]) if len(ends) else 0, ROWS_AT_ONCE):
                nth = np.arange(first, min(first + ROWS_AT_ONCE, ends[-1]))
                box = np.searchsorted(ends, nth, side="right")
                nth -= ends[box] - ((i2 - i1 + 1) * high)[box]
                i, j = i1[box] + nth // high[box], j1[box] + nth % high[box]
                bounds = [np.maximum(x1[box], across[i]), np.maximum(y1[box], up[j]), np.minimum(x2[box], last_x[i]), np.minimum(y2[box], last_y[j])]
                for rows in rows_of(i, j, columns[:, box], bounds, last_x[i], last_y[j]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=names)

    return boxes.mapInArrow(expand, schema)


def _changes(i, j, columns, bounds, last_x, last_y) -> Iterator[list]:
    """Where the depth rises by a box and falls again, as long as that is within the tile."""
    x1, y1, x2, y2 = bounds
    n, ends_x, ends_y = columns[4], x2 < last_x, y2 < last_y
    yield [i, j, x1, y1, n]
    yield [c[ends_x] for c in (i, j, np.where(ends_x, x2, 0) + 1, y1, -n)]
    yield [c[ends_y] for c in (i, j, x1, np.where(ends_y, y2, 0) + 1, -n)]
    both = ends_x & ends_y
    yield [c[both] for c in (i, j, np.where(both, x2, 0) + 1, np.where(both, y2, 0) + 1, n)]


def _questions(i, j, columns, bounds, last_x, last_y) -> Iterator[list]:
    yield [i, j, *bounds, *columns[:4]]


def largest_within(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest value in each box of a matrix; ``low`` and ``high`` hold the inclusive row and column numbers."""
    # Two overlapping stretches of 2^k cells cover any range, so only maxima over such stretches are needed.
    steps = np.frexp(high - low + 1)[1] - 1
    found = np.empty(low.shape[1], dtype=values.dtype)
    for a in range(steps[0].max() + 1):
        tall = values
        here = np.flatnonzero(steps[0] == a)
        for b in range(steps[1][here].max() + 1 if len(here) else 0):
            asked = here[steps[1][here] == b]
            (r1, c1), (r2, c2) = low[:, asked], high[:, asked] + 1 - np.array([[1 << a], [1 << b]])
            found[asked] = np.maximum(np.maximum(tall[r1, c1], tall[r1, c2]), np.maximum(tall[r2, c1], tall[r2, c2]))
            tall = np.maximum(tall[:, :-(1 << b)], tall[:, 1 << b:])
        values = np.maximum(values[:-(1 << a)], values[1 << a:])
    return found


def _answer(changes: pa.Table, questions: pa.Table) -> pa.Table:
    """The largest depth in each asked part of one tile."""
    x, y, n = (changes.column(c).to_numpy() for c in ("x", "y", "n"))
    xs, ys = np.unique(x), np.unique(y)
    depth = np.zeros((len(xs), len(ys)), dtype=np.int64)
    np.add.at(depth, (np.searchsorted(xs, x), np.searchsorted(ys, y)), n)
    depth = depth.cumsum(axis=0).cumsum(axis=1)
    place = lambda column, edges: np.searchsorted(edges, questions.column(column).to_numpy(), side="right") - 1
    low, high = (np.stack([place(f"{end}_x", xs), place(f"{end}_y", ys)]) for end in ("from", "to"))
    return questions.select(_CELLS).append_column("depth", pa.array(largest_within(depth, low, high)))


def overlap_depth(spark: SparkSession, rects: DataFrame, cell: int = 1, side: int = SIDE) -> DataFrame:
    """rect_id, corners and ``depth``: the most other rectangles that cover any one cell of each rectangle.

    A cell holds ``cell`` by ``cell`` positions, and a rectangle covers every cell that it
    touches. Repeated rows and rows that share an id count as rectangles of their own.
    Inverted rectangles have no row and cover nothing.
    """
    if cell < 1:
        raise ValueError("cell must be a positive integer")
    rows = proper(rects).select("rect_id", *CORNERS).withColumns({name: _cell_of(c, int(cell)) for name, c in zip(_CELLS, CORNERS)})
    boxes = stored(spark, rows.groupBy(*_CELLS).agg(F.count("*").alias("n")), "depth-boxes")
    if boxes.isEmpty():
        return rows.select("rect_id", *CORNERS, F.lit(0).cast("bigint").alias("depth"))
    across, up = _borders(boxes, "cell_x1", "cell_x2", side), _borders(boxes, "cell_y1", "cell_y2", side)

    tile = "tile_x long, tile_y long"
    changes = _per_tile(boxes, across, up, f"{tile}, x long, y long, n long", _changes).groupBy(*_TILE, "x", "y").agg(F.sum("n").alias("n"))
    asked = ", ".join(f"{c} long" for c in (*_BOUNDS, *_CELLS))
    questions = _per_tile(boxes, across, up, f"{tile}, {asked}", _questions)
    parts = stored(spark, questions.groupBy(*_TILE).agg(F.ceil(F.count("*") / ASKING).alias("parts")), "depth-tiles")
    spread = questions.join(parts, _TILE).withColumn("part", F.pmod(F.xxhash64(*_CELLS), "parts")).drop("parts")
    copied = changes.join(parts, _TILE).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    keys = [*_TILE, "part"]
    answers = copied.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(_answer, ", ".join(f"{c} long" for c in (*_CELLS, "depth")))
    deepest = answers.groupBy(*_CELLS).agg((F.max("depth") - 1).alias("depth"))
    return rows.join(deepest, _CELLS).select("rect_id", *CORNERS, "depth")
