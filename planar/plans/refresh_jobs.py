"""A clustering that is refreshed every day as new point files land.

Each day starts from the centres reported for the day before and runs over all points
known by its end. A delivery counts from the day it lands until the day its file is
delivered again. Locations are therefore sorted into blocks once, with the days for which
their points count, and a day is a filter on these blocks.

The centres of each day are kept as text lines ``id,x,y,status,rounds`` in
``<store>/day=<date>``. A run on the same store goes on after the last complete day.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.functions import formatting as fmt
from planar.operators.clustering import blocks_at, in_blocks, run_kmeans_many
from planar.plans.kmeans_jobs import DEFAULT_MAX_ITER, DEFAULT_THRESHOLD, claim_folder, snapshot_lines
from planar.session import fresh_folder, list_dir, write_small_text
from planar.sources.points import point_lines, valid_point_rows
from planar.sources.seeds import default_set_id, load_centres, seed_lines

RESULT = "day date, cluster_id int, cx double, cy double, status string, rounds int"
#: The day on which deliveries end that nothing has replaced.
NEVER = (1 << 31) - 1


def dated_locations(lines: DataFrame) -> DataFrame:
    """x, y and n of the valid points of ``lines`` (src, landed_at, line) that count from day ``since`` until before ``until``.

    ``until`` is null for deliveries that nothing has replaced. A delivery that is replaced
    on its own day never counts.
    """
    deliveries = lines.select("src", "landed_at").distinct().withColumns({
        "since": F.to_date("landed_at"), "until": F.to_date(F.lead("landed_at").over(Window.partitionBy("src").orderBy("landed_at")))})
    counting = deliveries.where("until is null or since < until")
    points = valid_point_rows(lines, "double").join(counting, ["src", "landed_at"])
    return points.groupBy("x", "y", "since", "until").agg(F.count("*").alias("n"))


def _stored_days(spark: SparkSession, store: str) -> list[str]:
    days = [name for name in list_dir(spark, store) if name.startswith("day=")]
    return [name.split("=", 1)[1] for name in days if "_SUCCESS" in list_dir(spark, f"{store}/{name}")]


def _read_store(spark: SparkSession, store: str, days: list[str]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], RESULT)
    lines = spark.read.option("basePath", store).option("lineSep", "\n").text([f"{store}/day={day}" for day in days])
    part = F.split("value", ",")
    return lines.select(
        F.col("day").cast("date").alias("day"), part[0].cast("int").alias("cluster_id"), part[1].cast("double").alias("cx"),
        part[2].cast("double").alias("cy"), part[3].alias("status"), part[4].cast("int").alias("rounds"))


def kmeans_daily_refresh(
    spark: SparkSession, tables_dir: str, set_id: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
    threshold: float = DEFAULT_THRESHOLD, store: str | None = None,
) -> DataFrame:
    """The centres reported for every day on which points landed, their status and the rounds that the day took.

    The first day starts from a seed set, which must be an accepted one. Days are those of
    UTC, the time zone that the session must have. A centre that loses all its points never
    comes back. ``store`` keeps the days (a new folder under the checkpoint root when not given).
    """
    if max_iter < 0:
        raise ValueError("max_iter must be >= 0")
    sid = default_set_id(spark, tables_dir) if set_id is None else int(set_id)
    centres = load_centres(seed_lines(spark, tables_dir), sid)
    store = store or fresh_folder(spark, "daily-centres")
    claim_folder(spark, store, [f"rounds {max_iter}, threshold {threshold}", *snapshot_lines({c[0]: c[1:] for c in centres}, False)])

    lines = point_lines(spark, tables_dir, latest_only=False)
    days = [str(r["day"]) for r in lines.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    done = [day for day in _stored_days(spark, store) if day in days]
    if done:
        last = _read_store(spark, store, done[-1:]).collect()
        centres = sorted((r["cluster_id"], r["cx"], r["cy"]) for r in last)
    if len(done) == len(days):
        return _read_store(spark, store, days)
    dated = dated_locations(lines).select("x", "y", "n", F.unix_date("since").alias("since"), F.coalesce(F.unix_date("until"), F.lit(NEVER)).alias("until"))
    locations = in_blocks(dated, "since", "until").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for day in days[len(done):]:
            known = blocks_at(locations, date.fromisoformat(day).toordinal() - date(1970, 1, 1).toordinal())
            run = run_kmeans_many(known, {sid: centres}, max_iter, threshold)[sid]
            reported, converged = run.reported()
            status = fmt.CONVERGED if converged else fmt.NOT_CONVERGED
            write_small_text(spark, f"{store}/day={day}", [f"{line},{status},{len(run.rounds)}" for line in snapshot_lines(reported, False)])
            centres = sorted((cid, *xy) for cid, xy in reported.items())
    finally:
        locations.unpersist()
    return _read_store(spark, store, days)
