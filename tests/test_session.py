"""Tables that a job stores for its own later steps."""

from planar.session import list_dir, stored


def test_stored_tables_are_packed_tightly(spark):
    table = stored(spark, spark.range(1000), "numbers")
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert table.count() == 1000
    assert all(".zstd." in name for name in list_dir(spark, folder) if name.startswith("part-"))
