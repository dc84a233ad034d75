"""Site priors on invented texts: plain prose is good, strings of symbols are not."""

import random

from planar.llm import site_quality


def test_sparse_sites_lean_on_their_host(spark):
    rng = random.Random(7)
    good = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(100))
    bad = lambda: " ".join(rng.choice(["#$%", "&|<>", "***"]) for _ in range(100))
    labelled = [(i, good() if i % 2 else bad()) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, quality int")
    pages = [(1000 + i, good(), "fine.example", "/a/") for i in range(40)] + [(2000 + i, bad(), "poor.example", "/a/") for i in range(40)]
    pages += [(1, bad(), "fine.example", "/b/"), (2, bad(), "poor.example", "/b/"), (3, None, None, None)]
    found = site_quality.score_sites(
        spark, spark.createDataFrame(pages, "doc_id long, text string, host string, path string"), labels,
        spark.createDataFrame(labelled, "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(pages)
    assert all(rows[i]["kept"] == (i < 2000) for i in rows if i >= 1000)
    # Both rare paths hold one bad page, but the better host speaks for its own.
    assert rows[1]["path_quality"] > 0.5 > rows[2]["path_quality"]
    assert rows[1]["quality"] > rows[2]["quality"]
