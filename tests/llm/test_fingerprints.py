"""Fingerprints: their likeness against the exact overlap of shingles, and texts without words."""

import random

from pyspark.sql import functions as F

from planar.llm.fingerprints import as_text, fingerprint, likeness


def overlap(a, b):
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))}
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_estimates_the_overlap_of_shingles(spark):
    rng = random.Random(4)
    word = lambda: str(rng.randint(0, 10_000))
    pairs = []
    for size in (3, 5, 12, 60, 400, 3000) * 10:
        a = [word() for _ in range(size)]
        cut = rng.randint(0, size)
        pairs.append((" ".join(a), " ".join(a[:cut] + [word() for _ in range(size - cut)])))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect()
    errors = [r["found"] - overlap(r["a"], r["b"]) for r in rows]
    assert len(rows) == 60 and max(map(abs, errors)) < 0.15 and abs(sum(errors) / 60) < 0.02


def test_texts_without_words_are_alike_only_among_themselves(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one\r\n"), (6, "two"), (7, "x" * 300_000)]
    prints = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", fingerprint(F.col("text")).alias("p"), as_text(fingerprint(F.col("text"))).alias("t"))
    found = {r["doc_id"]: r for r in prints.collect()}
    assert [len(found[i]["t"]) for i in range(1, 8)] == [0, 0, 0, 256, 256, 256, 256]
    assert found[4]["t"] == found[5]["t"] != found[6]["t"]
    pairs = [(1, 2, 1.0), (1, 4, 0.0), (4, 5, 1.0)]
    for a, b, expected in pairs:
        pair = spark.createDataFrame([(found[a]["p"], found[b]["p"])], "a array<long>, b array<long>")
        assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] == expected
