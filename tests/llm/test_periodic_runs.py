"""Periodic runs against a search through every period, and the text that is left."""

import random

import numpy as np

from planar.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                if i + q - start >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((start, end, q) for (start, end), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, size):
    words = []
    while len(words) < size:
        words += [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(1, 9))] * rng.randint(1, 8)
    return words


def test_every_run_is_found():
    rng = random.Random(6)
    for _ in range(400):
        words = looping(rng, rng.randint(0, 90))
        assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int64)).tolist()] == all_runs(words)


def test_texts_keep_the_first_phrase_of_a_run(spark):
    rng = random.Random(7)
    texts = {i: "\n".join(map(str, looping(rng, 200))) + " é\t" for i in range(30)}
    texts |= {30: None, 31: "", 32: " \r\n", 33: "na " * 5, 34: "na " * 6, 35: "so " + "à b  " * 4 + "end", 36: "word " * 60_000}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    for r in collapse_runs(rows).collect():
        words = (texts[r["doc_id"]] or "").split()
        if r["doc_id"] != 36:
            runs = all_runs(words)
            assert [(s["start"], s["start"] + s["length"], s["period"]) for s in r["runs"]] == runs
            gone = {i for start, end, q in runs for i in range(start + q, end)}
            assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        else:
            assert [tuple(s) for s in r["runs"]] == [(0, 60_000, 1)] and r["collapsed"] == "word"
        assert r["n_words"] == len(words)
