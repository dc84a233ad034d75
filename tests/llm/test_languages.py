"""Languages of invented texts, each made of its own syllables."""

import random

from pyspark.sql import functions as F

from planar.llm import language_id

SYLLABLES = {"aa": "ka to mi ru ne", "bb": "sch ung ver lich ein", "cc": "oux ette ois que eau"}


def text(rng, language):
    return " ".join("".join(rng.choice(SYLLABLES[language].split()) for _ in range(rng.randint(1, 4))) for _ in range(60))


def test_rare_languages_are_known_and_wrong_declarations_corrected(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LABELLED", 50)
    rng = random.Random(6)
    truth = {i: "aa" if i % 2 else "bb" for i in range(3000)} | {5000 + i: "cc" for i in range(5)}
    wrong = {7: "bb", 8: "cc-FR"}
    rows = [(i, text(rng, language), wrong.get(i, language.upper()), None, "host") for i, language in truth.items()]
    rows += [(9001, "123 456", "aa", None, "host"), (9002, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string")
    languages, model = language_id.train(docs, "declared")
    assert languages == ["aa", "bb", "cc"]
    found = language_id.identify(spark, docs, languages, model)
    assert dict(found.where("kept").select("doc_id", "language").collect()) == truth
    assert found.where(F.col("doc_id") > 9000).count() == 2
