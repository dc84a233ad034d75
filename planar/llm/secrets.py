"""Scan texts for credentials, linking the parts of multipart ones.

Patterns find credentials that stand for themselves: assignments to secret names, access
identifiers and long hexadecimal keys. Other parts look harmless alone: a random-looking
token, a user or client id, the address of a service. An interval join brings together
the parts of one text that lie within a scope of each other, and a weak part is reported
only where its complement is near: a token beside an identifier, an identifier beside a
secret, an address beside both.

Everything here is DataFrame expressions. Spans count code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.storage import written

#: Credentials that are reported on their own: pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Parts that are reported only beside their complements.
WEAK = {
    "candidate": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,80}[0-9])(?=[a-z0-9+/_-]{0,80}[A-Z])(?=[A-Z0-9+/_-]{0,80}[a-z])[A-Za-z0-9+/_-]{32,}+={0,2}",
    "identifier": r"""(?i:client|user|account|access|tenant)[_-]?(?i:id|name|key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{4,}""",
    "endpoint": r"""(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""",
}
#: What each kind contributes to a credential. Long hexadecimal keys may be mere digests and vouch for nothing.
ROLES = {"assign": "secret", "access": "identifier", "candidate": "secret", "identifier": "identifier", "endpoint": "endpoint"}
#: Code points from the end of one part to the start of the next, at most, if they belong together.
SCOPE = 300
MASK = "[secret]"

_ORDER = [*STRONG, *WEAK]
_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of all matches of ``pattern`` in ``text``; matches whose group is too short are skipped over.

    Spark returns matches and the text between them but no positions, so these are summed up.
    """
    text = F.col("text")
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(between.alias("gap"), matches.alias("match"), counted.alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(_ORDER.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _linked(located: DataFrame) -> DataFrame:
    """The weak parts of each text that lie within ``SCOPE`` of their complements."""
    role = F.element_at(F.create_map(*(F.lit(x) for kind, r in ROLES.items() for x in (_ORDER.index(kind), r))), F.col("part.kind"))
    parts = located.where(F.size("weak") > 0).select("doc_id", "digest", F.explode(F.concat("strong", "weak")).alias("part")).select(
        "doc_id", "digest", "part", role.alias("role")).where("role is not null")
    # Parts are near if their spans meet once each is made longer by the scope. Such spans share the
    # place where the later one starts, so a pair is taken in the cell of that place only.
    cells = F.explode(F.sequence(F.floor(F.col("part.start") / SCOPE), F.floor(F.col("part.end") / SCOPE) + 1))
    asking = parts.where(F.col("part.kind") >= len(STRONG)).distinct().withColumn("cell", cells)
    near = parts.distinct().select(
        F.col("doc_id").alias("n_id"), F.col("digest").alias("n_digest"), F.col("part").alias("near"), F.col("role").alias("near_role"),
        cells.alias("n_cell"))
    later = F.greatest("part.start", "near.start")
    pairs = asking.join(near, F.col("doc_id").eqNullSafe(F.col("n_id")) & (F.col("digest") == F.col("n_digest")) & (
        F.col("cell") == F.col("n_cell")) & (F.col("cell") == F.floor(later / SCOPE)) & (
        later - F.least("part.end", "near.end") <= SCOPE) & (F.col("role") != F.col("near_role")))
    beside = lambda name: F.max(F.col("near_role") == name)
    return pairs.groupBy("doc_id", "digest", "part", "role").agg(beside("secret").alias("secret"), beside("identifier").alias("identifier")).where(
        F.when(F.col("role") == "secret", F.col("identifier")).when(F.col("role") == "identifier", F.col("secret"))
        .otherwise(F.col("secret") & F.col("identifier"))
    ).groupBy(F.col("doc_id").alias("l_id"), F.col("digest").alias("l_digest")).agg(F.collect_list("part").alias("linked"))


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The credentials of every text.

    Returns doc_id, ``digest`` (a hash of the text), and the span arrays ``strong`` and
    ``linked`` (start, kind, end; ``kind_name`` names kinds), each in order of start. Null
    texts count as empty and have none. Parts link only inside one text, also where ids repeat.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    strong = F.array_sort(F.concat(*(_spans(kind, *how) for kind, how in STRONG.items())))
    weak = F.concat(*(_spans(kind, pattern) for kind, pattern in WEAK.items()))
    located = written(spark, texts.select("doc_id", F.xxhash64("text").alias("digest"), strong.alias("strong"), weak.alias("weak")))
    joined = located.join(_linked(located), F.col("doc_id").eqNullSafe(F.col("l_id")) & (F.col("digest") == F.col("l_digest")), "left")
    return joined.select("doc_id", "digest", "strong", F.array_sort(F.coalesce("linked", F.array().cast(f"array<{_SPAN}>"))).alias("linked"))


def kind_name(kind: Column) -> Column:
    """The name of a span's kind."""
    return F.element_at(F.array(*(F.lit(k) for k in _ORDER)), kind + 1)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of their texts replaced by ``MASK``; no row is dropped."""
    names = docs.columns
    found = find_secrets(spark, docs).select(
        F.col("doc_id").alias("f_id"), F.col("digest").alias("f_digest"), F.array_sort(F.concat("strong", "linked")).alias("f_spans")
    ).where(F.size("f_spans") > 0).dropDuplicates(["f_id", "f_digest"])
    text = F.col("text")

    def cut(done: Column, span: Column) -> Column:
        before = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], before).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("f_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("f_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("f_digest")), "left")
    return joined.withColumn("text", F.when(F.col("f_spans").isNotNull(), masked).otherwise(text)).select(*names)
