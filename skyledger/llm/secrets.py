"""Finding credentials in texts, with parts that only count where they occur together.

Assignments, access identifiers and long hexadecimal strings are reported
wherever they stand.  A bare 40-character value or an endpoint is a weak
candidate: it is reported only when an interval join finds a complementary part
of the same credential within ``SCOPE`` characters.  Only SQL functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
VALUE = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"

#: In the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "value", "endpoint"]
#: For each weak kind, the kinds of which one must be near.
COMPLEMENTS = {"value": ["access"], "endpoint": ["assign", "access"]}
SCOPE = 300
MASK = "[SECRET]"

SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, kind: str, pattern: str, keep: str | None = None) -> Column:
    """Spans of the pattern's matches from left to right, in characters; ``keep`` matches those to keep.

    The text between matches and the matches themselves add up to positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         .alias("match"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        wanted = part["match"].isNotNull() if keep is None else part["match"].rlike(keep)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def sure_spans(text: Column) -> Column:
    # Assignments are matched before short ones are dropped, as those take up their characters.
    return F.concat(_spans(text, "assign", ASSIGN, r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}$"),
                    _spans(text, "access", ACCESS), _spans(text, "hex", HEX))


def linked_parts(texts: DataFrame) -> DataFrame:
    """Weak candidates that have a complementary part near, as (key, linked) by the key of their text.

    Positions fall into cells as long as the scope, and a part looks for
    complements in its own and the neighbouring cells, so the join never
    compares parts that lie far apart.
    """
    text = F.col("text")
    some = texts.filter(text.rlike("://|AKIA")).select("key", "text").dropDuplicates(["key"])
    parts = some.select("key", sure_spans(text).alias("sure"), F.concat(
        _spans(text, "value", VALUE), _spans(text, "endpoint", ENDPOINT)).alias("weak"))
    apart = lambda w: ~F.exists("sure", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    parts = parts.filter((F.size("sure") > 0) & (F.size("weak") > 0)).withColumn("weak", F.filter("weak", apart))
    cell = lambda c: F.floor(F.col(f"{c}.start") / SCOPE)
    weak = parts.select("key", F.explode("weak").alias("w")).withColumn("cell", cell("w"))
    sure = parts.select("key", F.explode("sure").alias("s")).select(
        F.col("key").alias("other"), "s", F.explode(F.sequence(cell("s") - 1, cell("s") + 1)).alias("near"))
    fits = F.lit(False)
    for kind, complements in COMPLEMENTS.items():
        fits |= (F.col("w.kind") == KINDS.index(kind)) & F.col("s.kind").isin([KINDS.index(c) for c in complements])
    close = F.abs(F.col("w.start") - F.col("s.start")) <= SCOPE
    linked = weak.join(sure, (F.col("key") == F.col("other")) & (F.col("cell") == F.col("near")) & fits & close,
                       "left_semi")
    return linked.groupBy("key").agg(F.collect_list("w").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as (doc, sure, spans): the row, its certain spans, and those with linked parts.

    Spans are (start, kind, end) in characters, end exclusive, in that order;
    ``kind`` is a position in ``KINDS``.  A null or empty text has none;
    repeated rows keep their own; an empty table gives an empty result.  The
    row's columns stay inside ``doc``, so none of their names can clash.
    """
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", F.struct(F.xxhash64(text), F.md5(text)))
    linked = linked_parts(rows.select("key", text.alias("text")))
    found = rows.withColumn("sure", F.array_sort(sure_spans(text))).join(linked, "key", "left")
    return found.select("doc", "sure", F.array_sort(F.concat("sure", F.coalesce("linked", F.array().cast(
        f"array<{SPAN}>")))).alias("spans"))


def describe(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
                        ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; texts without any, nulls included, stay as they are."""
    text = F.col("doc.text")

    def step(done: Column, span: Column) -> Column:
        before = F.concat(done["text"], text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], before).otherwise(done["text"]).alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda done: F.concat(
        done["text"], text.substr(done["at"] + 1, F.length(text))))
    doc = F.when(F.size("spans") > 0, F.col("doc").withField("text", masked)).otherwise(F.col("doc"))
    return find_secrets(docs).select(doc.alias("doc")).select("doc.*")
