"""Remove runs of lines that an earlier document, or an earlier part of one, already has.

Winnowing over line hashes finds the runs. A window is the shortest run of lines from
a given line on (or back from it) with at least `min_words` words; its line of least
hash, the first of equal ones, is its fingerprint. Equal windows at two places have
their fingerprints at two positions, so only lines that are a fingerprint at more than
one position can belong to a repeated run. Those positions are joined by hash to the
windows around them, and the match is extended both ways by comparing whole windows:
every line that an equal earlier window covers goes.
Everything is a DataFrame expression; one row per line or window, never pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.staging import stage

MIN_WORDS = 50
# A fingerprint that more than one in this many windows have is a common one; there are fewer of them than this.
COMMON = 1000


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with a word: document, position, 64-bit hash and words before and after its end."""
    lines = docs.select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("pos", "line")
    )
    words = F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]++"))
    lines = lines.select("doc", "version", "pos", F.xxhash64("line").alias("h"), words.alias("words")).where("words > 0")
    # Rows that repeat a key and its text are one document, so each of its lines counts once.
    lines = lines.repartition("doc", "version").dropDuplicates(["doc", "version", "pos"])
    before = Window.partitionBy("doc", "version").orderBy("pos")
    return lines.withColumn("until", F.sum("words").over(before)).withColumn("since", F.col("until") - F.col("words"))


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Windows from every line on and back: first and last line, fingerprint, and hashes of the content."""
    doc = Window.partitionBy("doc", "version")
    parts = []
    for column, frame in (("since", (0, min_words - 1)), ("until", (1 - min_words, 0))):
        window = doc.orderBy(column).rangeBetween(*frame)
        seen = F.collect_list(F.struct("h", "pos", "words")).over(window)
        parts.append(lines.select("doc", "version", seen.alias("w")))
    windows = parts[0].unionByName(parts[1])
    windows = windows.where(F.aggregate("w", F.lit(0), lambda n, x: n + x["words"]) >= min_words)
    hashes = F.col("w.h")
    return windows.select(
        "doc",
        "version",
        F.array_min("w.pos").alias("start"),
        F.array_max("w.pos").alias("end"),
        F.array_min("w")["h"].alias("fingerprint"),
        F.array_min("w")["pos"].alias("at"),
        F.xxhash64(hashes, F.lit(1)).alias("c1"),
        F.xxhash64(F.lit(2), hashes).alias("c2"),
    )


def _around_recurring_positions(windows: DataFrame) -> DataFrame:
    """The windows whose fingerprint is one at more than one position.

    Common fingerprints are few, whatever the number of windows, so they are broadcast;
    each of the others has a small share of the windows, so none fills a task of the join.
    """
    position = F.struct("doc", "version", "at")
    prints = windows.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n"), F.min(position).alias("first"), F.max(position).alias("last")
    )
    prints = stage(prints.where("first != last").select("fingerprint", "n"), "line-fingerprints")
    limit = windows.count() / COMMON
    common = F.broadcast(prints.where(F.col("n") > limit).select("fingerprint"))
    others = prints.where(F.col("n") <= limit).select("fingerprint")
    rest = windows.join(common, "fingerprint", "left_anti").join(others, "fingerprint", "left_semi")
    return windows.join(common, "fingerprint", "left_semi").unionByName(rest)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: `doc`, `version` (hash of its text) and `removed`, the positions from 0 in the text."""
    windows = stage(_windows(_lines(docs, key, text), min_words), "line-windows")
    matched = stage(_around_recurring_positions(windows).drop("fingerprint", "at"), "line-matches")
    place = F.struct("doc", "version", "start")
    first = matched.groupBy("c1", "c2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = first.where("first != last").drop("last")
    later = matched.join(first, ["c1", "c2"]).where(place != F.col("first"))
    lines = later.select("doc", "version", F.explode(F.sequence("start", "end")).alias("pos"))
    return lines.groupBy("doc", "version").agg(F.collect_set("pos").alias("removed"))


def remove_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with later repeats of runs of at least `min_words` words cut from the text, and `removed_lines`.

    The first occurrence, by key and position, stays; rows that repeat a key and its
    text count as one document. Lines are compared exactly. Lines without words stay
    unless they lie within a removed run. A text that repeats earlier text throughout
    becomes empty; null and empty texts stay as they are.
    """
    runs = repeated_runs(docs, min_words, key, text).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("removed").alias("_removed")
    )
    same = docs[key].eqNullSafe(runs["_doc"]) & (F.xxhash64(docs[text]) == runs["_version"])
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    cut = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(rest)
    count = F.coalesce(F.size("_removed"), F.lit(0))
    columns = [cut.alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return docs.join(runs, same, "left").select(
        *columns, F.when(F.col("_removed").isNull(), 0).otherwise(count).cast("int").alias("removed_lines")
    )
