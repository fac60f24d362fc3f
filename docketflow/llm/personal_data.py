"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns with their checks (digits, number ranges, check digit) give the base
spans. Wider generators then propose further spans, each for every kind it could be:
addresses written with "(at)", numbers with unusual separators, phone numbers without
a plus sign. Boosted trees rate each proposal by its format and the words around it,
and it counts when it reaches the threshold that gave the wanted precision on
held-out examples. The trees are written out as SQL expressions, so whole texts are
searched inside the scan, without any exchange of rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds keep the search linear on long runs of characters.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]++"
    r"(?:\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,30}+",
}
CUES = (
    r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell)\b",
    r"(?i)\b(card|visa|mastercard|amex|credit|debit)\b",
    r"(?i)\b(ip|host|server|address)\b",
    r"(?i)\b(e-?mail|mail|contact|write)\b",
    r"(?i)\b(order|invoice|isbn|ref|reference|number|version|page|total|case|article|serial|id)\b",
)
CONTEXT = 24
EXAMPLES = 4000
TREES = 8
DEPTH = 4
PRECISION = 0.98
_SPAN = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    back = F.reverse(number)
    double = F.translate(back, "0123456789", "0246813579")
    digit = lambda i: F.substring(F.when(i % 2 == 0, double).otherwise(back), i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), lambda s, i: s + F.coalesce(digit(i), F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    count = F.length(digits(match))
    if kind == "phone":
        return count.between(9, 15)
    return F.when(count.between(13, 19), luhn(digits(match))).otherwise(False)


def _located(pieces: Column, found: Column) -> Column:
    """Code-point positions and surroundings of matches, from the text between them and the matches."""

    def add(done: Column, i: Column) -> Column:
        before, match, after = F.get(pieces, i), F.get(found, i), F.get(pieces, i + 1)
        start = done["at"] + F.length(before)
        end = start + F.length(match)
        span = F.struct(
            start.alias("start"), end.alias("end"), match.alias("match"),
            F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _search(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column `_<name>` with the located matches of each pattern."""
    for name, pattern in patterns.items():
        some = F.contains(F.col(text), F.lit("@")) if name == "email" else F.lit(True)
        searched = F.when(some, F.coalesce(F.col(text), F.lit(""))).otherwise("")
        df = df.withColumn(f"_{name}_found", F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)))
        between = F.when(F.size(f"_{name}_found") > 0, F.split(text, pattern, -1))
        df = df.withColumn(f"_{name}_between", between)
        df = df.withColumn(f"_{name}", _located(F.col(f"_{name}_between"), F.col(f"_{name}_found")))
        df = df.drop(f"_{name}_found", f"_{name}_between")
    return df


def features(kind: Column, span: Column) -> Column:
    """Format and context of a proposed span, as an array of doubles."""
    match, before, after = span["match"], span["before"], span["after"]
    number = digits(match)
    count = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    values = [
        *(kind == k for k in KINDS),
        F.length(number),
        F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False),
        match.startswith("+"),
        count(r"\("),
        count(r"\."),
        count("-"),
        count(r"\x20"),
        count("/"),
        F.size(F.split(match, r"[^0-9]+")),
        F.length(F.regexp_extract(match, r"^[^0-9]*([0-9]+)", 1)),
        F.length(F.regexp_extract(match, r"([0-9]+)$", 1)),
        before.rlike(r"[A-Za-z0-9#$=_]$"),
        after.rlike(r"^[A-Za-z0-9%_=]"),
        *(before.rlike(cue) for cue in CUES),
    ]
    return F.array(*(v.cast("double") for v in values))


def _proposals(df: DataFrame) -> Column:
    """Every candidate span once for each kind it could be: kind and span."""
    as_kind = lambda k: lambda s: F.struct(F.lit(k).alias("kind"), s.alias("span"))
    return F.concat(
        F.transform("_address", as_kind("email")), *(F.transform("_number", as_kind(k)) for k in ("ip", "card", "phone"))
    )


def examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Made-up sentences that hold one identifier or look-alike: text, kind and `real`."""
    pick = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    number = lambda salt, n: F.lpad(pick(salt, 10**n).cast("string"), n, "0")
    choose = lambda salt, *options: F.element_at(F.array(*(o if isinstance(o, Column) else F.lit(o) for o in options)), (pick(salt, len(options)) + 1).cast("int"))
    body = F.concat(F.lit("4"), number("card", 14))
    check = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: luhn(F.concat(body, d))), 1)
    card = F.concat(body, check)
    grouped = lambda n, gap: F.concat_ws(gap, *(F.substring(n, i, 4) for i in (1, 5, 9, 13)))
    a, b, c = number("a", 3), number("b", 3), number("c", 4)
    phone = choose("phone", F.concat(F.lit("("), a, F.lit(") "), b, F.lit("-"), c), F.concat_ws("-", a, b, c), F.concat_ws(".", a, b, c), F.concat(F.lit("00"), number("d", 2), F.lit(" "), a, F.lit(" "), number("e", 7)))
    name = choose("name", "jane.doe", "info", "sales", "m_smith", "k.lee42")
    host = choose("host", "example", "mail-server", "shop", "uni")
    email = choose("form", F.concat(name, F.lit(" (at) "), host, F.lit(".com")), F.concat(name, F.lit("[at]"), host, F.lit("[dot]org")))
    other = choose(
        "other",
        F.concat_ws("-", F.lit("978"), number("f", 1), number("g", 2), number("h", 6), number("i", 1)),
        F.concat_ws(" ", number("j", 1), number("k", 3), number("l", 3), number("m", 3)),
        F.concat(F.lit("2021-0"), number("n", 1), F.lit("-1"), number("o", 1), F.lit(" 1"), number("p", 1), F.lit("/"), number("q", 2)),
        number("r", 16), number("s", 10), number("t", 8),
        F.concat_ws(".", number("u", 1), number("v", 1), number("w", 2), number("x", 4), number("y", 1)),
        grouped(number("z", 16), "."),
    )
    plain = choose("lead", "we saw that", "and then", "in the end", "this is")
    lead = lambda *cues: choose("cue", plain, *cues)
    kind = choose("kind", "email", "card", "phone", "none", "none", "none")
    text = (
        F.when(kind == "email", F.concat_ws(" ", lead("write to", "e-mail"), email))
        .when(kind == "card", F.concat_ws(" ", lead("card", "paid by visa"), choose("gap", grouped(card, "."), grouped(card, "/"), grouped(card, "  "))))
        .when(kind == "phone", F.concat_ws(" ", choose("cue", "call", "tel", "phone", "fax", "mobile"), phone))
        .otherwise(F.concat_ws(" ", choose("cue", plain, "order", "invoice", "isbn", "total", "serial"), other))
    )
    return spark.range(0, rows, 1, 2).select("id", F.concat(text, choose("tail", " and more", ".", ", of course")).alias("text"), kind.alias("real"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested splits, their weights, and the least score that counts for each kind."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def score(self, values: Column) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total = total + F.lit(weight) * _tree_value(tree, values)
        return total


def _tree_value(tree, values: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, low, high = tree
    return F.when(F.get(values, F.lit(feature)) <= limit, _tree_value(low, values)).otherwise(_tree_value(high, values))


def _read_tree(lines: Iterator[str]):
    """A tree from its printed form: a number, or (feature, limit, tree up to the limit, tree above it)."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)
    return int(feature), float(limit), low, _read_tree(lines)


def train(spark: SparkSession, rows: int = EXAMPLES) -> SpanModel:
    """Fit the trees on `rows` made-up examples; every fourth one is held out to set the thresholds."""
    found = _search(examples(spark, rows), "text", CANDIDATE_PATTERNS)
    found = found.select("id", "real", F.explode(_proposals(found)).alias("p"))
    found = found.select(
        "id", F.col("p.kind").alias("kind"), (F.col("p.kind") == F.col("real")).cast("double").alias("label"),
        features(F.col("p.kind"), F.col("p.span")).alias("values"),
    )
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="vector", labelCol="label").fit(
        found.where("id % 4 != 0").select("label", array_to_vector("values").alias("vector"))
    )
    trees = [_read_tree(iter(t.toDebugString.strip().split("\n")[1:])) for t in fitted.trees]
    model = SpanModel(trees, list(fitted.treeWeights), {})
    held_out = found.where("id % 4 = 0").select("kind", "label", model.score(F.col("values")).alias("score")).collect()
    for kind in KINDS:
        right = total = 0
        for r in sorted((r for r in held_out if r.kind == kind), key=lambda r: (-r.score, r.label)):
            total += 1
            right += int(r.label)
            if right >= PRECISION * total and r.score > 0:
                model.thresholds[kind] = r.score
    return model


def find_personal_data(df: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """`df` with `base_spans` and `spans`: arrays of (kind number in KINDS, start, end) in code points, end exclusive.

    `spans` holds the base spans and those the model adds elsewhere; both are sorted.
    Null and empty texts have none.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("base_spans", "spans")]
    found = _search(df, text, BASE_PATTERNS)
    entry = lambda k: lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    valid = lambda name: lambda s: _valid(name, s["match"])
    base = F.concat(*(F.transform(F.filter(f"_{n}", valid(n)), entry(k)) for k, n in enumerate(KINDS)))
    found = found.select(*columns, base.alias("base_spans"))
    if model is None or not model.thresholds:
        return found.withColumn("spans", F.col("base_spans"))
    found = _search(found, text, CANDIDATE_PATTERNS)
    free = lambda p: ~F.exists("base_spans", lambda b: (b["start"] < p["span"]["end"]) & (p["span"]["start"] < b["end"]))
    rated = F.transform(
        F.filter(_proposals(found), free),
        lambda p: F.struct(
            p["kind"].alias("kind"), p["span"]["start"].alias("start"), p["span"]["end"].alias("end"),
            model.score(features(p["kind"], p["span"])).alias("score"),
        ),
    )
    found = found.withColumn("_rated", rated)
    enough = lambda p: F.coalesce(p["score"] >= F.element_at(F.create_map(*(F.lit(x) for kv in model.thresholds.items() for x in kv)), p["kind"]), F.lit(False))
    best = lambda p: ~F.exists("_rated", lambda q: (q["start"] == p["start"]) & (q["score"] > p["score"]))
    number = lambda p: F.array_position(F.array(*map(F.lit, KINDS)), p["kind"]).cast("int") - 1
    added = F.transform(
        F.filter("_rated", lambda p: enough(p) & best(p)),
        lambda p: F.struct(number(p).alias("kind"), p["start"].alias("start"), p["end"].alias("end")),
    )
    return found.select(*columns, "base_spans", F.array_sort(F.concat("base_spans", added)).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
