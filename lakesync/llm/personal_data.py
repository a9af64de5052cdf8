"""Find personal data with boosted trees over candidate spans, in Spark functions only.

Generators with high recall propose spans: e-mail addresses, IP addresses, card
numbers and phone numbers, in strict and in loose spellings. Card numbers and IP addresses
are also looked for inside longer runs of numbers, at every number. A strict match that
passes its check (number range, check digit, number of digits) is always personal
data. Loose ones are scored by gradient-boosted trees over the format of the span and
the characters around it. A threshold per kind, set on candidates kept out of
training, decides.

There are no labelled spans to learn from. The trees learn from strict matches that
pass or fail their check, but see format and context only, so what they learn carries
over to spellings without a check.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources import fs

KINDS = ["email", "ip", "card", "phone"]

# A match may begin where the last one ended or where its first run of characters
# does, and repeated groups are spelled as lazy runs. That finds the same spans as the
# plain patterns, in linear time and constant stack for any text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])[A-Za-z0-9.-]*?(?!\.?[A-Za-z0-9-])",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]*?(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|@)\x20?[A-Za-z0-9-]{1,63}\x20?(?:\(dot\)|\[dot\]|\.)\x20?[A-Za-z]{2,24}",
    "phone": r"(?<![0-9])(?:00[0-9]{1,3}[\x20.-])?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
}
DOT = r"\x20?(?:\(dot\)|\[dot\]|\(\.\)|\[\.\]|\.)\x20?"
# Every spelling is tried at every number, so these matches may overlap.
INSIDE = {
    "ip": [rf"[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9])"],
    "card": [rf"[0-9](?:[\x20-]?[0-9]){{{n - 1}}}(?![0-9])" for n in range(13, 20)],
}
BY_CHANCE = {"card": 0.1}
"""Share of arbitrary numbers that pass a check digit."""
LONGEST = 64
"""No match of these has more characters."""
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"[0-9]"}
FEATURES = ["length", "digits", "groups", "signs", "letters_before", "space_before", "space_after", "letter_after", "kind"]
SPAN = "struct<kind:int,start:int,end:int,value:string,before:string,after:string>"
AROUND = 12
BLOCK = 512
"""Numbers of a text are handled in blocks of this many."""


class Detector(NamedTuple):
    """Trees as a function of a span's features (log-odds / 2), and the least probability per kind."""

    score: Callable[[Column], Column] | None
    thresholds: dict[int, float]


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def holds(value: Column, test: Callable[[Column], Column]) -> Column:
    """``test`` of a value that is computed once, however often the test uses it."""
    return F.exists(F.array(value), test)


def passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers, for at most 20 digits.

    Every second digit is doubled and the digits of the result are added. The sum is taken
    by counting the digits that have each binary place, which needs no loop over them.
    """
    without = {1: "02468", 2: "014589", 4: "012389", 8: "01234567"}

    def sums_to_tens(every: Column) -> Column:
        return sum((F.length(F.translate(every, others, "")) * place for place, others in without.items()), F.lit(0)) % 10 == 0

    def from_pairs(padded: Column) -> Column:
        doubled = F.translate(F.regexp_replace(padded, "([0-9])[0-9]", "$1"), "123456789", "246813579")
        return holds(F.concat(doubled, F.regexp_replace(padded, "[0-9]([0-9])", "$1")), sums_to_tens)

    return holds(F.lpad(digits, 20, "0"), from_pairs)


def is_valid(kind: str, value: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return holds(digits, lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def add_matches(docs: DataFrame, name: str, kind: str, pattern: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Add column ``name``: the matches that ``keep`` accepts, with character offsets.

    The text between matches comes from a split at the same pattern; the running
    lengths of both give the offsets.
    """
    text, values, between = F.col("text"), F.col("_values"), F.col("_between")
    needed = text.rlike(NEEDED[kind])
    docs = docs.withColumn("_values", F.when(needed, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).withColumn(
        "_between", F.when(F.size("_values") > 0, F.split(text, pattern, -1)))

    def step(state: Column, i: Column) -> Column:
        value, start = F.get(values, i), state["at"] + F.char_length(F.get(between, i))
        end = start + F.char_length(value)
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"),
                        F.right(F.get(between, i), F.lit(AROUND)).alias("before"), F.left(F.get(between, i + 1), F.lit(AROUND)).alias("after"))
        return F.struct(end.alias("at"), F.when(keep(value), F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), start, step, lambda s: s["found"])
    return docs.withColumn(name, F.when(F.size(values) > 0, found).otherwise(no_spans())).drop("_values", "_between")


def add_inside(docs: DataFrame, name: str, kind: str) -> DataFrame:
    """Add column ``name``: all matches of ``INSIDE`` that pass their check, also overlapping ones.

    One search gives what follows each number, so no number is looked up from the start of
    the text. Numbers are handled in blocks, whose matches are put together at the end.
    """
    between, following = F.col("_between"), F.col("_ahead")
    begin = rf"(?<![0-9])(?={'|'.join(INSIDE[kind])})"
    # A space in front keeps the first piece when a text begins with a match.
    text = F.concat(F.lit(" "), F.col("text"))
    docs = docs.withColumn("_ahead", F.regexp_extract_all(text, F.lit(rf"{begin}(?=((?s:.{{0,{LONGEST + AROUND}}})))"), F.lit(1))).withColumn(
        "_between", F.when(F.size(following) > 0, F.split(text, begin, -1)))

    def step(state: Column, i: Column) -> Column:
        piece, ahead = F.get(between, i), F.get(following, i)
        start = state["at"] + F.char_length(piece)
        before = F.right(F.concat(state["before"], piece), F.least(start, F.lit(AROUND)))
        values = F.filter(F.array(*(F.regexp_extract(ahead, f"^{p}", 0) for p in INSIDE[kind])),
                          lambda v: (v != "") & is_valid(kind, F.regexp_replace(v, "[^0-9]+", ".")))
        spans = F.transform(values, lambda v: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + F.char_length(v)).alias("end"), v.alias("value"),
            before.alias("before"), F.substring(ahead, F.char_length(v) + 1, F.lit(AROUND)).alias("after")))
        return F.struct(start.alias("at"), before.alias("before"), F.concat(state["found"], spans).alias("found"))

    def block(state: Column, first: Column) -> Column:
        numbers = F.sequence(first, F.least(first + BLOCK, F.size(following)) - 1)
        return F.aggregate(numbers, F.struct(state["at"].alias("at"), state["before"].alias("before"), no_spans().alias("found")), step, lambda s: F.struct(
            s["at"].alias("at"), s["before"].alias("before"), F.array_append(state["blocks"], s["found"]).alias("blocks")))

    start = F.struct(F.lit(-1).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(following) - 1, F.lit(BLOCK)), start, block, lambda s: F.flatten(s["blocks"]))
    return docs.withColumn(name, F.when(F.size(between) > 1, found).otherwise(no_spans())).drop("_between", "_ahead")


def strict_spans(docs: DataFrame) -> DataFrame:
    """Add ``strict``: the strict matches that pass their check."""
    for kind in KINDS:
        docs = add_matches(docs, f"_{kind}", kind, STRICT[kind], lambda v, k=kind: is_valid(k, v))
    return docs.withColumn("strict", F.concat(*(f"_{k}" for k in KINDS))).drop(*(f"_{k}" for k in KINDS))


def describe(span: Column) -> Column:
    """Numbers that say how a span is written and what stands beside it."""
    value, before, after = span["value"], span["before"], span["after"]
    numbers = [
        F.char_length(value), F.length(F.regexp_replace(value, "[^0-9]", "")), F.size(F.split(value, "[^0-9A-Za-z]+")),
        F.length(F.regexp_replace(value, r"[0-9A-Za-z\x20]", "")), F.length(F.regexp_replace(before, "[^A-Za-z]", "")),
        before.rlike(r"(^|\s)$"), after.rlike(r"^(\s|[.,;:]|$)"), after.rlike("^[A-Za-z0-9]"), span["kind"],
    ]
    return F.struct(*(n.cast("double").alias(f) for n, f in zip(numbers, FEATURES)))


def tree_column(node, row: Column) -> Column:
    """A regression tree as nested conditions on the features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(row[FEATURES[split.featureIndex()]] <= float(split.threshold()), tree_column(node.leftChild(), row)).otherwise(
        tree_column(node.rightChild(), row))


def candidates(docs: DataFrame) -> DataFrame:
    """How often each format of a strict match occurs in all texts, by ``label`` (1 if it passes its check).

    Matches are counted by their features, so the table stays small however many texts
    there are. A quarter of the matches is ``held`` out of training.
    """
    def judged(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(s.alias("s"), is_valid(kind, s["value"]).cast("double").alias("label")))

    docs = docs.select("text")
    for kind in KINDS:
        docs = add_matches(docs, f"_{kind}", kind, STRICT[kind], lambda v: F.lit(True))
    found = docs.select(F.explode(F.concat(*(judged(k) for k in KINDS))).alias("m")).select("m.*")
    held = (F.pmod(F.xxhash64("s"), F.lit(4)) == 0).alias("held")
    return found.select(describe(F.col("s")).alias("f"), "label", held).groupBy("f", "label", "held").agg(F.count("*").cast("double").alias("n"))


def fit_detector(docs: DataFrame, precision: float = 0.9) -> Detector:
    """Train on the candidates of all documents.

    A quarter of the candidates sets the threshold of each kind: the lowest
    probability above which ``precision`` of them are right. Without right and
    wrong candidates there are no trees, and only strict matches count.
    """
    rows = candidates(docs).select("f.*", "label", "held", "n")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).checkpoint()
    if rows.where("not held").select("label").distinct().count() < 2:
        return Detector(None, {})
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="n").fit(rows.where("not held"))
    tested = model.transform(rows.where("held")).select("kind", "label", "n", vector_to_array("probability")[1].alias("p"))
    tested = tested.groupBy("kind", "p").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).toArrow().to_pylist()
    thresholds = {}
    for kind in {r["kind"] for r in tested}:
        right = n = 0
        for r in sorted((r for r in tested if r["kind"] == kind), key=lambda r: -r["p"]):
            right, n = right + r["right"], n + r["n"]
            if right >= precision * n:
                thresholds[int(kind)] = max(r["p"], 0.5)
    nodes = [(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]
    return Detector(lambda row: sum((tree_column(n, row) * w for n, w in nodes), F.lit(0.0)), thresholds)


def find_personal_data(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Add ``strict`` and ``spans``: personal data by kind and place, in characters.

    ``spans`` holds the strict matches and the loose ones that the trees accept. A
    loose match that touches a strict one is left out. A null or empty text has none.
    """
    found = strict_spans(docs.withColumn("text", F.col(text_col).cast("string")))
    if detector.score is None:
        return found.withColumn("spans", F.col("strict"))
    for kind in KINDS:
        least = min(detector.thresholds.get(KINDS.index(kind), 2.0), 1 - 1e-12)
        if kind in BY_CHANCE:
            # The trees tell how many numbers of a format pass the check digit, and these did: more of them are real than chance hits.
            least = 2 * BY_CHANCE[kind] / (1 + BY_CHANCE[kind])
        enough = log(least / (1 - least)) / 2
        found = add_inside(found, f"_loose_{kind}", kind) if kind in INSIDE else add_matches(found, f"_loose_{kind}", kind, LOOSE[kind], lambda v: F.lit(True))
        apart = lambda s: ~F.exists("strict", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
        right = lambda s: apart(s) & F.exists(F.array(describe(s)), lambda row: detector.score(row) >= enough)
        found = found.withColumn(f"_loose_{kind}", F.filter(f"_loose_{kind}", right))
    return found.withColumn("spans", F.array_sort(F.concat("strict", *(f"_loose_{k}" for k in KINDS)))).drop(*(f"_loose_{k}" for k in KINDS))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each of the ``spans`` of a text by its kind in brackets; overlapping spans become one."""
    text = F.col(text_col)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], kept, F.get(names, s["kind"]))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, clean).otherwise(text))


def spans_text(spans: str) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict matches, and all spans."""
    fs.work_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_detector(docs))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text("strict"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
