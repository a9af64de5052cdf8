"""Tell the language of web pages from their text, markup and address together.

Each source of evidence says how likely it is under each language. The text
speaks through letter n-grams learned from documents of known language. The
declared ``lang`` attribute and a language code in the address count as witnesses
that are right with a fixed reliability. What remains is the prior: the languages of
other pages of the same host, smoothed towards those of its domain, and these towards
those of all pages. The posterior is the normalised product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import words as W
from lakesync.sources import fs

BUCKETS = 1 << 14
GRAM = 3
SMOOTHING = 0.5
EVIDENCE = 0.1
"""Neighbouring n-grams repeat each other, so each counts as a tenth of independent evidence."""
RIGHT_MARKUP = 0.9
RIGHT_ADDRESS = 0.9
WEIGHT = 5.0
"""Pages that the next wider level (domain, all pages) counts as in a prior."""


def visible_text(html: Column) -> Column:
    """The words of a page without scripts, styles, comments, tags and entities."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*+>.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*+>|&#?\w{1,10};", " ")


def gram_buckets(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of letters and spaces, and the text of each. Digits and ASCII signs are left out."""
    data = found.data.astype(np.uint32)
    n = max(len(data) - GRAM + 1, 0)
    code, plain = np.zeros(n, dtype=np.uint32), np.ones(n, dtype=bool)
    letter = (found.data >= 128) | ((found.data >= 97) & (found.data <= 122)) | (found.data == 32)
    for i in range(GRAM):
        code = code * np.uint32(257) + data[i : i + n]
        plain &= letter[i : i + n]
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.text_starts))
    plain &= owner[:n] == owner[len(owner) - n :]
    return ((code * np.uint32(2654435761)) >> np.uint32(18))[plain].astype(np.int64), owner[:n][plain]


def learn_languages(docs: DataFrame, rows: int = 4000, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """All languages of the documents, and the log-likelihood of each n-gram bucket per language.

    Each language is learned from about ``rows`` of its distinct texts, chosen by hash, or
    from all if it has fewer.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    place = F.xxhash64("text")
    sizes = sorted(known.groupBy("lang").agg(F.approx_count_distinct(place)).collect())
    langs = [lang for lang, _ in sizes]
    counts = np.full((len(langs), BUCKETS), SMOOTHING)
    if not langs:
        return langs, counts
    shares = docs.sparkSession.createDataFrame([(lang, min(rows / max(n, 1), 1.0)) for lang, n in sizes], "lang string, share double")
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(place, F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which = np.asarray(pc.index_in(batch.column("lang"), pa.array(langs, batch.column("lang").type)), dtype=np.int64)
            for begin, end in W.slices(batch.column("text")):
                bucket, owner = gram_buckets(W.find_words(batch.column("text").slice(begin, end - begin), lower=True))
                cells, n = np.unique(which[owner + begin] * BUCKETS + bucket, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    found = sample.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[np.asarray(found.column("cell"), dtype=np.int64)] += np.asarray(found.column("n"))
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, likelihood: np.ndarray, keep: list[str]) -> DataFrame:
    """Replace ``text`` by ``evidence``: its log-likelihood in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(likelihood)
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in W.slices(batch.column("text")):
                n = end - begin
                bucket, owner = gram_buckets(W.find_words(batch.column("text").slice(begin, n), lower=True))
                logs = np.stack([np.bincount(owner, row[bucket], minlength=n) for row in shared.value], axis=1) * EVIDENCE
                logs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * logs.shape[1]), pa.array(logs.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, n) for c in keep), logs], names=[*keep, "evidence"])

    return pages.select(*keep, "text").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", evidence array<double>")


def witness(said: Column, langs: list[str], reliability: float) -> Column:
    """Log-likelihood of a stated language code under each language; nothing if it is none of them."""
    right, wrong = float(np.log(reliability)), float(np.log((1 - reliability) / max(len(langs) - 1, 1)))
    each = F.array(*(F.when(said == lang, right).otherwise(wrong) for lang in langs))
    return F.when(said.isin(langs), each).otherwise(F.array(*(F.lit(0.0) for _ in langs)))


def normalised(logs: Column) -> Column:
    """Probabilities from log-likelihoods."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, docs: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The language of each page: its id, ``host``, ``lang`` and ``probability``.

    ``docs`` has texts with a known ``lang``. Every source of evidence may be
    missing: a null or empty page is judged by its address and host, a page without
    either by the languages of all pages. Without documents to learn from, ``lang`` is
    null. One row per input row; ties go to the first language by name.
    """
    fs.work_root(pages.sparkSession)
    langs, likelihood = learn_languages(docs)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    if not langs:
        return pages.select(id_col, host.alias("host"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    code = "|".join(langs)
    read = pages.select(
        F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"), visible_text(F.col("html").cast("string")).alias("text"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]{0,1000}?\slang\s*=\s*[\"']?([a-zA-Z]{2,3})", 1)).alias("declared"),
        F.lower(F.coalesce(
            F.nullif(F.regexp_extract("url", rf"(?i)^[^?#]*?://[^/?#]*/({code})(?:[/?#]|$)", 1), F.lit("")),
            F.regexp_extract("url", rf"(?i)://[^/?#:]*\.({code})(?:[/:?#]|$)", 1))).alias("address"))
    seen = text_evidence(read, likelihood, ["id", "host", "declared", "address"])
    sums = F.zip_with(F.zip_with("evidence", witness(F.col("declared"), langs, RIGHT_MARKUP), lambda a, b: a + b),
                      witness(F.col("address"), langs, RIGHT_ADDRESS), lambda a, b: a + b)
    seen = seen.select("id", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), sums.alias("logs")).withColumn("own", normalised(F.col("logs"))).checkpoint()
    each = range(len(langs))
    total = lambda frame, *keys: frame.groupBy(*keys).agg(*(F.sum(F.col("n")[i] if keys != ("host", "domain") else F.col("own")[i]).alias(f"n{i}") for i in each)).select(
        *keys, F.array(*(f"n{i}" for i in each)).alias("n"))
    hosts = total(seen, "host", "domain")
    domains = total(hosts, "domain").withColumnRenamed("n", "in_domain")
    everywhere = F.array(*(F.lit(n or 0.0) for n in total(domains.withColumnRenamed("in_domain", "n")).first()["n"]))
    share = lambda n: F.transform(n, lambda x: (x + 1e-3) / (F.aggregate(n, F.lit(0.0), lambda a, b: a + b) + 1e-3 * len(langs)))
    wider = lambda n, p: F.zip_with(n, p, lambda a, b: a + WEIGHT * b)
    priors = hosts.join(domains, "domain").select("host", wider(F.col("n"), share(wider(F.col("in_domain"), share(everywhere)))).alias("counted"))
    # A page doesn't vouch for itself: its own share is taken out of its host's counts.
    others = F.zip_with("counted", "own", lambda a, b: F.greatest(a - b, F.lit(1e-6)))
    posterior = normalised(F.zip_with("logs", share(others), lambda a, b: a + F.log(b)))
    judged = seen.join(priors, "host").select("id", "host", posterior.alias("p"))
    best = F.array_max("p")
    return judged.select(F.col("id").alias(id_col), "host", F.get(F.array(*map(F.lit, langs)), F.array_position("p", best).cast("int") - 1).alias("lang"), best.alias("probability"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, learned from the documents table."""
    return identify_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.read.parquet(f"{data_dir}/documents.parquet"))
