"""Allow or block pages by their address.

Rules for hosts and paths come first.  For other pages, the host's names are
split into words, also where they are run together, and a multinomial naive
Bayes model weighs the words of host and path.  The model learns from the
corpus itself: hosts that name a blocked subject against all others.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.session import ship_package, stored

#: Names in hosts that stand for subjects to block.
BLOCKED_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "nude", "phishing", "poker", "porn",
    "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)

def host_of(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark or hash; A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits; null if none does."""
    chosen = None
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        chosen = value if chosen is None else value.otherwise(chosen)
    return chosen


def segmented(name: str, costs: dict[str, float], unseen: float, longest: int = 24) -> list[str]:
    """Split a name into the words that are likeliest together (Viterbi over single words).

    A part that is no known word costs ``unseen`` for each character and once more.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min(
            (best[start][0] + costs.get(name[start:end], unseen * (end - start + 1)), start)
            for start in range(max(0, end - longest), end)
        ))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


LONGEST = 24  # characters of a word inside a name
_APART = r"[^\p{L}\p{N}]+"


def words_apart(text: Column) -> Column:
    """The runs of letters and digits of a text."""
    return F.filter(F.split(text, _APART), lambda w: w != "")


def _segment(total: int):
    """(name, words): each name split by the costs of the words that could be in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = []
            for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist(), strict=True):
                costs = {k["word"]: math.log(total / k["times"]) for k in known}
                split.append(segmented(name, costs, math.log(total) + 1, LONGEST))
            yield pa.record_batch({"name": batch.column("name"), "words": pa.array(split, pa.list_(pa.string()))})

    return run


def segmented_names(names: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """(name, words) for different names: all their parts are looked up in the whole table of counted words."""
    part = F.expr(
        f"explode(flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST}, length(name) - i + 1)), n -> substring(name, i, n)))))"
    )
    found = names.select("name", part.alias("word")).distinct().join(counts, "word")
    known = found.groupBy("name").agg(F.collect_list(F.struct("word", "times")).alias("known"))
    return names.join(known, "name", "left").select(
        "name", F.coalesce("known", F.expr("cast(array() as array<struct<word: string, times: bigint>>)")).alias("known")
    ).mapInArrow(_segment(total), "name string, words array<string>")


def verdicts(pages: DataFrame, rules: tuple = RULES, blocked: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for all pages.

    ``pages`` has ``page_id`` and ``url``.  ``score`` is the logarithm of the
    odds to block; it decides where no rule fits.  An address that is null or
    has no ``://`` has an empty host and path and is allowed.  The model counts
    the words of all addresses and weighs every one, however rare, and hosts
    are split by all words that stand alone somewhere.  Blocked words of up to
    four letters only count where they stand alone.
    """
    ship_package(pages.sparkSession)
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    # words stand alone in paths and in host names with hyphens
    apart = F.concat_ws("/", F.array_join(F.filter(F.split("host", r"\."), lambda n: n.contains("-")), "/"), F.lower("path"))
    alone = stored(parts.select(F.explode(words_apart(apart)).alias("word")).groupBy("word").agg(F.count("*").alias("times")))
    total = alone.agg(F.sum("times")).first()[0] or 0
    listed = pages.sparkSession.createDataFrame([(w, total // 1000 + 1) for w in blocked if len(w) > 4], "word string, times long")
    counts = stored(alone.unionByName(listed).groupBy("word").agg(F.max("times").alias("times")))
    hosts = stored(parts.groupBy("host").agg(F.count("*").alias("pages")))
    named = hosts.select("host", F.explode(words_apart(F.col("host"))).alias("name"))
    split = stored(segmented_names(named.select("name").distinct(), counts, total + sum(r.times for r in listed.collect()) + 1))
    own = stored(named.join(split, "name").select("host", F.explode("words").alias("word")))
    bad = own.where(F.col("word").isin(*blocked)).select("host").distinct().withColumn("bad", F.lit(1))
    # words of a page: those of its host, once for all its pages, and those of its path
    labelled = hosts.join(stored(bad), "host", "left").select("host", "pages", F.coalesce("bad", F.lit(0)).alias("bad"))
    of_hosts = own.join(labelled, "host").groupBy("word", "bad").agg(F.sum("pages").alias("times"))
    in_paths = parts.select("host", F.explode(words_apart(F.lower("path"))).alias("word")).groupBy("host", "word").agg(F.count("*").alias("n"))
    of_paths = in_paths.join(labelled, "host").groupBy("word", "bad").agg(F.sum("n").alias("times"))
    times = stored(of_hosts.unionByName(of_paths).groupBy("word").agg(
        *(F.sum(F.when(F.col("bad") == b, F.col("times")).otherwise(0)).alias(n) for n, b in (("blocked", 1), ("good", 0)))
    ))
    n_blocked, n_good, words = (x or 0 for x in times.agg(F.sum("blocked"), F.sum("good"), F.count("*")).first())
    prior = min(math.log((n_blocked + 1) / (n_good + 1)) if n_good else -1.0, -1.0)
    weight = F.log((F.col("blocked") + 1) / (n_blocked + words)) - F.log((F.col("good") + 1) / (n_good + words))
    weights = stored(times.select("word", weight.alias("weight")))
    # a host and a path are weighed once, however many pages have them
    host_score = own.join(weights, "word").groupBy("host").agg(F.sum("weight").alias("host_score"))
    paths = parts.select("path").distinct()
    path_score = paths.select("path", F.explode(words_apart(F.lower("path"))).alias("word")).join(weights, "word").groupBy("path").agg(
        F.sum("weight").alias("path_score")
    )
    judged = parts.join(stored(host_score), "host", "left").join(stored(path_score), "path", "left").withColumn(
        "score", F.lit(prior) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    ).withColumn("by_rule", by_rule(rules))
    verdict = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", verdict).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow and which to block, by address."""
    return verdicts(spark.read.parquet(os.path.join(folder, "pages.parquet")))
