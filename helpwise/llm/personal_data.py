"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the sure spans.  Phone numbers are also written without a
country code, where no single pattern can be trusted.  For those, three
labelers vote on every number-like span: its pattern, a list of area and
service codes, and the words before it.  Expectation-maximisation estimates how
far each labeler can be relied on, from the counts of their votes alone, and a
logistic classifier learns the resulting chances from a span's features; it
adds the spans that it is sure of.  All texts are read by Spark's own
functions; only the counted votes, at most a few hundred rows, are fitted
outside.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.session import stored

_LOCAL = "[A-Za-z0-9._%+-]"
# The patterns take what they can and never give back; the look-behind starts a match only where
# a run starts or the last match ended. Both keep long runs from being read again and again.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"\(?[0-9](?:[\x20().-]{0,2}[0-9])++"

KINDS = ("email", "ip", "card", "phone")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Codes that local phone numbers begin with: toll-free, premium and the fictional 555 exchange.
CODES = ("800", "844", "855", "866", "877", "888", "900", "0800", "0900", "555")
#: Words before a number that tell of a phone, in four languages.
BEFORE = "phone|mobile|call|fax|telefon|anruf|téléphone|appel|teléfono|llam|\\btel\\b"
#: Words before a number that tell of something else.
NOT_BEFORE = "order|invoice|version|isbn|page|bestell|rechnung|commande|facture|pedido|factura"


STRETCH = 128  # matches whose places are summed together


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where functions on lists need it at every step."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str) -> Column:
    """(start, stop, match) of all matches, in characters: the text between them gives their places.

    A running sum copies its list at every step.  So it is taken over
    stretches of matches, and over the stretches' lengths.
    """
    empty = F.expr("cast(array() as array<struct<start: int, stop: int, match: string>>)")

    def end(done: Column) -> Column:
        return F.coalesce(F.try_element_at(done, F.lit(-1))["stop"], F.lit(0))

    def add(done: Column, pair: Column) -> Column:
        start = end(done) + pair["gap"]
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.length(pair["match"])).alias("stop"), pair["match"].alias("match")
        )))

    def in_stretches(pairs: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(STRETCH))
        return F.transform(first, lambda i: F.aggregate(F.slice(pairs, i, F.lit(STRETCH)), empty, add))

    def moved(placed: Column) -> Column:
        starts = F.aggregate(placed, F.array(F.lit(0)), lambda done, own: F.concat(done, F.array(F.element_at(done, -1) + end(own))))
        return F.flatten(F.zip_with(placed, F.slice(starts, 1, F.size(placed)), lambda own, by: F.transform(own, lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["stop"] + by).alias("stop"), s["match"].alias("match")
        ))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _once(found, lambda own: F.zip_with(
        own, F.slice(F.split(text, pattern, -1), 1, F.size(own)), lambda m, b: F.struct(m.alias("match"), F.length(b).alias("gap"))
    ))
    return _once(_once(pairs, in_stretches), moved)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _strict(text: Column) -> dict[str, Column]:
    """The sure spans of each kind; a match that fails its check is dropped."""
    none = F.expr("cast(array() as array<struct<start: int, stop: int, match: string>>)")
    number = text.rlike("[0-9]")
    return {
        "email": F.when(text.contains("@"), _spans(text, EMAIL)).otherwise(none),
        "ip": F.when(number & text.rlike(IP), F.filter(
            _spans(text, IP), lambda s: s["match"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
        )).otherwise(none),
        "card": F.when(number & text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(
            _spans(text, CARD), lambda s: F.length(_digits(s["match"])).between(12, 19) & F.call_function("luhn_check", _digits(s["match"]))
        )).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(
            _spans(text, PHONE), lambda s: F.length(_digits(s["match"])).between(9, 15)
        )).otherwise(none),
    }


VOTES = ("by_pattern", "by_code", "by_context")
FEATURES = ("grouped", "brackets", "local_length", "told", "denied")


def _votes(text: Column, span: Column, sure: dict[str, Column]) -> Column:
    """Votes (1 phone, 0 no phone, -1 no opinion) and features of a number-like span."""
    match, digits = span["match"], _digits(span["match"])

    def over(kind: str) -> Column:
        return F.exists(sure[kind], lambda s: (s["start"] < span["stop"]) & (span["start"] < s["stop"]))

    before = F.lower(F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30))))
    grouped = match.rlike(r"^\(?[0-9]{2,5}\)?[\x20.-]{1,2}[0-9]{3,4}(?:[\x20.-][0-9]{3,4})?$")
    other = over("card") | over("ip") | over("email")
    told, denied = before.rlike(BEFORE), before.rlike(NOT_BEFORE)
    return F.struct(
        span["start"].alias("start"), span["stop"].alias("stop"), (other | over("phone")).alias("covered"),
        F.when(over("phone"), 1).when(other, 0).when(grouped, 1).otherwise(0).alias("by_pattern"),
        F.when(digits.rlike(f"^(?:{'|'.join(CODES)})|^[0-9]{{3}}555"), 1).otherwise(-1).alias("by_code"),
        F.when(told, 1).when(denied, 0).otherwise(-1).alias("by_context"),
        grouped.cast("int").alias("grouped"), match.contains("(").cast("int").alias("brackets"),
        F.length(digits).between(7, 11).cast("int").alias("local_length"), told.cast("int").alias("told"), denied.cast("int").alias("denied"),
    )


def vote_chances(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of each pattern of votes to mark a phone number, by expectation-maximisation.

    Starts from labelers that are right four times in five.
    """
    share, labelers = 0.5, range(len(VOTES))
    rates = [{1: {1: 0.8, 0: 0.2, -1: 0.5}, 0: {1: 0.2, 0: 0.8, -1: 0.5}} for _ in labelers]
    chances = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for k in labelers:
                yes, no = yes * rates[k][1][votes[k]], no * rates[k][0][votes[k]]
            chances[votes] = yes / (yes + no)
        total = sum(counts.values())
        weight = {1: sum(n * chances[v] for v, n in counts.items())}
        weight[0] = total - weight[1]
        share = (weight[1] + 1) / (total + 2)
        for k in labelers:
            for truth in (1, 0):
                for vote in (1, 0, -1):
                    seen = sum(n * (chances[v] if truth else 1 - chances[v]) for v, n in counts.items() if v[k] == vote)
                    rates[k][truth][vote] = (seen + 1) / (weight[truth] + 3)
    return chances


def span_weights(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 500) -> list[float]:
    """Logistic weights (the last for the constant) from rows of features, chance and count."""
    weights, total = [0.0] * (len(FEATURES) + 1), sum(n for *_, n in rows)
    for _ in range(rounds if total else 0):
        slope = [0.001 * w for w in weights]
        for features, chance, n in rows:
            values = (*features, 1)
            z = sum(w * x for w, x in zip(weights, values, strict=True))
            miss = (1 / (1 + math.exp(-z)) - chance) * n / total
            slope = [s + miss * x for s, x in zip(slope, values, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """(doc_id, email, ip, card, phone, more): the strict spans of each kind, and phone numbers that the classifier adds.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  A span
    has its start and its end (exclusive) in characters.  ``more`` never
    overlaps a strict span; the classifier must be ``sure`` of it.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumns(_strict(F.col("text")))
    number = F.when(F.col("text").rlike(r"[0-9](?:[\x20().-]{0,2}[0-9]){6}"), F.filter(
        _spans(F.col("text"), NUMBER), lambda s: F.length(_digits(s["match"])).between(7, 15)
    ))
    strict = {kind: F.col(kind) for kind in KINDS}
    voted = stored(found.withColumn("numbers", number).select(
        "doc_id", *KINDS, F.transform("numbers", lambda s: _votes(F.col("text"), s, strict)).alias("numbers")
    ))
    counted = voted.select(F.explode("numbers").alias("x")).select("x.*").groupBy(*VOTES, *FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for r in counted:
        votes[tuple(r[v] for v in VOTES)] = votes.get(tuple(r[v] for v in VOTES), 0) + r["count"]
    chances = vote_chances(votes) if votes else {}
    weights = span_weights([(tuple(r[f] for f in FEATURES), chances[tuple(r[v] for v in VOTES)], r["count"]) for r in counted])

    def added(x: Column) -> Column:
        z = sum((x[f] * F.lit(w) for f, w in zip(FEATURES, weights[:-1], strict=True)), F.lit(weights[-1]))
        return ~x["covered"] & (z >= math.log(sure / (1 - sure)))

    more = F.transform(F.filter("numbers", added), lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop")))
    bare = {k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))) for k in KINDS}
    return voted.select("doc_id", *(c.alias(k) for k, c in bare.items()), F.coalesce(more, F.slice(bare["email"], 1, 0)).alias("more"))


def _listed(*spans: tuple[str, Column]) -> Column:
    """kind:start:end of all spans by start, then kind in the order of KINDS, joined by commas."""

    def keyed(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))

    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(
        F.array_sort(F.concat(*(keyed(c, KINDS.index(kind)) for kind, c in spans))), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])
    ), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Strict spans in all documents, counted by kind and as a checksum, and all spans as text."""
    found = find_personal_data(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    strict = [(k, F.col(k)) for k in KINDS]
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(*strict).cast("binary"), 256).alias("base_sha256"),
        _listed(*strict, ("phone", F.col("more"))).alias("spans"),
    )
