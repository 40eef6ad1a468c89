"""Finds personal data and credentials with weak supervision.

Strict patterns find what is certain. Looser patterns propose further spans,
and several labelers, none of them reliable alone, vote on each: its form, lists
of known beginnings and endings, and the words around it. Expectation
maximisation estimates how far each labeler can be trusted, without any labelled
text, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.tables import read_table
from trendscan.session import materialize

# Quantifiers are possessive and runs are entered only at their start (or where
# the last match ended), so a search takes time in proportion to the text.
_NAME = "[A-Za-z0-9._%+-]"
_CODE = "[A-Za-z0-9+/_-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": rf"(?<!{_CODE})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_CODE}{{16,}}+",
}
KINDS = list(PATTERNS)
#: A text without a match here has none of the kind.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "secret": "[0-9]"}
#: Words near a span of each kind that speak for it.
_CONTEXT = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip\b|host|addr|server|login",
    "card": "card|visa|master|amex|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "secret": "token|key|secret|passw|pwd|auth|credential",
}
#: Beginnings or endings that well-known issuers give a span of each kind.
_KNOWN = {
    "email": r"\.(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": "^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": "^(AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-|AIza|glpat-)",
}
_CONTEXT_CHARACTERS = 30
#: Shorter matches, such as most plain numbers, are never proposed.
_SHORTEST = {"email": 1, "ip": 1, "card": 16, "phone": 8, "secret": 16}
#: Digits of cards and phones, at least and at most.
_CARD_DIGITS, _PHONE_DIGITS = (16, 19), (8, 15)
ACCEPTED = 0.5
_ROUNDS = 50


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether a card number's digits pass their checksum."""
    figures = F.transform(F.split(F.reverse(_digits(number)), ""), lambda d: d.cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """The strict test of each kind; what passes is always reported."""
    count = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.when(count.between(*_CARD_DIGITS), _luhn(match)).otherwise(False)
    if kind == "phone":
        return count.between(*_PHONE_DIGITS)
    return F.lit(kind == "email")


def _well_formed(kind: str, match: Column) -> Column:
    """The form labeler's opinion, stricter for kinds without a strict test."""
    if kind == "email":
        return match.rlike(r"\.[A-Za-z]{2,}$")
    if kind == "secret":
        return match.rlike("^[0-9a-f]{32,}$|^[0-9A-Z]{20}$|^(?=.*[a-z])(?=.*[A-Z]).{20,}$")
    return _valid(kind, match)


def _spans(kind: str, matches: str, gaps: str) -> Column:
    """All matches of a kind with their start and what stands around them.
    ``gaps`` is the text between the matches; positions count code points."""
    none = F.expr("CAST(array() AS array<struct<start: int, match: string, before: string, after: string>>)")

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        span = F.struct(start.alias("start"), piece["match"].alias("match"), F.right(piece["gap"], F.lit(_CONTEXT_CHARACTERS)).alias("before"), F.left(piece["after"], F.lit(1)).alias("after"))
        proposed = F.length(piece["match"]) >= _SHORTEST[kind]
        return F.struct((start + F.length(piece["match"])).alias("at"), F.when(proposed, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    pieces = F.arrays_zip(F.col(matches).alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"), F.slice(gaps, 2, F.size(matches)).alias("after"))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), place, lambda state: state["found"])


def _judged(kind: str, span: Column) -> Column:
    """A span with its votes (1 for, 0 against, -1 undecided) and the traits
    that the classifier sees: size, share of digits, and two of the votes."""
    match, before = span["match"], span["before"]
    length, known, formed = F.length(match), match.rlike(_KNOWN[kind]), _well_formed(kind, match)
    joined = before.rlike("[A-Za-z0-9]$") | span["after"].rlike("^[A-Za-z0-9]")
    near = F.when(F.lower(before).rlike(_CONTEXT[kind]), 1).otherwise(-1)
    apart = F.when(before.rlike("[\"'=:]\\s*$"), 1).when(joined, 0).otherwise(-1)
    votes = [formed.cast("int"), F.when(known, 1).otherwise(-1 if kind == "secret" else 0), near, apart]
    traits = [F.least(F.floor(F.log2(length)), F.lit(6)), F.floor(3 * F.length(_digits(match)) / length), near, apart]
    return F.struct(
        F.lit(kind).alias("kind"),
        span["start"].alias("start"),
        (span["start"] + length).alias("end"),
        _valid(kind, match).alias("certain"),
        F.array(*votes).alias("votes"),
        F.concat_ws("|", F.lit(kind), *(t.cast("string") for t in traits)).alias("traits"),
    )


def add_candidates(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with every proposed span of ``text``, by kind in the order of
    :data:`KINDS`, then by start."""
    cut = docs
    for kind, pattern in PATTERNS.items():
        has = F.col(text).rlike(_NEEDS[kind])
        cut = cut.withColumn(f"_{kind}", F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
        cut = cut.withColumn(f"_{kind}_gaps", F.when(has, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>")))
    judge = lambda kind: lambda span: _judged(kind, span)
    spans = F.concat(*(F.transform(_spans(kind, f"_{kind}", f"_{kind}_gaps"), judge(kind)) for kind in KINDS))
    return cut.withColumn(name, spans).drop(*(f"_{kind}{end}" for kind in KINDS for end in ("", "_gaps")))


Counts = dict[tuple[str, tuple[int, ...]], int]


def probabilities(counts: Counts) -> dict[tuple[str, tuple[int, ...]], float]:
    """How likely spans of each kind with each pattern of votes are personal
    data, by expectation maximisation. ``counts`` has the spans of each (kind,
    votes). Labelers are taken to err independently, at first once in five."""
    likely = {key: (1 + sum(v == 1 for v in key[1])) / (2 + sum(v >= 0 for v in key[1])) for key in counts}
    for _ in range(_ROUNDS):
        real = defaultdict(lambda: [1.0, 1.0])
        right = defaultdict(lambda: [[4.0, 1.0], [1.0, 4.0]])  # votes for and against, by whether it is personal data
        for (kind, votes), n in counts.items():
            for truth, weight in enumerate((likely[kind, votes] * n, (1 - likely[kind, votes]) * n)):
                real[kind][truth] += weight
                for labeler, vote in enumerate(votes):
                    if vote >= 0:
                        right[kind, labeler][truth][1 - vote] += weight
        for kind, votes in counts:
            odds = math.log(real[kind][0] / real[kind][1])
            for labeler, vote in enumerate(votes):
                if vote >= 0:
                    yes, no = right[kind, labeler]
                    odds += math.log(yes[1 - vote] / sum(yes) * sum(no) / no[1 - vote])
            likely[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return likely


def accepted_traits(rows: list[tuple[str, str, tuple[int, ...], int]]) -> list[str]:
    """Trains the span classifier, naive Bayes over the traits of each kind's
    spans, and returns the combinations it accepts. ``rows`` counts the spans of
    each (kind, traits, votes); the votes only tell how likely each is."""
    counts: Counts = defaultdict(int)
    for kind, _, votes, n in rows:
        counts[kind, votes] += n
    likely = probabilities(counts)
    total, seen = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [0.5, 0.5])
    for kind, traits, votes, n in rows:
        for truth, weight in enumerate((likely[kind, votes] * n, (1 - likely[kind, votes]) * n)):
            total[kind][truth] += weight
            for trait in enumerate(traits.split("|")[1:]):
                seen[kind, trait][truth] += weight

    def chance(kind: str, traits: str) -> float:
        yes, no = total[kind]
        odds = math.log(yes / no) + sum(math.log(seen[kind, t][0] / yes * no / seen[kind, t][1]) for t in enumerate(traits.split("|")[1:]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    return sorted({traits for kind, traits, _, _ in rows if chance(kind, traits) >= ACCEPTED})


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its id and ``spans``: kind, start, end and whether a strict
    pattern found it (``certain``), by kind, then by start.

    Whole texts are searched. Null and empty texts have no spans; repeated rows
    each have theirs. Only counts of votes and traits, a few thousand at most,
    reach the driver."""
    cleaned = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = materialize(add_candidates(cleaned, "text", "spans").select("doc_id", "spans"))
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.traits", "s.votes").count().collect()
    accepted = accepted_traits([(r.kind, r.traits, tuple(r.votes), r["count"]) for r in counts])
    kept = F.filter("spans", lambda s: s["certain"] | s["traits"].isin(accepted))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"))).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and digest of the certain spans, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in KINDS if kind != "secret"), F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))
