"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are assignments to secret-like names, access keys and long hex
strings.  Any other long string of code characters is tested for randomness
in the smallest usual encoding that has all of its characters:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: do digits, small and capital letters alternate as often as by chance?
* serial correlation: is a character independent of the one before it?

The strictest of the three, corrected for their number, says how likely a
truly random string is to look so uneven.  Words and paths do badly; what
does not is reported.  How badly is badly enough follows from all strings of
the same encoding and similar length (Benjamini and Hochberg), so that only a
set part of those waved through as ordinary can be random.

Everything is built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlens.sources.storage import stored
from twinlens.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which they are listed, with the strings they match.
#: A run that is too short hides no longer one, so the least lengths are in the patterns.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
LEAST_VALUE = 6
KINDS = [*PATTERNS, "random"]

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings: the strings they are inferred for, and their alphabets.
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", SMALL + "234567"),
    "base36": (r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", DIGITS + SMALL),
    "base64": (r"", SMALL.upper() + SMALL + DIGITS + "+/"),
}
#: Lengths at which a new band begins.
BANDS = (20, 28, 40, 64, 128)
#: The part of strings taken for ordinary that may be random.
FALSE_DISCOVERIES = 0.05
#: p-values are counted in steps of a tenth of their natural logarithm, down to e**-40.
STEPS, LAST_STEP = 10, 400


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right, as structs of start, end and text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    spans = "array<struct<start:int,end:int,text:string>>"
    walked = F.aggregate(
        F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["text"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        (done["at"] + x["gap"]).alias("start"),
                        (done["at"] + x["gap"] + F.length(x["text"])).alias("end"),
                        x["text"].alias("text"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(spans))


def placed(spans: Column, kind: str) -> Column:
    """Where ``spans`` stand, in a form that sorts by start and then by kind."""
    return F.transform(
        spans,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def two_sided(z: Column) -> Column:
    """How likely a normal deviate is to lie at least as far from 0 as ``z``."""
    far = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * far + 0.070565988 * far * far * far))))


def randomness(text: Column, alphabet: str) -> Column:
    """How likely a random string over ``alphabet`` is to look at least as uneven as ``text``."""
    size, length = len(alphabet), F.length(text).cast("double")
    letters = F.array(*[F.lit(x) for x in alphabet])
    squares = F.aggregate(
        letters,
        F.lit(0.0),
        lambda total, x: total + F.pow(F.length(text) - F.length(F.replace(text, x, F.lit(""))), F.lit(2)),
    )
    free = size - 1
    chi = size * squares / length - length
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))

    codes = F.transform(F.filter(F.split(text, ""), lambda x: x != ""), lambda x: F.instr(F.lit(alphabet), x) - 1)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle, spread = (size - 1) / 2, (size * size - 1) / 12
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + (x["a"] - middle) * (x["b"] - middle))
    correlated = serial / spread / F.sqrt(length - 1)

    kinds = [sum(x in some for x in alphabet) / size for some in (DIGITS, SMALL, SMALL.upper(), "+/")]
    change = 1 - sum(x * x for x in kinds)
    kind = F.translate(text, DIGITS + SMALL + SMALL.upper() + "+/", "0" * 10 + "a" * 26 + "A" * 26 + "++")
    runs = F.length(F.regexp_replace(kind, r"(.)\1*", "r")) - 1
    alternating = (runs - change * (length - 1)) / F.sqrt(change * (1 - change) * (length - 1))
    return F.least(F.lit(1.0), 3 * F.least(*map(two_sided, (F.greatest(uneven, F.lit(0.0)), correlated, alternating))))


def tested(span: Column) -> Column:
    """A candidate's place, its encoding and length band, and its p-value's step."""
    text = F.translate(span["text"], "-_=", "+/")
    name, value = F.lit("base64"), randomness(text, ENCODINGS["base64"][1])
    for encoding, (pattern, alphabet) in reversed(list(ENCODINGS.items())[:-1]):
        name = F.when(text.rlike(pattern), encoding).otherwise(name)
        value = F.when(text.rlike(pattern), randomness(F.lower(text), alphabet)).otherwise(value)
    band = sum((F.length(span["text"]) >= x).cast("int") for x in BANDS)
    step = F.least(F.lit(LAST_STEP), F.floor(-STEPS * F.log(F.greatest(value, F.lit(1e-300))))).cast("int")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"),
        F.concat_ws(":", name, band.cast("string")).alias("group"), step.alias("step"),
    )


def ordinary_from(candidates: DataFrame) -> dict[str, int]:
    """For each group the step from which its strings count as ordinary.

    The result has at most one entry for each encoding and length band.
    """
    counts = candidates.groupBy("group", "step").count()
    below = Window.partitionBy("group").orderBy(F.desc("step"))
    ranked = counts.withColumn("rank", F.sum("count").over(below)).withColumn(
        "all", F.sum("count").over(Window.partitionBy("group"))
    )
    found = ranked.where(F.exp(-F.col("step") / STEPS) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    return {x["group"]: x["step"] for x in found.groupBy("group").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in whole texts.

    ``docs`` has doc_id and text; others are ignored, a null text is empty.
    Returns one row per document: doc_id and spans, an array of structs of
    start, rank, end and kind, sorted by start and then by kind as listed in
    KINDS.  Places count code points, ``end`` is exclusive.  Matches of one
    kind never overlap; random strings overlap nothing else.  Repeated rows
    stay; an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    spans = {kind: located(text, pattern) for kind, pattern in PATTERNS.items()}
    spans["assign"] = F.filter(
        spans["assign"], lambda x: F.length(F.regexp_extract(x["text"], ASSIGN, 2)) >= LEAST_VALUE
    )
    known = F.concat(*[placed(spans[kind], kind) for kind in PATTERNS])
    scanned = stored(
        docs.select("doc_id", known.alias("known"), located(text, CANDIDATE).alias("long")).select(
            "doc_id",
            "known",
            F.transform(
                F.filter(
                    "long",
                    lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])),
                ),
                tested,
            ).alias("candidates"),
        ),
        "secrets",
    )
    limits = ordinary_from(scanned.select(F.explode("candidates").alias("x")).select("x.group", "x.step"))
    random = F.col("candidates")
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        random = F.filter(random, lambda x: x["step"] < F.coalesce(limit[x["group"]], F.lit(LAST_STEP + 1)))
    return scanned.select("doc_id", F.array_sort(F.concat("known", placed(random, "random"))).alias("spans"))


def without_spans(text: Column, spans: Column, instead: str) -> Column:
    """``text`` with ``instead`` in place of all ``spans``, which are sorted by start and may overlap."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(
                (x["start"] >= done["at"]),
                F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(instead)),
            ).otherwise(done["text"]).alias("text"),
        ),
    )
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets of every document, and digest those of known forms."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        place = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
        return F.array_join(place, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
