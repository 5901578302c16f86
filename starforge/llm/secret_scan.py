"""Find credentials in texts.

Three patterns find the usual shapes: a value assigned to a telling name, an
access key id and a long run of hexadecimal digits.  A battery of tests adds
strings without a telling shape.  Each run of 24 or more key characters gets
an encoding from the characters it uses (hexadecimal, base 32, letters of one
case with digits, base 64), and three tests ask whether it could be random in that alphabet: a chi-squared
test of even use, a runs test about the alphabet's middle, and the correlation
of neighbours.  Rejecting chance clears a string.  Short strings are harder to
reject than long ones, so the Benjamini-Hochberg procedure runs within each
class of length over all strings of the corpus; what it doesn't clear is
reported as a secret.

Everything is built from column expressions.  A null text counts as empty.
Spans count code points from 0, end exclusive; spans of one kind don't overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import tables

#: Kind, pattern, group that must be long enough, and its least length; kinds in order of precedence.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KEY_RUN = r"[A-Za-z0-9+/_-]{24,}"

DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in order of value, tried from the narrowest; a string must also hold a digit and a letter to have one.
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z2-7]+$", UPPER.lower() + "234567"),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9a-z]+$", DIGITS + UPPER.lower()),
    (r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$", UPPER + UPPER.lower() + DIGITS + "+/"),
    (r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$", UPPER + UPPER.lower() + DIGITS + "-_"),
)
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-40.
P_STEPS, P_LEAST = 10, 400


SPANS = "array<struct<start:int,end:int>>"


def _places(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start and end of every match whose group is long enough: gaps and matches alternate through the text."""
    lengths = lambda strings: F.transform(strings, F.length)
    matches = F.zip_with(lengths(F.regexp_extract_all(text, F.lit(pattern), 0)),
                         lengths(F.regexp_extract_all(text, F.lit(pattern), group)),
                         lambda whole, part: F.struct(whole.alias("whole"), part.alias("part")))
    steps = F.zip_with(lengths(F.split(text, pattern, -1)), matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))
    none = F.array().cast(SPANS)

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["match"]["whole"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        found = F.when(x["match"]["part"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda done: done["spans"])).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, by a logistic curve (within 0.0002), steady far out."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3))))


def _chance(value: Column, alphabet: str) -> Column:
    """The least of three p-values (times three) for ``value`` being random characters of ``alphabet``."""
    size, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    halves = F.translate(value, alphabet, "L" * (size // 2) + "H" * (size - size // 2))
    high = F.length(F.replace(halves, F.lit("L"), F.lit(""))).cast("double")
    both = 2 * high * (n - high)
    changes = (2 * n - F.length(F.replace(halves, F.lit("LH"), F.lit(""))) - F.length(F.replace(halves, F.lit("HL"), F.lit("")))) / 2
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    runs = F.when(spread > 0, F.abs(changes - both / n) / spread).otherwise(8.0)

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1 - (size - 1) / 2)
    products = F.aggregate(F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: a * F.coalesce(b, F.lit(0.0))),
                           F.lit(0.0), lambda total, x: total + x)
    neighbours = F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12)
    return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(neighbours)))


def _length_class(span: Column) -> Column:
    """Lengths that double share a class, so there are about thirty at most."""
    return F.floor(F.log2(span["end"] - span["start"])).cast("int")


def _tested_runs(text: Column, shaped: Column) -> Column:
    """Key runs that have an encoding and don't touch a shaped secret, with their p-value in steps."""
    def tested(span: Column, value: Column) -> Column:
        chance = F.lit(None).cast("double")
        for pattern, alphabet in reversed(ENCODINGS):
            chance = F.when(value.rlike(pattern), _chance(value, alphabet)).otherwise(chance)
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        # greatest() and least() skip nulls, which would make a string without an encoding the surest rejection.
        step = F.least(F.floor(-P_STEPS * F.log10(F.greatest(chance, F.lit(1e-300)))), F.lit(P_LEAST)).cast("int")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.when(mixed & chance.isNotNull(), step).alias("step"))

    runs = F.zip_with(_places(text, KEY_RUN), F.regexp_extract_all(text, F.lit(KEY_RUN), 0), tested)
    free = lambda r: ~F.exists(shaped, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
    return F.when(text.rlike(KEY_RUN), F.filter(runs, lambda r: r["step"].isNotNull() & free(r))).otherwise(
        F.array().cast("array<struct<start:int,end:int,step:int>>")
    )


def _cleared_from(tested: DataFrame, rate: float) -> dict[int, int]:
    """For each class of length the step from which chance is rejected (Benjamini-Hochberg over counted p-values)."""
    run = tested.select(F.explode("_runs").alias("run"))
    # One row for each class of length and step: some twelve thousand at most, whatever the input.
    counts = run.groupBy(_length_class(F.col("run")).alias("size"), F.col("run.step").alias("step")).count().collect()
    total: dict[int, int] = {}
    for row in counts:
        total[row["size"]] = total.get(row["size"], 0) + row["count"]
    cleared, rank = {}, dict.fromkeys(total, 0)
    for row in sorted(counts, key=lambda r: -r["step"]):
        size = row["size"]
        rank[size] += row["count"]
        if 10 ** (-row["step"] / P_STEPS) <= rate * rank[size] / total[size]:
            cleared[size] = row["step"]
    return cleared


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, rate: float = 0.05) -> DataFrame:
    """Add ``secrets``: kind, start and end of every secret, by start; one row out for each row in.

    ``rate`` bounds the share of truly random strings among those that the
    test battery clears.  The spans are written once in between, as the
    clearing limits depend on all of them.
    """
    kept = [c for c in docs.columns if c != "secrets" and (keep is None or c in keep)]
    body = F.coalesce(F.col(text), F.lit(""))
    shaped = docs.select(*kept, body.alias("_body"), *(_places(body, *rule).alias(f"_{kind}") for kind, *rule in PATTERNS))
    runs = _tested_runs(F.col("_body"), F.concat(*(f"_{kind}" for kind, *_ in PATTERNS)))
    tested = tables.stored(shaped.withColumn("_runs", runs).drop("_body"), "secret-spans")

    limits = _cleared_from(tested, rate)

    def random(run: Column) -> Column:
        limit = F.lit(P_LEAST + 1)
        for size, step in limits.items():
            limit = F.when(_length_class(run) == size, step).otherwise(limit)
        return run["step"] < limit

    def named(spans: Column, order: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                                                     F.lit(kind).alias("kind")))

    kinds = [named(F.col(f"_{kind}"), i, kind) for i, (kind, *_) in enumerate(PATTERNS)]
    kinds.append(named(F.filter("_runs", random), len(PATTERNS), RANDOM))
    found = F.transform(F.array_sort(F.concat(*kinds)),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return tested.select(*kept, found.alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; touching and nested spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when((s["start"] >= done["at"]) & (s["end"] > done["at"]), between).otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document."""
    found = scan_secrets(tables.documents(spark, root), keep=["doc_id"])
    shaped = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(joined(shaped), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
