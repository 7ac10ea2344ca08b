"""Secret scan: fixed patterns and a battery of randomness tests.

Three patterns find assignments, access keys and long hexadecimal runs.  Besides
them, every unbroken run of 20 or more key characters is tested for randomness.  Its
encoding is inferred (hexadecimal, base32 or base64 alphabet) and three statistics
compare it with uniform draws from that alphabet: the chi-squared of its character
counts, the number of runs above and below the alphabet's middle, and the correlation
of neighbouring characters.  The sum of their squared deviations is small for random
text and large for language.

How small it must be depends on the length.  It is never more than nearly all random text
stays below (RANDOM).  Runs that are plainly words - in one case, or joined as in slugs,
identifiers and paths - are no secrets and serve as decoys: the share of a length band's decoys
below a cut tells how many of its other runs would get there by chance, and the cut is the
largest one at which these are at most `false_share` of the runs that pass.  Short runs, which
the tests tell apart badly, thereby need stronger evidence than long ones.

Null texts count as empty; repeated rows are scanned alike; spans are in code points
with the end excluded.  Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionspark.llm.text import bind, read, total, whole_text
from sessionspark.session import materialize

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group to measure and its least length, in the order of ties.
PATTERNS = (
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters of base64 in the order of their values; the middle splits them for the runs test.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SPAN = "array<struct<start:int,end:int,text:string>>"
#: A stretch between signs that is made of words, glued or told apart by capitals, and a short number.
WORDS = r"(?:^|(?<=[/_=+-]))(?:[a-z]+|[A-Z]+|[A-Z]?[a-z]+(?:[A-Z][a-z]{2,}){0,30})?[0-9]{0,4}(?:[/_=+-]+|$)"
#: 99 in 100 random texts stay below this value of the joint statistic.
RANDOM = 12
#: The width of a length band and the last band.
BAND = 8
BANDS = 16


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches as (start, end, text), if `group` has `least` characters.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths are the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def place(m: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = F.zip_with(m, F.slice(gaps, 1, F.size(m)), lambda x, g: F.struct(x.alias("x"), g.alias("g")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("all"))
        add = lambda a, s: F.struct(
            (a["at"] + s["g"] + F.length(s["x"])).alias("at"),
            F.concat(a["all"], F.array(F.struct((a["at"] + s["g"]).alias("start"), (a["at"] + s["g"] + F.length(s["x"])).alias("end"), s["x"].alias("text")))).alias("all"),
        )
        placed = F.aggregate(steps, start, add, lambda a: a["all"])
        if not group:
            return placed
        return bind(parts, lambda p: F.filter(placed, lambda s, i: F.length(F.get(p, i)) >= least))

    return bind(found, lambda m: F.when(F.size(m) == 0, F.array().cast(SPAN)).otherwise(place(m)))


def randomness(run: Column) -> Column:
    """Squared deviation of a run from uniform draws of its inferred alphabet.

    About chi-squared with three degrees of freedom for random text.
    """
    size = F.when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(run.rlike("^[A-Z2-7=]+$"), 32).otherwise(64).cast("double")
    plain = F.translate(run, "-_", "+/")
    hexadecimal = F.translate(F.lower(run), "0123456789abcdef", ALPHABET[:16])
    base32 = F.translate(run, "234567", "abcdef")
    codes = F.transform(
        F.split(F.when(size == 16, hexadecimal).when(size == 32, base32).otherwise(plain), ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1
    )

    def judge(v: Column) -> Column:
        x, a = v["x"], v["a"]
        n = F.size(x).cast("double")
        counts = F.transform(F.array_distinct(x), lambda c: F.size(F.filter(x, lambda y: y == c)))
        squares = total(F.transform(counts, lambda c: c.cast("long") * c))
        chi = (a / n * squares - n - (a - 1)) / F.sqrt(2 * (a - 1))
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda p, q: F.struct(p.alias("p"), q.alias("q")))
        turns = F.size(F.filter(pairs, lambda t: (t["p"] < a / 2) != (t["q"] < a / 2)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (a - 1) / 2, (a * a - 1) / 12
        products = F.aggregate(pairs, F.lit(0.0), lambda s, t: s + (t["p"] - middle) * (t["q"] - middle))
        serial = products / spread / F.sqrt(n - 1)
        return F.pow(F.greatest(chi, F.lit(0.0)), 2) + runs * runs + serial * serial

    return bind(F.struct(F.filter(codes, lambda c: c >= 0).alias("x"), size.alias("a")), lambda v: F.when(F.size(v["x"]) < 2, F.lit(1e9)).otherwise(judge(v)))


def random_cuts(runs: DataFrame, false_share: float) -> DataFrame:
    """The largest cut per length band at which runs that pass by chance stay below `false_share`.

    `runs` has band, level (the joint statistic, rounded up) and decoy.  The result
    has a row per band at most.
    """
    decoy = F.col("decoy").cast("long")
    counts = runs.groupBy("band", "level").agg(F.sum(decoy).alias("decoys"), F.sum(1 - decoy).alias("others"))
    band = Window.partitionBy("band")
    upto = lambda c: F.sum(c).over(band.orderBy("level"))
    passing = counts.select("band", "level", *[f(c).alias(n) for c in ("decoys", "others") for f, n in ((upto, c), (lambda c: F.sum(c).over(band), f"all_{c}"))])
    by_chance = F.col("decoys") * F.col("all_others") <= false_share * F.col("others") * F.col("all_decoys")
    return passing.filter((F.col("level") <= RANDOM) & by_chance).groupBy("band").agg(F.max("level").alias("cut"))


def scan(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """`doc_id`, the pattern matches per kind and `random`, further runs that look drawn at random."""
    text = whole_text()
    candidates = F.transform(
        spans(text, CANDIDATE),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.floor((s["end"] - s["start"]) / BAND), F.lit(BANDS)).cast("int").alias("band"),
            F.least(F.ceil(randomness(s["text"])), F.lit(RANDOM + 1)).cast("int").alias("level"),
            (F.regexp_replace(s["text"], WORDS, "") == "").alias("decoy"),
        ),
    )
    slim = lambda found: F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = materialize(docs.select("doc_id", *[slim(spans(text, p, g, n)).alias(kind) for kind, p, g, n in PATTERNS], candidates.alias("candidates")))
    # A row per length band: 17 at most.
    cuts = {r["band"]: r["cut"] for r in random_cuts(found.select(F.inline("candidates")), false_share).collect()}
    cut_of = F.array(*[F.lit(cuts.get(band, -1)) for band in range(BANDS + 1)])
    base = F.concat(*[F.col(kind) for kind, *_ in PATTERNS])
    drawn = F.filter("candidates", lambda s: ~s["decoy"] & (s["level"] <= F.get(cut_of, s["band"])))
    new = F.filter(drawn, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select("doc_id", *[kind for kind, *_ in PATTERNS], slim(new).alias("random"))


def written(*kinds: str) -> Column:
    """`kind:start:end` of the named span columns by start, then kind, comma-joined."""
    each = [F.transform(kind, lambda s: F.struct(s["start"].alias("a"), F.lit(i).alias("b"), s["end"].alias("c"), F.lit(kind).alias("d"))) for i, kind in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*each)), lambda s: F.concat_ws(":", s["d"], s["a"], s["c"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per pattern, a digest of the pattern spans and all spans of every document."""
    kinds = [kind for kind, *_ in PATTERNS]
    return scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(*kinds), 256).alias("base_sha256"),
        written(*kinds, "random").alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
