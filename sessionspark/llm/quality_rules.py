"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression of the text, every rule bounds one ratio
of two measures, and the compiled rules are plain columns, so a text is judged
where it is read, without a shuffle and without user functions.

Null and empty texts have no words and fail the length rule.  Repeated rows are
judged alike, other columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import SPACE, WORD, bind, read, total, whole_text

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, the
#: Scandinavian languages, Polish, Czech, Romanian, Turkish, Indonesian and Hungarian.
STOP_WORDS = (
    "a an and are as at be by for from has have he in is it of on or that the this to was with "
    "das dem den der des die ein eine im ist mit nicht sich sie und von zu für auf "
    "au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y "
    "che di e gli i nel non per sono "
    "com da do em não o os um uma "
    "dat een het niet op te van voor zijn "
    "att av det den ett jeg og på som till är "
    "i na nie się w z że "
    "je se ve že "
    "cu din este la și "
    "bir bu da ile ve "
    "dan di ini itu yang "
    "az egy és hogy nem"
).split()

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_letter_words", "n_latin_words")


@dataclass(frozen=True)
class Rule:
    """`low <= part / whole <= high`; a bound of None does not apply."""

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None


#: The length and repetition rules that any text must pass.
BASE_RULES = (
    Rule("words", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
)
#: Thresholds for running prose.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=16.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("letters", "n_letter_words", "n_words", low=0.6),
    # The stop words are in Latin letters, so they say nothing about words in others.
    Rule("stop_words", "n_stop_words", "n_latin_words", low=0.06),
)


def _covered(windows: Column, width: int) -> Column:
    """Positions that lie in a window whose value occurs twice or more."""
    by_value = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(
        by_value,
        lambda s: F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    steps = bind(starts, lambda p: F.transform(p, lambda x, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - x, F.lit(width)))))
    return total(steps)


def measure(docs: DataFrame) -> DataFrame:
    """`docs` with the columns MEASURES, all long and never null.

    Windows of three words are compared by a 64-bit hash within one text.
    """
    text = whole_text()
    words, lines = F.col("_words"), F.col("_lines")
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))
    kept = docs.drop(*MEASURES)
    return (
        kept.withColumns(
            {
                "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
                "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            }
        )
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "n_lines": F.size(lines).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                # Letters follow digits and nearly all signs, and Latin ones come before those of other scripts.
                "n_letter_words": F.size(F.filter(words, lambda w: F.lower(w) >= "a")).cast("long"),
                "n_latin_words": F.size(F.filter(words, lambda w: F.lower(w).between("a", "\u0250"))).cast("long"),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
                "n_repeat_words": bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w, 3))),
            }
        )
        .drop("_words", "_lines")
    )


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured row breaks, as an array column.

    Ratios are compared as `part` against `bound * whole`, so a zero `whole`
    divides nothing.
    """
    tests = []
    for r in rules:
        part, whole = F.col(r.part), F.col(r.whole) if r.whole else F.lit(1)
        broken = F.lit(False)
        if r.low is not None:
            broken = broken | (part < F.lit(r.low) * whole)
        if r.high is not None:
            broken = broken | (part > F.lit(r.high) * whole)
        tests.append(F.when(broken, F.lit(r.name)))
    return F.array_compact(F.array(*tests))


def judge(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """`docs` with its measures, `base_failed`, `failed` (rule names) and `kept`."""
    return measure(docs).withColumns({"base_failed": F.size(failed_rules(base)) > 0, "failed": failed_rules(base + rules)}).withColumn("kept", F.size("failed") == 0)


def keep_prose(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass every rule, with the columns of `docs`.

    An empty array explodes to no row.  A filter would be moved below the measures and
    work out each of them anew, within loops even per word.
    """
    rows = judge(docs.select("text", F.struct("*").alias("_row")))
    return rows.select("_row", F.explode(F.when(F.col("kept"), F.array(F.lit(True))))).select("_row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "failed", "kept")
