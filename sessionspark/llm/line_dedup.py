"""Remove passages that occurred before: overlapping windows of three parts.

A part is a line; a long line is cut at sentence ends into parts of at least SHORTEST
words, and long sentences every 2 * SHORTEST words.  Every run of three consecutive parts
is hashed.  Of a window that occurs more than once, the occurrence in the smallest (doc_id,
text, place) stays; the parts that any other occurrence covers go.  Windows overlap, so a
repeated passage of three parts or more disappears whole, however its neighbours
differ.  Any three lines are such a passage, as is every line from 47 words on; within a
line a window has 24 words at least, which spares short common phrases.

Lines without a word are passed over when windows form: they separate paragraphs and headings
and say nothing themselves.  Inside a removed passage they go, around it they stay.  An occurrence that overlaps the kept one in the
same text stays with it, so of a line repeated many times three remain.  Null and
short texts have no windows and stay.  Rows that repeat doc_id and text are one
document and share its fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import WORD, bind, read

WIDTH = 3
BLANKS = " \t\n\x0b\f\r"
#: Words of the shortest part that a line is cut into; the longest has less than three times as many.
SHORTEST = 8
_REST = rf"(?=(?:\s++\S++){{{SHORTEST}}})"
#: A part up to a sentence end, else of 2 * SHORTEST words, else what is left of the line.
PART = (
    rf"\s*+\S++(?:\s++\S++){{{SHORTEST - 1},{3 * SHORTEST - 2}}}?(?<=[.!?…][\"'”’»)\]]{{0,2}}){_REST}"
    rf"|\s*+\S++(?:\s++\S++){{{2 * SHORTEST - 1}}}{_REST}"
    r"|(?s:.+)"
)


def parts_of(text: Column) -> Column:
    """The parts of a text: number of the `line`, and `piece`, the text with the white space before it.

    `body` is the text alone; at the start of a line white space belongs to it.
    """

    def cut(line: Column, number: Column) -> Column:
        # Too few bytes for two parts; an empty line is a part, too.
        pieces = F.when(F.octet_length(line) < 4 * SHORTEST - 1, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(PART), F.lit(0)))
        body = lambda piece, at: F.when(at > 0, F.ltrim(piece, F.lit(BLANKS))).otherwise(piece)
        return F.transform(pieces, lambda piece, at: F.struct(number.alias("line"), piece.alias("piece"), body(piece, at).alias("body")))

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def repeated_parts(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document that loses parts: `doc_id`, `_text` (its hash) and `gone`, the part numbers from 0.

    Windows meet by a 128-bit hash.  The earliest place of a window is an aggregate
    that combines before the shuffle, and only windows found twice are joined back,
    so a very common passage is one small row on that side.
    """
    hashed = lambda part, at: F.when(
        F.ltrim(part["body"], F.lit(BLANKS)) != "", F.struct(F.xxhash64(part["body"]).alias("a"), F.xxhash64(F.lit(1), part["body"]).alias("b"), at.alias("at"))
    )
    parts = F.col("_parts")

    def window(i: Column) -> Column:
        run = [F.get(parts, i + k) for k in range(width)]
        hashes = F.struct(*[F.xxhash64(*[part[half] for part in run]).alias(half) for half in ("a", "b")])
        # First and last part in one number, as rows of windows are many.
        place = F.shiftleft(run[0]["at"].cast("long"), 32) + run[-1]["at"]
        return F.struct(place.alias("place"), hashes.alias("window"))

    windows = (
        docs.select("doc_id", F.xxhash64("text").alias("_text"), F.array_compact(F.transform(parts_of(F.col("text")), hashed)).alias("_parts"))
        .select("doc_id", "_text", F.inline(F.when(F.size(parts) >= width, F.transform(F.sequence(F.lit(0), F.size(parts) - width), window))))
    )
    first = windows.groupBy("window.a", "window.b").agg(F.min(F.struct("doc_id", "_text", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Joined by the pair as one value, the sums are dealt anew, and Spark can split a common window over tasks.
    first = first.select(F.struct("a", "b").alias("window"), "first")
    part, last = F.shiftright("place", 32).cast("int"), lambda place: place.bitwiseAND(F.lit(2**32 - 1)).cast("int")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_text") == F.col("first._text"))
    later = windows.join(first, "window").filter(~(same & (part <= last(F.col("first.place")))))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence(part, last(F.col("place"))))))
    return later.groupBy("doc_id", "_text").agg(covered.alias("gone"))


def _without(parts: Column, gone: Column) -> Column:
    """`text`, the other parts with their original white space, and `n`, the lines that lose a part."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)

    def join(ks: Column) -> Column:
        def placed(k: Column, at: Column) -> Column:
            part, before = F.get(parts, k), F.get(parts, F.get(ks, at - 1))
            return F.when(at == 0, part["body"]).when(before["line"] == part["line"], part["piece"]).otherwise(F.concat(F.lit("\n"), part["body"]))

        return F.array_join(F.transform(ks, placed), "")

    lines = F.array_distinct(F.transform(gone, lambda i: F.get(parts, i)["line"]))
    return F.struct(bind(kept, join).alias("text"), F.size(lines).alias("n"))


def drop_repeated_lines(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """`docs` without repeated passages, plus `n_lines` and `n_removed`, the lines removed in whole or in part.

    Columns of these names in `docs` are replaced.  A text that loses every line becomes empty.
    """
    docs = docs.drop("n_lines", "n_removed")
    gone = repeated_parts(docs, width).select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), "gone")
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    rest = F.when(F.col("gone").isNotNull(), bind(parts_of(F.col("text")), lambda parts: _without(parts, F.col("gone"))))
    slim = joined.withColumn("_rest", rest)
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("_rest.text"))
    return slim.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("_rest.n", F.lit(0)).cast("long").alias("n_removed"),
    )


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """`docs` without repeated passages; documents of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]  # in a struct, their names meet no others
    slim = drop_repeated_lines(docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others")))
    kept = slim.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return kept.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after the removal of repeated passages."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
