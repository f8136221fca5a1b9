"""Quality rules whose limits follow the data: quantile sketches per language and source replace fixed cutoffs.

Every measure of a document is compared with the usual range in its own language and source. The range comes
from mergeable KLL sketches. A source with few documents leans on its language's range, and the more documents it
has, the more its own range counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"

#: Fewest words, and the largest share of repeated words in percent, that any document may have.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Measure: (narrowest usual width, whether low values are odd too). Widths keep uniform sources from rejecting
#: documents that hardly differ.
MEASURES = {
    "symbols_per_word": (0.05, False),
    "duplicate_line_share": (0.1, False),
    "repeated_word_share": (0.05, False),
    "chars_per_word": (0.5, True),
}
#: A value is odd beyond the quartiles by so many times their distance.
FENCE = 3.0
#: The language counts as so many documents in the range of each of its sources.
LANGUAGE_WEIGHT = 20

_PLACE = (1 << 24) - 1  # low bits of a window's key: its place in the text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, though body uses it many times."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def repeated_words(words: Column) -> Column:
    """Words in windows of three that the text holds more than once.

    Windows are sorted by hash with their place in the low bits, so equal windows become neighbours; neighbours
    are compared word by word.
    """
    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(_PLACE)).cast("int")

    def same(x: Column, y: Column) -> Column:
        equal = F.shiftright(x, 24) == F.shiftright(y, 24)
        for k in range(3):
            equal = equal & (F.get(words, place(x) + k) == F.get(words, place(y) + k))
        return F.coalesce(equal, F.lit(False))

    def covered(hashes: Column) -> Column:
        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
        twice = let(F.sort_array(keys), lambda s: F.filter(
            s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
        return let(F.sort_array(F.transform(twice, place)), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x)), F.lit(0).cast("long"), lambda a, x: a + x))

    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     1, F.size(words) - 2)
    none = F.lit(0).cast("long")
    # Most texts repeat nothing, which a count of distinct hashes shows at once.
    return F.when(F.size(words) < 3, none).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of `docs` with a struct column `measured` of counts; a null text counts as empty."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    measured = docs.withColumn("measured", counts)
    return measured.withColumn("measured", F.struct(
        "measured.*",
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("line")))


def _measures() -> dict[str, Column]:
    m = F.col("measured")
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["line"]["lines"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / words,
        "duplicate_line_share": m["line"]["again"] / lines,
        "repeated_word_share": m["n_repeat_words"] / words,
        "chars_per_word": m["word_chars"] / words,
    }


def base_failed() -> Column:
    """Too few words, or too many of them repeated: no document like that sets or passes the limits."""
    m = F.col("measured")
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MOST_REPEATED)


def usual_ranges(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Per group the lowest and highest usual value of each measure, as columns <measure>_low and <measure>_high.

    `groups` names the language and the source column; null is a group of its own. The quartiles are those of the
    source and of its language, weighted by documents. As in any mixture, the spread grows by the distance between the
    two while neither outweighs the other: a style is not odd because its source is small.
    """
    lang, source = groups
    sketches = measured.where(~base_failed()).groupBy(lang, source).agg(
        F.count("*").alias("documents"),
        *(F.kll_sketch_agg_double(x).alias(name) for name, x in _measures().items()))
    merged = sketches.groupBy(F.col(lang).alias("_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"_{name}") for name in MEASURES))
    both = sketches.join(merged, F.col(lang).eqNullSafe(F.col("_lang")))
    ranges, share = [], F.col("documents") / (F.col("documents") + LANGUAGE_WEIGHT)
    for name, (width, low) in MEASURES.items():
        own, language = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)] for sketch in (name, f"_{name}"))
        q1, q3 = (share * a + (1 - share) * b for a, b in zip(own, language))
        apart = F.greatest(*(F.abs(a - b) for a, b in zip(own, language))) * F.sqrt(share * (1 - share))
        reach = (F.greatest(q3 - q1, F.lit(width)) + apart) * FENCE
        ranges += [(q1 - reach if low else F.lit(float("-inf"))).alias(f"{name}_low"), (q3 + reach).alias(f"{name}_high")]
    return both.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), *ranges)


def judge(measured: DataFrame, ranges: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """`measured` with `kept`: false if the base rules fail or any measure is outside its group's usual range."""
    odd = F.lit(False)
    for name, x in _measures().items():
        odd = odd | ~F.coalesce(x.between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    lang, source = groups
    joined = measured.join(ranges, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~base_failed() & ~odd).drop(*ranges.columns)


def keep_good(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of `docs` that pass the quality rules, with their columns as they were.

    Null and empty texts fail for want of words. Columns named like the operator's own are safe: only the text
    and the two group columns are used, under names of their own.
    """
    own = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), *(
        F.col(c).alias(g) for c, g in zip(groups, ("lang", "source"))))
    # Stored, texts are measured once, and Spark sees that the ranges are small and texts needn't be shuffled.
    measured = cut_lineage(measure(own).drop("text"))
    return judge(measured, cut_lineage(usual_ranges(measured))).where("kept").select("row.*")
