"""Licence texts and notices in documents, by the Dice coefficient over word bigrams.

Every run of neighbouring sentences, lines and paragraphs is a passage that may be
a licence, wherever it stands in a text. Two passages can only be alike if they
have about equally many bigrams and most of the template's bigrams are there, so
texts, then places in them, are passed over that lack too many; only runs of a
fitting size are compared. Texts that hold none of the words without which no
template can be matched are passed over first. Everything is done by built-in
functions.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import held
from ordermart.llm.license_texts import TEMPLATES

LIKENESS = 0.8


def _normal(text: Column) -> Column:
    """Words in lower case with single spaces between them; ASCII characters but letters and digits separate words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _units(text: Column) -> Column:
    """Sentences and lines of a text, each normal; those without words are left out."""
    ends = F.regexp_replace(text, r"[.!?:;|][\"')\]]*\s", "\n")
    return F.filter(F.transform(F.split(ends, "\n"), _normal), lambda unit: unit != "")


def _bigrams(passage: Column | str) -> Column:
    """Each word of a normal passage with the word after it; null for the last is left out."""
    words = F.split(passage, " ")
    return F.filter(
        F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b))),
        lambda pair: pair.isNotNull(),
    )


def _fitting(first: Column) -> Column:
    """How many of the units from `first` on have together no more words than a passage of `most` bigrams."""
    add = lambda sum, length: F.struct(
        (sum["words"] + length).alias("words"),
        (sum["units"] + (sum["words"] + length <= F.col("most") + 1).cast("int")).alias("units"),
    )
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("units"))
    return F.aggregate(F.slice("lengths", first + 1, F.col("most") + 1), none, add, lambda sum: sum["units"])


def necessary_parts(templates: list[str], likeness: float) -> list[str]:
    """A few words and bigrams of which every passage that is alike some template holds at least one.

    A passage alike can lack at most (2 - 2t) / (2 - t) of the template's
    bigrams, so parts that together stand in more of them than that can't all be
    absent. Words that serve many templates are taken first; short words are
    common everywhere, so whole bigrams take their place.
    """
    serves, cut = Counter(), []
    for text in sorted(set(templates)):
        words = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", text.lower()).split()
        cut.append(list(zip(words, words[1:])))
        serves.update({w for w in words if len(w) > 5})
    chosen: list[str] = []
    for pairs in cut:
        lacking = len(pairs) * (2 - 2 * likeness) / (2 - likeness) + 1e-9
        words = sorted({w for p in pairs for w in p if w in serves}, key=lambda w: (w not in chosen, -serves[w], -len(w), w))
        parts, open_pairs = words + sorted(map(" ".join, pairs), key=lambda p: (-len(p), p)), set(pairs)
        for part in parts:
            if len([p for p in pairs if p not in open_pairs]) > lacking:
                break
            open_pairs -= {p for p in open_pairs if part in (*p, " ".join(p))}
            if part not in chosen:
                chosen.append(part)
    return chosen


def found_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """(doc_id, license, likeness, passages) for each licence found in each row of `docs` (doc_id, text).

    likeness is the highest Dice coefficient of a passage and a template of
    that licence, repeated bigrams counted as often as both have them;
    passages is the number of distinct passages that reach the threshold, of
    those that overlap only the one most alike. Null and empty texts, and templates of fewer than two words, match nothing. Rows
    with equal doc_id count as one document.
    """
    spark = docs.sparkSession
    times = lambda column, pair: F.size(F.filter(column, lambda other: other == pair))
    # 2 * min(a, b) / (a + b) >= t bounds the passage's size b by the template's size a, and what it can lack.
    size = F.col("template_size")
    known = (
        spark.createDataFrame(templates, "license string, template string")
        .select("license", _normal(F.col("template")).alias("template"))
        .select("license", _bigrams("template").alias("template_bigrams"))
        .withColumn("template_size", F.size("template_bigrams"))
        .where("template_size > 0")
        .withColumn("least", F.ceil(size * (likeness / (2 - likeness)) - 1e-9).cast("int"))
        .withColumn("most", F.floor(size * ((2 - likeness) / likeness) + 1e-9).cast("int"))
        .withColumn("distinct_bigrams", F.array_distinct("template_bigrams"))
        .withColumn("lacking", F.floor(size * ((2 - 2 * likeness) / (2 - likeness)) + 1e-9))
        .withColumn("enough", F.greatest(F.size("distinct_bigrams") - F.col("lacking"), F.lit(1)).cast("int"))
        .drop("lacking")
        .withColumn("repeated", F.filter("distinct_bigrams", lambda pair: times("template_bigrams", pair) > 1))
    )
    every = known.agg(F.array_distinct(F.flatten(F.collect_list("distinct_bigrams"))).alias("every"))
    shared = lambda column: F.size(F.array_intersect(column, "distinct_bigrams"))

    needed = necessary_parts([text for _, text in templates], likeness)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("raw"))
    flat = held(texts, flat=F.concat(F.lit(" "), _normal(F.col("raw")), F.lit(" ")))
    may_match = reduce(Column.__or__, [F.col("flat").contains(f" {part} ") for part in needed], F.lit(False))
    texts = flat.where(may_match).select("doc_id", "raw", F.trim("flat").alias("flat")).crossJoin(F.broadcast(every))
    texts = held(texts, present=F.array_intersect(_bigrams("flat"), "every")).select("doc_id", "raw", "present")
    met = texts.join(F.broadcast(known), shared("present") >= F.col("enough")).drop("present")

    # A passage most alike begins where a bigram of the template does, and enough of them follow soon.
    cut = held(met, text=F.xxhash64("raw"), units=_units(F.col("raw"))).drop("raw")
    with_next = lambda unit, k: F.concat_ws(" ", unit, F.substring_index(F.get("units", k + 1), " ", 1))
    standing = F.transform("units", lambda unit, k: F.array_repeat(k, shared(_bigrams(with_next(unit, k)))))
    marked = held(cut, standing=F.flatten(standing), lengths=F.transform("units", lambda unit: F.size(F.split(unit, " "))))
    close = F.filter("standing", lambda k, n: F.get("standing", n + F.col("enough") - 1) - k <= F.col("most"))
    starts = held(marked, starts=F.array_distinct(close)).where(F.size("starts") > 0)
    # From there on, as many sentences or lines as a passage can have.
    following = F.transform("starts", lambda k: F.struct(k.alias("first"), F.slice("units", k + 1, _fitting(k)).alias("units")))
    near = starts.select("doc_id", "text", *known.columns, F.explode(following).alias("place")).select(
        "doc_id", "text", *known.columns, "place.first", "place.units"
    )
    near = held(near, near=F.array_join("units", " ")).where(shared(_bigrams("near")) >= F.col("enough")).drop("near")
    runs = F.transform(F.sequence(F.lit(1), F.size("units")), lambda k: F.array_join(F.slice("units", 1, k), " "))
    passages = near.select("doc_id", "text", *known.columns, "first", F.posexplode(runs).alias("more", "passage"))
    # A passage has one bigram fewer than words; only then are the bigrams made.
    sized = held(passages, size=F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit(""))))
    fitting = held(sized.where("size between least and most"), bigrams=_bigrams("passage"))
    common = shared("bigrams") + F.aggregate(
        "repeated",
        F.lit(0),
        lambda n, pair: n + F.greatest(F.least(times("bigrams", pair), times("template_bigrams", pair)) - 1, F.lit(0)),
    )
    alike = held(fitting, likeness=2 * common / (F.col("size") + size)).where(F.col("likeness") >= likeness)

    # Passages that overlap, directly or by others between them, are one place.
    in_order = Window.partitionBy("doc_id", "text", "license").orderBy("first", "more")
    reached = F.max(F.col("first") + F.col("more")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = alike.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
    return (
        apart.withColumn("place", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text", "license", "place")
        .agg(F.max(F.struct("likeness", "passage")).alias("best"))
        .groupBy("doc_id", "license")
        .agg(F.max("best.likeness").alias("likeness"), F.count_distinct("best.passage").alias("passages"))
    )


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in the documents table."""
    return found_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
