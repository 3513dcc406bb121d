"""Keeps or drops documents by rules that vote, with the rules' accuracies learned from their agreement.

Filters that demand that every rule passes lose good documents to any one
rule that is off. Here a rule votes "good" or "poor", or abstains, and the rules'
accuracies are estimated without labels by expectation-maximisation: rules that
tend to agree with the weighted rest count for more. A document is kept if its
posterior probability of being good is at least one half.

All work on texts is done by built-in functions. What reaches Spark's driver is
the count of each combination of votes, at most 3**7 rows.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import held
from ordermart.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5

_GAP = r"[\x20\x09-\x0D]+"


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_letters, n_lines.

    Words are what white space (0x20, 0x09 to 0x0D) separates. Null texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = held(
        texts,
        words=F.filter(F.split("text", _GAP), lambda w: w != ""),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    triples = F.greatest(F.size("words") - 2, F.lit(0))
    hashed = held(
        split,
        windows=F.transform(
            F.arrays_zip(*[F.slice("words", k, triples) for k in (1, 2, 3)]), lambda three: F.xxhash64(three)
        ),
        # Bits that hold any position in the text.
        bits=F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int"),
    )
    # Windows in the order of their hashes; the lowest bits make room for the position.
    ordered = held(
        hashed.withColumn("n_words", F.size("words").cast("long")).drop("words"),
        ordered=F.sort_array(
            F.transform(
                "windows",
                lambda h, at: F.call_function("shiftleft", F.call_function("shiftright", h, F.col("bits")), F.col("bits"))
                .bitwiseOR(at.cast("long")),
            )
        ),
        low=F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1,
    )
    place = lambda key: key.bitwiseAND(F.col("low"))
    next_ones = F.greatest(F.size("ordered") - 1, F.lit(0))
    twice = F.flatten(
        F.filter(
            F.zip_with(
                F.slice("ordered", 1, next_ones),
                F.slice("ordered", 2, next_ones),
                lambda a, b: F.when(
                    (a - place(a) == b - place(b))
                    & (F.get("windows", place(a).cast("int")) == F.get("windows", place(b).cast("int"))),
                    F.array(place(a), place(b)),
                ),
            ),
            lambda pair: pair.isNotNull(),
        )
    )
    # Each repeated window covers three words, less those that the one before it covers already.
    state = lambda last, total: F.struct(last.alias("last"), total.alias("total"))
    covered = F.aggregate(
        F.sort_array(twice),
        state(F.lit(-3).cast("long"), F.lit(0).cast("long")),
        lambda s, at: state(at, s["total"] + F.least(F.lit(3).cast("long"), at - s["last"])),
        lambda s: s["total"],
    )
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    return ordered.select(
        "doc_id",
        "n_words",
        without(_GAP).alias("word_chars"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        without("[^A-Z]+").alias("n_capitals"),
        without(r"[^\p{L}\p{N}]+").alias("n_letters"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def votes() -> dict[str, Column]:
    """The rules: 1 for good, 0 for poor, null to abstain."""

    def rule(value: Column, good: Column, poor: Column) -> Column:
        return F.when(value.isNull(), None).when(good, 1).when(poor, 0)

    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    length, symbols, repeats = chars / words, F.col("n_symbols") / words, F.col("n_repeat_words") / words
    marks = 1 - F.col("n_letters") / chars
    capitals, copies = F.col("n_capitals") / chars, F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    return {
        "word_length": rule(length, length.between(3, 9), (length < 2.5) | (length > 12)),
        "symbols": rule(symbols, symbols < 0.05, symbols > 0.2),
        "repeated_words": rule(repeats, repeats < 0.1, repeats > 0.3),
        "repeated_lines": rule(copies, F.col("n_dup_lines") == 0, copies > 0.3),
        "capitals": rule(capitals, capitals < 0.1, capitals > 0.3),
        "marks": rule(marks, marks < 0.06, marks > 0.1),
        "size": rule(words, words >= 80, words < MIN_WORDS),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and each rule's accuracy on good and on poor ones, from counts of vote patterns.

    Expectation-maximisation with a mild prior. A poor document usually fails
    one rule or two, not all, so accuracy on poor ones may be low; on good ones
    rules are held to be better than chance, which also keeps "good" and "poor"
    from changing places.
    """
    rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    share, accuracy = 0.8, [(0.95, 0.3)] * rules
    for _ in range(rounds if total else 0):
        weight = 0.01 * total + 1
        good, right, cast = 0.8 * weight, [[0.95 * weight, 0.3 * weight] for _ in range(rules)], [[weight, weight] for _ in range(rules)]
        for pattern, n in patterns:
            p = n * posterior(share, accuracy, pattern)
            good += p
            for k, vote in enumerate(pattern):
                if vote is not None:
                    cast[k][0] += p
                    cast[k][1] += n - p
                    right[k][0] += p * vote
                    right[k][1] += (n - p) * (1 - vote)
        share = good / (total + weight)
        accuracy = [
            (min(0.999, max(0.5, good_right / good_cast)), min(0.999, max(0.001, poor_right / poor_cast)))
            for (good_right, poor_right), (good_cast, poor_cast) in zip(right, cast)
        ]
    return share, accuracy


def vote_weight(accuracy: tuple[float, float], vote: int) -> float:
    """What a vote adds to the log-odds of a document being good."""
    on_good, on_poor = accuracy
    return log(on_good / (1 - on_poor)) if vote else log((1 - on_good) / on_poor)


def posterior(share: float, accuracy: list[tuple[float, float]], pattern: tuple[int | None, ...]) -> float:
    odds = log(share / (1 - share)) + sum(vote_weight(a, v) for a, v in zip(accuracy, pattern) if v is not None)
    return 1 / (1 + exp(-odds))


def judged_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its counts, base_failed, quality and kept.

    base_failed marks texts of fewer than 50 words and texts of which more
    than half the words stand in repeated three-word windows; these are never
    kept. quality is the posterior probability of being good.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = [f"vote_{name}" for name in votes()]
    cast = [v.cast("int").alias(name) for name, v in zip(names, votes().values())]
    judged = stored(text_counts(docs).select("*", failed.alias("base_failed"), *cast), "votes")
    open_cases = judged.where(~F.col("base_failed")).groupBy(*names).count().collect()
    patterns = [(tuple(row[n] for n in names), row["count"]) for row in open_cases]
    share, accuracy = estimate_accuracies(sorted(patterns, key=str))
    odds = F.lit(log(share / (1 - share)))
    for name, a in zip(names, accuracy):
        odds = odds + F.when(F.col(name) == 1, vote_weight(a, 1)).when(F.col(name) == 0, vote_weight(a, 0)).otherwise(0.0)
    return (
        judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
    )


def judged_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts of the documents table."""
    return judged_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
