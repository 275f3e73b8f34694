"""Quality rules whose cutoffs come with a guarantee on good documents lost.

Each rule rejects documents whose measure exceeds a cutoff.  Cutoffs are chosen per
stratum (band of text length) from a fixed grid, using the bad labelled documents and a
quarter of the good ones.  The other good documents then test a stratum's rules
together: an exact binomial test must show that they reject at most a given share of
good documents.  Rules that fail it are loosened step by step until they pass.  As
looser rules reject a part of the same documents, this needs no correction for the
number of steps, and 86 good documents without a false rejection suffice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.labels import held_out
from receiptlens.llm.tables import stored, text_bytes
from receiptlens.llm.words import WHITE_SPACE

#: Shortest text, in words, and largest share of repeated words that pass the base rules.
MIN_WORDS, MAX_REPEATED = 50, 0.5
SYMBOLS = "#*$%&|<>"
#: Least number of words of each stratum.
BANDS = (50, 200, 800, 3000)
#: Share of a stratum's good documents that all rules together may reject.
MAX_FALSE_REJECTION = 0.05
#: Probability that any stratum's rules break this limit.
RISK = 0.05
#: One good document in so many helps to choose cutoffs; the others test them.
CHOOSING = 4
#: Cutoffs to choose from, the same for every rule: shares from 0.1 % to 90 %.
CUTOFFS = tuple(round(0.001 * 900 ** (i / 29), 6) for i in range(30))
#: A rule is used where it rejects at least this share of a stratum's bad documents.
LEAST_GAIN = 0.01

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts"]


def count_text(text: str) -> tuple[int, ...]:
    """The text's counts, in the order of ``COUNTS``."""
    data = text.encode("utf-8")
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        upto = 0  # words before this one are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(data.count, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        text.count("!"),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document's whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(t.decode("utf-8", "replace")) for t in batch["text"].to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in ([*zip(*rows)] or [()] * len(COUNTS))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *COUNTS])

    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
        counted, schema
    )


def rules() -> dict[str, Column]:
    """What each rule measures: shares from 0 to 1, or slightly above."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "capitals": per("n_capitals", "word_chars"),
        "exclamations": per("n_shouts", "word_chars"),
    }


def stratum() -> Column:
    """Number of the length band, 0 for texts shorter than all of them."""
    return sum((F.col("n_words") >= least).cast("int") for least in BANDS)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def at_most(successes: int, trials: int, share: float) -> float:
    """Exact probability of so few successes in ``trials``, each of probability ``share``."""
    if not trials:
        return 1.0
    log = lambda k: (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(share) + (trials - k) * math.log1p(-share)
    )
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(successes + 1)))


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[tuple[int, str], float]:
    """The cutoff of every (stratum, rule) that has a useful one, certified per stratum.

    All labelled documents that may be learnt from count, but those that fail the
    base rules.  What reaches Spark's driver are tables of counts per stratum, rule
    and step of the grid, whatever the number of documents.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("good"))
    known = known.where(F.col("good").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("good").alias("good"))
    tests = (F.col("good") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(CHOOSING)) != 0)
    judged = (
        measured.where(~base_failed())
        .join(known, "doc_id")
        .select(
            stratum().alias("stratum"),
            "good",
            tests.alias("tests"),
            *[_steps_below(value).alias(rule) for rule, value in rules().items()],
        )
    )
    useful = _useful_steps(judged.where(~F.col("tests")))
    return _certified(judged.where("tests"), useful) if useful else {}


def _useful_steps(judged: DataFrame) -> dict[tuple[int, str], int]:
    """The step of the grid where each (stratum, rule) best tells bad documents from good ones.

    One more good document than seen counts as rejected, so that a rule seen on few
    good documents must reject many bad ones.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in rules()]))
    counts = (
        judged.select("stratum", "good", steps.alias("s")).groupBy("stratum", "s.rule", "s.step", "good").count().collect()
    )
    useful = {}
    for group in {(r["stratum"], r["rule"]) for r in counts}:
        own = [r for r in counts if (r["stratum"], r["rule"]) == group]
        total = [sum(r["count"] for r in own if r["good"] == g) for g in (0, 1)]
        gains = []
        for i in range(len(CUTOFFS)):
            bad, good = (sum(r["count"] for r in own if r["good"] == g and r["step"] > i) for g in (0, 1))
            gains.append(bad / max(total[0], 1) - 5 * (good + 1) / (total[1] + 1))
        best = max(gains)
        if best >= LEAST_GAIN:
            tied = [i for i, gain in enumerate(gains) if gain == best]
            useful[group] = tied[len(tied) // 2]
    return useful


def _certified(good: DataFrame, useful: dict[tuple[int, str], int]) -> dict[tuple[int, str], float]:
    """Cutoffs at the useful steps, or as few steps above them as these good documents demand."""
    beyond = [F.when(F.col("stratum") == band, F.col(rule) - step) for (band, rule), step in useful.items()]
    counts = good.groupBy("stratum", F.array_max(F.array(*beyond)).alias("above")).count().collect()
    chosen = {}
    for band in {band for band, _ in useful}:
        own = [(r["above"], r["count"]) for r in counts if r["stratum"] == band]
        total = sum(n for _, n in own)
        for raised in range(len(CUTOFFS)):
            rejected = sum(n for most, n in own if most > raised)
            if at_most(rejected, total, MAX_FALSE_REJECTION) <= RISK / len(BANDS):
                steps = {group: step + raised for group, step in useful.items() if group[0] == band}
                chosen |= {group: CUTOFFS[step] for group, step in steps.items() if step < len(CUTOFFS)}
                break
    return chosen


def _steps_below(value: Column) -> Column:
    """Number of cutoffs that ``value`` exceeds."""
    return sum((value > c).cast("int") for c in CUTOFFS)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document: ``base_failed`` and ``kept``.

    Texts that are null or empty have no words and fail the base rules.  Without
    labelled documents no rule is certified and the base rules decide alone.
    """
    measured = stored(measure(docs), "measured")
    rejected = F.lit(False)
    for (band, rule), cutoff in sorted(choose_cutoffs(measured, labels).items()):
        rejected |= (stratum() == band) & (rules()[rule] > cutoff)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
