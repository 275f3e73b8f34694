"""Models on made-up texts with a planted signal, judged on documents they never saw."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from receiptlens.llm import neighbours, quality_rules, toxicity
from receiptlens.llm.labels import held_out
from tests.llm.rows import documents, odd_documents

PLAIN = "the river ran past green hills and small towns while people walked along quiet roads to work each day".split()
INSULTS = ["zorbrat", "KLUMFOP", "mipgrub!", "z0rbrat"]


@pytest.fixture(scope="module")
def corpus(spark):
    """1,200 texts: a fifth insulting, a fifth shouted or repetitive; null and odd labels too."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(60, 160))]
        toxic, bad = rng.random() < 0.2, rng.random() < 0.2
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS))
        if bad:
            words = [w + "$$$" for w in words] if i % 2 else words[:3] * 40
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(0, None, None), (None, 1, 1), (99999, 1, 0)]
    tables = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return [t.cache() for t in tables]


def judged(scores, labels, label):
    held = scores.where(held_out()).join(labels.where(F.col(label).isNotNull()), "doc_id")
    return [(r["score"], r[label]) for r in held.select("score", label).collect()]


def test_toxicity_on_held_out_texts(corpus):
    docs, labels = corpus
    model = toxicity.learn(docs, labels)
    assert {"zorbrat", "klumfop", "mipgrub"} <= set(model.lexicon) and "river" not in model.lexicon
    scored = model.score(docs)
    assert scored.select("row.*").columns == docs.columns
    pairs = judged(scored.select("row.doc_id", F.col("toxicity").alias("score")), labels, "toxic")
    assert all(0 <= s <= 1 for s, _ in pairs)
    assert sum((s >= 0.5) == bool(y) for s, y in pairs) / len(pairs) > 0.95


def test_quality_votes_on_held_out_texts(corpus):
    docs, labels = corpus
    scores = neighbours.learn(docs, labels).score(docs).withColumnRenamed("quality", "score")
    pairs = judged(scores, labels, "quality")
    assert sum((s >= neighbours.GOOD_FROM) == bool(y) for s, y in pairs) / len(pairs) > 0.95


def test_odd_rows_and_missing_labels(spark, corpus):
    odd, (docs, labels) = odd_documents(spark), corpus
    for known in (labels, labels.where("doc_id < 0"), labels.where("toxic = 0 and quality = 1")):
        tox = toxicity.learn(docs, known).score(odd).select("toxicity").collect()
        good = neighbours.learn(docs, known).score(odd).select("quality").collect()
        assert len(tox) == len(good) == odd.count()
        assert all(0 <= r[0] <= 1 for r in tox + good)
    verdicts = {r["doc_id"]: r for r in quality_rules.judge(odd, labels).collect()}
    assert verdicts[1]["base_failed"] and not verdicts[1]["kept"] and verdicts[1]["n_words"] == 0
    assert quality_rules.judge(odd.where("doc_id > 9"), labels).count() == 0


@pytest.mark.parametrize(
    "text",
    ["", "a b c a b c x", "a a a a", "one\none\n \n \none two", "É#ü $5 | <b>\r\nx\x0by", "a b c d a b c d e f g e f g"],
)
def test_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    counts = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text)))
    assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert counts["n_repeat_words"] == len(repeated)
    assert counts["n_dup_lines"] == len(lines) - len(set(lines))


def test_binomial_tail():
    assert quality_rules.at_most(0, 10, 0.5) == pytest.approx(0.5**10)
    assert quality_rules.at_most(10, 10, 0.3) == pytest.approx(1)
    assert quality_rules.at_most(1, 3, 0.2) == pytest.approx(0.8**3 + 3 * 0.2 * 0.8**2)


def test_cutoffs_spare_good_documents(spark):
    # Made-up counts: 3,000 labelled texts of one length band, one in ten bad and full of symbols.
    ids = spark.range(4000).withColumn("bad", F.col("id") % 10 == 0)
    zero = [F.lit(0).cast("long").alias(c) for c in quality_rules.COUNTS if c not in ("n_words", "word_chars", "n_symbols", "n_shouts")]
    symbols = F.when(F.col("bad"), 300).otherwise(F.col("id") % 7).cast("long").alias("n_symbols")
    shouts = (F.col("id") % 97).alias("n_shouts")  # says nothing on quality
    measured = ids.select(
        F.col("id").alias("doc_id"), F.lit(100).alias("n_words"), F.lit(1000).alias("word_chars"), symbols, shouts, *zero
    )
    labels = ids.select(F.col("id").alias("doc_id"), (~F.col("bad")).cast("int").alias("quality"))
    chosen = quality_rules.choose_cutoffs(measured, labels)
    assert set(chosen) == {(1, "symbols")} and 0.006 <= chosen[(1, "symbols")] < 0.3
    assert quality_rules.choose_cutoffs(measured.limit(50), labels) == {}


def test_few_good_documents_certify_a_rule(spark):
    # Made-up counts: 300 good and 60 bad texts in each of two length bands.  Bad ones are full of
    # symbols.  In the longer band, symbols and capitals each mark other good texts, 6 % in all.
    ids = spark.range(720).withColumn("bad", F.col("id") % 6 == 0).withColumn("long", F.col("id") >= 360)
    counts = {c: F.lit(0) for c in quality_rules.COUNTS} | {
        "n_words": F.when(F.col("long"), 1000).otherwise(100),
        "word_chars": F.lit(1000),
        "n_symbols": F.when(F.col("bad"), 300).when(F.col("long") & (F.col("id") % 33 == 1), 100).otherwise(0),
        "n_capitals": F.when(F.col("bad"), 300).when(F.col("long") & (F.col("id") % 33 == 2), 100).otherwise(0),
    }
    measured = ids.select(F.col("id").alias("doc_id"), *[v.cast("long").alias(c) for c, v in counts.items()])
    labels = ids.select(F.col("id").alias("doc_id"), (~F.col("bad")).cast("int").alias("quality"))
    chosen = quality_rules.choose_cutoffs(measured, labels)
    assert set(chosen) == {(band, rule) for band in (1, 3) for rule in ("symbols", "capitals")}
    assert all(0 < chosen[1, rule] < 0.3 and 0.1 <= chosen[3, rule] < 0.3 for rule in ("symbols", "capitals"))
