"""Pseudonyms keep formats, stay valid, differ and link.  All personal values are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from receiptlens.llm import pseudonyms
from tests.llm.rows import documents, odd_documents


def changed(spark, texts, key="k"):
    rows = pseudonyms.pseudonymised(documents(spark, list(enumerate(texts))), key)
    return [r["text"] for r in rows.orderBy("row.doc_id").select("text").collect()]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_formats_stay_and_checks_hold(spark):
    new = changed(
        spark,
        [
            "pay 4041 8949 7460 8795 now",
            "GB82 WEST 1234 5698 7654 32.",
            "from 42.144.35.254, twice 42.144.35.254",
            "born 1980-02-29",
            "no 219-09-9999",
            "+1 (988) 555-2485",
            "to ann.b@mail.example.com!",
        ],
    )
    card = re.fullmatch(r"pay (4\d{3} \d{4} \d{4} \d{4}) now", new[0])[1]
    assert luhn(card) and card != "4041 8949 7460 8795"
    iban = re.fullmatch(r"(GB\d\d WEST \d{4} \d{4} \d{4} \d\d)\.", new[1])[1].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    first, second = re.findall(r"[\d.]+\d", new[2])
    assert first == second != "42.144.35.254" and all(int(x) < 256 for x in first.split("."))
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d", new[3]) and new[3] != "born 1980-02-29"
    assert re.fullmatch(r"no \d{3}-\d\d-\d{4}", new[4]) and new[4] != "no 219-09-9999"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[5]) and new[5] != "+1 (988) 555-2485"
    assert "ann.b" not in new[6] and new[6].endswith("@mail.example.com!")


def test_clean_and_invalid_values_stay(spark):
    texts = ["Version 1.2.3 of 2021", "1234567812345678", "999.1.1.1", "2021-13-45", "666-12-1234", "a @ b", "7 of 100"]
    assert changed(spark, texts) == texts


def test_numbers_beside_short_tokens(spark):
    # Made-up texts around well-known test numbers.
    card, iban = "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    around = [(card, "{} 12/27"), (card, "{} 123"), (card, "row 7 {}"), (iban, "{} BIC"), (card, "{}"), (iban, "{}.")]
    new = changed(spark, [text.format(number) for number, text in around])
    cards, ibans = set(), set()
    for (number, text), got in zip(around, new):
        before, after = text.split("{}")
        assert got.startswith(before) and got.endswith(after)
        (cards if number == card else ibans).add(got[len(before) : len(got) - len(after)])
    assert len(cards) == len(ibans) == 1 and not {card, iban} & (cards | ibans)
    assert luhn(*cards)


def test_lists_of_ordinary_numbers_stay(spark):
    texts = ["2019 2020 2021", "100 200 300", "1024 2048 4096", "12 345-678 9012", "1+1 = 2", "+5 degrees"]
    assert changed(spark, texts) == texts


def test_phone_numbers_and_day_first_dates(spark):
    # Made-up numbers in common layouts.
    texts = ["+1 (523) 555-1055", "+15551234567", "+49 30 12345678", "(523) 555-1055", "523-555-1055", "25/12/1980"]
    new = changed(spark, texts)
    for old, got in zip(texts, new):
        assert got != old and re.sub(r"\d", "9", got) == re.sub(r"\d", "9", old)
    assert new[0].startswith("+1 (") and new[2].startswith("+49 ")


def test_long_dotted_and_numeric_texts(spark):
    dotted = "x@a" + ".b" * 100_000
    new = changed(spark, [dotted, "a." * 100_000 + "@", "1-" * 100_000, "ab" * 100_000, "+1" * 100_000])
    assert new[0].endswith("@a" + ".b" * 100_000) and new[0] != dotted


def test_equal_values_link_and_the_key_matters(spark):
    a, b, c = changed(spark, ["x 42.144.35.254", "42.144.35.254 y", "42.144.35.255"])
    assert a[2:] == b[:-2] != c
    assert changed(spark, ["42.144.35.254"], "other") != [c]


def test_permutations_are_one_to_one(spark):
    for upper, lower in ((898, 7), (1, 10), (100, 10), (64, 64)):
        ids = spark.range(upper * lower)
        new = ids.select(pseudonyms.permuted(F.col("id"), upper, lower, "k", "t").alias("p"))
        assert sorted(r["p"] for r in new.collect()) == list(range(upper * lower))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    new = pseudonyms.pseudonymised(docs, "k")
    assert new.where("not text <=> row.text").count() == 0 and new.count() == docs.count()
    assert pseudonyms.pseudonymised(docs.where("doc_id > 9"), "k").count() == 0
