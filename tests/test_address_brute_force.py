"""Address extraction against an all-paths parser of the same grammar.

The parser computes, for every start position, the set of positions where an
address can end (no regular expressions, no backtracking order), then takes
the leftmost start and the longest end.  It is compared with the Spark
extraction on every distinct raw address of the sf0.01 and odd feeds up to
600 characters; the parser is quadratic, so the few longer display names are
covered by the long-value test of the cleaners instead.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from receiptlens.functions import extract_address

SPECIALS = set('()<>@,;:\\".[]')
LINE_TERMINATORS = set("\n\r\u0085\u2028\u2029")
MAX_LEN = 600


def parse_leftmost_longest(s: str) -> str:
    n = len(s)

    def is_atom_char(c: str) -> bool:
        return c not in SPECIALS and c != " " and ord(c) > 25

    def blank_at(i: int) -> int | None:
        if i < n and s[i] in " \t":
            return i + 1
        if s.startswith("\r\n", i) and i + 2 < n and s[i + 2] in " \t":
            return i + 3
        return None

    def blanks(i: int) -> set[int]:
        out = {i}
        j = blank_at(i)
        while j is not None:
            out.add(j)
            j = blank_at(j)
        return out

    @lru_cache(maxsize=None)
    def atom(i: int) -> frozenset[int]:
        if i >= n or not is_atom_char(s[i]):
            return frozenset()
        j = i
        while j < n and is_atom_char(s[j]):
            j += 1
        return frozenset({j})

    @lru_cache(maxsize=None)
    def quoted(i: int) -> frozenset[int]:
        if i >= n or s[i] != '"':
            return frozenset()
        j = i + 1
        while j < n:
            c = s[j]
            if c == '"':
                return frozenset({j + 1})
            if c == "\\":
                if j + 1 < n and s[j + 1] not in LINE_TERMINATORS:
                    j += 2
                    continue
                return frozenset()
            if c == "\r":
                if s.startswith("\r\n", j) and j + 2 < n and s[j + 2] in " \t":
                    j += 3
                    continue
                return frozenset()
            j += 1
        return frozenset()

    @lru_cache(maxsize=None)
    def literal(i: int) -> frozenset[int]:
        if i >= n or s[i] != "[":
            return frozenset()
        j = i + 1
        while j < n:
            c = s[j]
            if c == "]":
                return frozenset({j + 1})
            if c == "\\":
                if j + 1 < n and s[j + 1] not in LINE_TERMINATORS:
                    j += 2
                    continue
                return frozenset()
            if c in "[\r":
                return frozenset()
            j += 1
        return frozenset()

    def then_blanks(ends) -> set[int]:
        out: set[int] = set()
        for e in ends:
            out |= blanks(e)
        return out

    @lru_cache(maxsize=None)
    def word(i: int) -> frozenset[int]:
        return frozenset(then_blanks(atom(i) | quoted(i)))

    @lru_cache(maxsize=None)
    def sub(i: int) -> frozenset[int]:
        return frozenset(then_blanks(atom(i) | literal(i)))

    def char(i: int, c: str) -> set[int]:
        return blanks(i + 1) if i < n and s[i] == c else set()

    def dotted(first, i: int) -> set[int]:
        out = set(first(i))
        todo = list(out)
        while todo:
            p = todo.pop()
            for q in char(p, "."):
                for r in first(q):
                    if r not in out:
                        out.add(r)
                        todo.append(r)
        return out

    @lru_cache(maxsize=None)
    def domain(i: int) -> frozenset[int]:
        return frozenset(dotted(sub, i))

    @lru_cache(maxsize=None)
    def addr_spec(i: int) -> frozenset[int]:
        out: set[int] = set()
        for e in dotted(word, i):
            for f in char(e, "@"):
                out |= domain(f)
        return frozenset(out)

    def route(i: int) -> set[int]:
        reach: set[int] = set()
        for f in char(i, "@"):
            reach |= domain(f)
        todo = list(reach)
        while todo:
            p = todo.pop()
            for q in char(p, ","):
                for r in char(q, "@"):
                    for e in domain(r):
                        if e not in reach:
                            reach.add(e)
                            todo.append(e)
        out: set[int] = set()
        for p in reach:
            out |= char(p, ":")
        return out

    def route_addr(i: int) -> set[int]:
        out: set[int] = set()
        for b in char(i, "<"):
            for start in {b} | route(b):
                for e in addr_spec(start):
                    out |= char(e, ">")
        return out

    @lru_cache(maxsize=None)
    def phrase(i: int) -> frozenset[int]:
        out = {i}
        todo = [i]
        while todo:
            p = todo.pop()
            for q in word(p):
                if q not in out:
                    out.add(q)
                    todo.append(q)
        return frozenset(out)

    @lru_cache(maxsize=None)
    def mailbox(i: int) -> frozenset[int]:
        out = set(addr_spec(i))
        for p in phrase(i):
            out |= route_addr(p)
        return frozenset(out)

    def group(i: int) -> set[int]:
        out: set[int] = set()
        for p in phrase(i):
            for q in char(p, ":"):
                listed = {q}
                firsts = set(mailbox(q))
                todo = list(firsts)
                seen = set(firsts)
                while todo:
                    e = todo.pop()
                    for c in char(e, ","):
                        for m in mailbox(c):
                            if m not in seen:
                                seen.add(m)
                                todo.append(m)
                listed |= seen
                for e in listed:
                    out |= char(e, ";")
        return out

    for start in range(n):
        ends: set[int] = set()
        for b in blanks(start):
            ends |= mailbox(b)
            ends |= group(b)
        if ends:
            return s[start : max(ends)]
    return ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_all_paths_parser(spark, data_root, scale):
    path = data_root / scale / "receipt_feed.parquet"
    raw = {v for v in pq.read_table(path, columns=["email_address"]).column(0).to_pylist() if v is not None}
    values = sorted(v for v in raw if len(v) <= MAX_LEN)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.a for r in df.select("v", extract_address(F.col("v")).alias("a")).collect()}
    wrong = [(v, got[v], parse_leftmost_longest(v)) for v in values if got[v] != parse_leftmost_longest(v)]
    assert wrong == []


def test_parser_agrees_on_hand_cases():
    assert parse_leftmost_longest("Li, Bo <bo@example.org>") == " Bo <bo@example.org>"
    assert parse_leftmost_longest("mail ann@example.com now") == " ann@example.com "
    assert parse_leftmost_longest("team: a@example.com;") == "team: a@example.com;"
    assert parse_leftmost_longest("ann@") == ""
