"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Numbers are checked first (card and account check digits, ranges of addresses and
dates) and then permuted within their format by a keyed Feistel network: a card
number becomes another valid card number, a date another date.  A permutation
keeps different values different, and equal values get equal pseudonyms in every
document, so records stay linked.  Everything runs as SQL expressions, and only
on the values found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What each kind looks like.  A match that fails the kind's check stays as it is, but for
#: card and account numbers inside it.  A phone number shows by its plus sign, its brackets or
#: the layout 555-555-5555; other groups of digits are ordinary numbers.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![0-9A-Za-z])(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,128}+(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\w|[./-]\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+])\+(?:[ .()-]{0,2}\d){7,15}(?!\w)"
    r"|(?<!\w)\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\w)"
    r"|(?<![\w.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\w|[.-]\d)",
}
ANY = "|".join(PATTERNS.values())
#: Groups that may be a number beside other short tokens.  Only a card's last group has
#: fewer than four digits, so lists of small numbers are no cards.
INSIDE = {
    "iban": r"^[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})? ?$",
    "card": r"^(?=(?:[ -]?\d){13,19}[ -]?$)(?:\d{4,}[ -])*\d+[ -]?$",
}


def _noise(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A keyed 60-bit number that depends on one half of the value."""
    message = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string"))
    return F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast("long")


def permuted(value: Column, upper: Column | int, lower: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 up to ``upper * lower``.

    The number's two digits in base ``lower`` take turns in absorbing keyed noise from
    each other.  Each may have its own range, so the domain is met exactly.
    """
    upper, lower = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (upper, lower))
    start = F.struct(F.call_function("div", value, lower).alias("x"), F.pmod(value, lower).alias("y"))

    def turn(state: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, upper).otherwise(lower)
        moved = F.pmod(state["x"] + F.pmod(_noise(key, kind, i, state["y"]), size), size)
        return F.struct(state["y"].alias("x"), moved.alias("y"))

    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, start, turn, lambda s: s["x"] * lower + s["y"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, up to 18."""
    n = F.length(digits)
    low = F.call_function("div", n, F.lit(2)).cast("int")
    return F.lpad(permuted(digits.cast("long"), _power(n - low), _power(low), key, kind).cast("string"), n, "0")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by ``digits``."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        new = F.when(is_digit, F.substr(digits, state["next"], F.lit(1))).otherwise(char)
        at = state["next"] + is_digit.cast("int")
        return F.struct(F.concat(state["done"], new).alias("done"), at.alias("next"))

    return F.aggregate(F.split(value, ""), start, put, lambda s: s["done"])


def _luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    weighted = F.transform(
        F.split(F.reverse(payload), ""),
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, F.lit(9)).otherwise(F.lit(0))
        ),
    )
    return F.pmod(-F.aggregate(weighted, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """First digit kept, the rest permuted, the check digit made to fit."""
    digits = _digits(value)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    valid = _luhn_digit(payload) == F.right(digits, F.lit(1))
    new = F.concat(F.left(payload, F.lit(1)), _permuted_digits(F.substr(payload, F.lit(2)), key, "card"))
    return F.when(valid, _refilled(value, F.concat(new, _luhn_digit(new))))


def _remainder_97(value: Column) -> Column:
    """An account number's remainder: letters count as 10 to 35, the first four characters last."""
    moved = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(
        numbers, F.lit(0), lambda r, n: F.pmod(r * F.when(n > 9, F.lit(100)).otherwise(F.lit(10)) + n, F.lit(97))
    )


def _iban(value: Column, key: str) -> Column:
    """Country and letters kept, the last digits permuted, the check digits made to fit."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    digits = _digits(F.substr(bare, F.lit(5)))
    kept = F.greatest(F.length(digits) - 18, F.lit(0))
    new = F.concat(F.left(digits, kept), _permuted_digits(F.substr(digits, kept + 1), key, "iban"))
    unchecked = _refilled(bare, F.concat(F.lit("00"), new))
    check = F.lpad((98 - _remainder_97(unchecked)).cast("string"), 2, "0")
    return F.when((_remainder_97(bare) == 1) & (F.length(digits) > 1), _refilled(value, F.concat(check, new)))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    new = permuted(number, 1 << 16, 1 << 16, key, "ip")
    shifts = F.array(*map(F.lit, (24, 16, 8, 0)))
    shown = F.transform(shifts, lambda s: F.pmod(F.call_function("shiftright", new, s), F.lit(256)))
    return F.when(F.array_max(parts) < 256, F.array_join(F.transform(shown, lambda p: p.cast("string")), "."))


def _date(value: Column, key: str) -> Column:
    """Another date of the same span of 65,536 days (about 179 years).

    A date with slashes has its day first only where it can't have its month first.
    """
    month_first = F.call_function("try_to_date", value, F.lit("MM/dd/yyyy")).isNotNull()
    layout = (
        F.when(value.contains("-"), "yyyy-MM-dd")
        .when(value.contains("."), "dd.MM.yyyy")
        .when(month_first, "MM/dd/yyyy")
        .otherwise("dd/MM/yyyy")
    )
    day = F.unix_date(F.call_function("try_to_date", value, layout)).cast("long")
    within = F.pmod(day, F.lit(1 << 16))
    new = day - within + permuted(within, 256, 256, key, "date")
    return F.call_function("date_format", F.date_from_unix_date(new.cast("int")), layout)


def _ssn(value: Column, key: str) -> Column:
    """Another valid number: area 001 to 899 but 666, group from 01, serial from 0001."""
    area, group, serial = (F.element_at(F.split(value, "-"), i).cast("long") for i in (1, 2, 3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    place = (area - F.when(area > 666, F.lit(2)).otherwise(F.lit(1))) * (99 * 9999) + (group - 1) * 9999 + serial - 1
    new = permuted(place, 898, 99 * 9999, key, "ssn")
    div = lambda a, b: F.call_function("div", a, F.lit(b))
    at = div(new, 99 * 9999) + 1
    parts = [at + (at >= 666).cast("long"), F.pmod(div(new, 9999), F.lit(99)) + 1, F.pmod(new, F.lit(9999)) + 1]
    return F.when(valid, F.concat_ws("-", *[F.lpad(p.cast("string"), n, "0") for p, n in zip(parts, (3, 2, 4))]))


def _phone(value: Column, key: str) -> Column:
    """Country code (its first digit, if nothing ends it) kept, the other digits permuted."""
    digits = _digits(value)
    code = F.length(F.regexp_extract(value, r"^\+(\d{1,3}(?!\d)|\d)", 1))
    new = F.concat(F.left(digits, code), _permuted_digits(F.substr(digits, code + 1), key, "phone"))
    return F.when(F.length(digits) >= 7, _refilled(value, new))


def _keyed_hex(value: Column, key: str, kind: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value), 512)


def _email(value: Column, key: str) -> Column:
    """A keyed name at the same domain."""
    name = F.left(_keyed_hex(F.lower(value), key, "email"), F.lit(12))
    return F.concat(F.lit("u"), name, F.regexp_extract(value, "@.*", 0))


def _secret(value: Column, key: str) -> Column:
    return F.left(_keyed_hex(value, key, "secret"), F.length(value))


PSEUDONYMS: dict[str, Callable[[Column, str], Column]] = {
    "email": _email,
    "iban": _iban,
    "secret": _secret,
    "ip": _ip,
    "date": _date,
    "ssn": _ssn,
    "card": _card,
    "phone": _phone,
}


def _inside(value: Column, key: str, kind: str) -> Column:
    """``value`` with the longest valid number among its groups replaced, the others kept."""
    groups = F.split(value, "(?<=[ -])")
    n = F.size(groups)
    text = lambda start, length: F.array_join(F.slice(groups, start, length), "")

    def replaced(start: Column, length: Column) -> Column:
        run = text(start, length)
        new = F.when(F.regexp_like(run, F.lit(INSIDE[kind])), PSEUDONYMS[kind](run, key))
        return F.concat(text(F.lit(1), start - 1), new, text(start + length, n))

    runs = F.transform(
        F.sequence(n - 1, F.lit(1), F.lit(-1)),
        lambda length: F.transform(F.sequence(F.lit(1), n - length + 1), lambda start: replaced(start, length)),
    )
    return F.when(n > 1, F.get(F.filter(F.flatten(runs), lambda r: r.isNotNull()), F.lit(0)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if no kind's check accepts it."""
    is_kind = {kind: F.regexp_like(value, F.lit(f"^(?:{pattern})$")) for kind, pattern in PATTERNS.items()}
    whole = [F.when(is_kind[kind], make(value, key)) for kind, make in PSEUDONYMS.items()]
    return F.coalesce(*whole, *[F.when(is_kind[kind], _inside(value, key, kind)) for kind in INSIDE], value)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Every document with personal values replaced: ``row``, ``text`` and ``n_replaced``.

    ``row`` holds the original columns.  Texts are searched whole.  A null text stays
    null.  The same ``key`` gives the same pseudonyms in every run.
    """
    may_hold = F.regexp_like("text", F.lit("[0-9@]"))
    found = F.when(may_hold, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", found.alias("found")).withColumn(
        "new", F.transform("found", lambda v: pseudonym(v, key))
    )
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return rows.select(
        "row",
        F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.when(F.size("found") > 0, changed).otherwise(F.lit(0)).cast("long").alias("n_replaced"),
    )
