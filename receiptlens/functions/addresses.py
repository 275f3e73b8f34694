"""Recipient addresses: RFC 822 extraction and domain derivation.

``extract_address`` keeps the leftmost substring of a raw field that is an
address of RFC 822 section 6 (comments excluded), with blanks allowed between
tokens::

    address   = mailbox | word* ":" [mailbox ("," mailbox)*] ";"
    mailbox   = addr-spec | word* "<" [route] addr-spec ">"
    route     = "@" domain ("," "@" domain)* ":"
    addr-spec = word ("." word)* "@" domain
    domain    = sub ("." sub)*
    word      = atom | quoted-string
    sub       = atom | "[" domain-literal "]"

The pattern below is composed from those productions.  Every repetition is
possessive, which keeps Java's matcher iterative (no stack growth on the
25,000-character display names the feeds carry) and rules out catastrophic
backtracking; possessive matching loses no match here because each repeated
token is followed by a character that cannot start another repetition.
Display names, brackets, case and adjacent blanks are kept.  The whole value
is searched, however long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One blank: space or tab, optionally preceded by CR LF (a folded line).
_BLANKS = r"(?:(?:\r\n)?[ \t])*+"
# RFC 822 specials, written for use inside a character class.
_SPECIALS = r"()<>@,;:\\\".\[\]"
# An atom is a whole run of characters that are neither specials, space, nor the
# control codes 0-25, with the blanks after it.
_ATOM_CHAR = rf"[^{_SPECIALS} \x00-\x19]"
_ATOM = rf"{_ATOM_CHAR}++{_BLANKS}"
_QUOTED = rf"\"(?:[^\"\\\r]++|\\.|\r\n[ \t])*+\"{_BLANKS}"
_LITERAL = rf"\[(?:[^\[\]\r\\]++|\\.)*+\]{_BLANKS}"
_WORD = rf"(?:{_ATOM}|{_QUOTED})"
_SUB = rf"(?:{_ATOM}|{_LITERAL})"
_DOMAIN = rf"{_SUB}(?:\.{_BLANKS}{_SUB})*+"
_ADDR_SPEC = rf"{_WORD}(?:\.{_BLANKS}{_WORD})*+@{_BLANKS}{_DOMAIN}"
_ROUTE = rf"@{_BLANKS}{_DOMAIN}(?:,{_BLANKS}@{_BLANKS}{_DOMAIN})*+:{_BLANKS}"
_ROUTE_ADDR = rf"<{_BLANKS}(?:{_ROUTE})?{_ADDR_SPEC}>{_BLANKS}"
_MAILBOX = rf"(?:{_ADDR_SPEC}|{_WORD}*+{_ROUTE_ADDR})"
_GROUP = rf"{_WORD}*+:{_BLANKS}(?:{_MAILBOX}(?:,{_BLANKS}{_MAILBOX})*+)?;{_BLANKS}"

# Start positions that cannot change the outcome are skipped, which keeps the
# search close to linear on long display names:
# * a start right after a blank fares as the start at the first blank of that
#   run, and a start inside a run of atom characters as the start of the run;
# * right after an atom character, a phrase or group path fares as it did from
#   that atom's own start, so only an addr-spec can newly begin there.
_SKIP = rf"(?<![ \t])(?!(?<={_ATOM_CHAR}){_ATOM_CHAR})"

#: Java regular expression matching one RFC 822 address with its blanks.
ADDRESS_PATTERN = (
    rf"{_SKIP}(?:(?<={_ATOM_CHAR}){_BLANKS}{_ADDR_SPEC}"
    rf"|(?<!{_ATOM_CHAR}){_BLANKS}(?:{_MAILBOX}|{_GROUP}))"
)


def extract_address(raw: Column | str) -> Column:
    """First RFC 822 address in ``raw``; ``''`` when none, NULL for NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_extract(raw, ADDRESS_PATTERN, 0)


def email_domain(address: Column | str) -> Column:
    """Text after the first ``@`` and before the first ``>`` of an address.

    With no ``>`` the domain runs to the end (the whole value when there is no
    ``@`` either); a ``>`` before the first ``@`` gives ``''``.  Nothing is
    trimmed or case-folded.  NULL stays NULL.
    """
    address = F.col(address) if isinstance(address, str) else address
    at = F.instr(address, "@")
    gt = F.instr(address, ">")
    return (
        F.when(gt == 0, address.substr(at + 1, F.length(address) + 1))
        .when(gt > at, address.substr(at + 1, gt - at - 1))
        .otherwise(F.when(address.isNotNull(), F.lit("")))
    )


def fold_domain(domain: Column | str) -> Column:
    """Domain with surrounding white space removed and letters lower-cased."""
    domain = F.col(domain) if isinstance(domain, str) else domain
    return F.lower(F.regexp_replace(domain, r"(?U)^\s+|\s+$", ""))


# Up to the addr-spec of an address: a group's name, then a display name and route.
_BEFORE_SPEC = rf"^{_BLANKS}(?:{_WORD}*+:{_BLANKS})?(?:{_WORD}*+<{_BLANKS}(?:{_ROUTE})?)?"
_QUOTED_OR_BLANK = r"(\"(?:[^\"\\]|\\.)*+\"|\[(?:[^\]\\]|\\.)*+\])|(?:\r\n)?[ \t]"


# One mailbox after the other, each right after the last.
_NEXT_MAILBOX = rf"\G{_BEFORE_SPEC[1:]}({_ADDR_SPEC})(?:>{_BLANKS})?(?:,{_BLANKS})?"


def _bare(spec: Column) -> Column:
    bare = F.regexp_replace(spec, _QUOTED_OR_BLANK, "$1")
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_spec(address: Column | str) -> Column:
    """The bare ``local@domain`` of an extracted address, of a group's first mailbox.

    Blanks outside quotes and brackets are removed and A-Z lower-cased.  ``''`` when there
    is none, NULL for NULL.
    """
    address = F.col(address) if isinstance(address, str) else address
    return _bare(F.regexp_extract(address, f"{_BEFORE_SPEC}({_ADDR_SPEC})", 1))


def address_specs(address: Column | str) -> Column:
    """The distinct bare ``local@domain`` of all mailboxes of an extracted address."""
    return F.array_distinct(F.transform(F.regexp_extract_all(address, F.lit(_NEXT_MAILBOX), F.lit(1)), _bare))
