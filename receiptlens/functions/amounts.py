"""Transaction amounts: the feed's lossy digits-and-dots rule.

Every character other than ``0-9`` and ``.`` is deleted; what remains is read
as a decimal number and rounded half-up to two places.  The result is NULL when
nothing numeric remains, when two or more dots remain, or when the rounded
value exceeds ``99999999.99`` (the range of ``decimal(10,2)``).  Signs,
parentheses, thousands separators and currency words vanish on purpose, so
amounts are never negative: ``-5.00`` and ``(5.00)`` give 5.00, ``12,50``
gives 1250.00 and ``Rs. 40`` gives 0.40.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"


def normalize_amount(raw: Column | str) -> Column:
    """Clean a raw amount string into ``decimal(10,2)``; NULL when unreadable."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_replace(raw, r"[^0-9.]", "")
    readable = digits.rlike(r"^[0-9]*\.?[0-9]*$") & digits.rlike(r"[0-9]")
    # Casting to a wide decimal first rounds half-up to two places; the second
    # cast then turns anything above the target range into NULL.
    wide = digits.try_cast("decimal(38,2)")
    return F.when(readable, wide.try_cast(AMOUNT_TYPE)).otherwise(
        F.lit(None).cast(AMOUNT_TYPE)
    )


# A currency sign, or a word with the dot right after it.
_CURRENCY = r"(?:\p{Sc}|\p{L}++\.?+)"
_NUMBER = r"[0-9.,]++"
_PRICED = rf"(?:{_CURRENCY}\s*+{_NUMBER}|{_NUMBER}(?:\s*+{_CURRENCY})?+)"
_WRITTEN = rf"(?U)^\s*+(?:\(\s*+{_PRICED}\s*+\)|(?:-\s*+)?+{_PRICED})\s*+$"
_BEFORE_NUMBER = rf"(?U)^[\s(-]*+(?:{_CURRENCY}\s*+)?+"
# Thousands in groups of three after the first one to three digits.
_POINT_DECIMAL = r"^(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]*+)(?:\.[0-9]*+)?+$"
_COMMA_DECIMAL = r"^(?:[0-9]{1,3}(?:\.[0-9]{3})++,[0-9]*+|[0-9]{1,3}(?:\.[0-9]{3}){2,}+|[0-9]*+,[0-9]{1,2})$"
#: Digits that an amount may have.
_MOST_DIGITS = 18


def written_amount(raw: Column | str) -> Column:
    """The amount a person would read in ``raw``, as ``decimal(20,2)``; NULL when unreadable.

    Unlike :func:`normalize_amount` it knows signs, accounting parentheses, currencies,
    thousands separators and decimal commas: ``(5.00)`` gives -5.00, ``12,50`` gives
    12.50 and ``Rs. 40`` gives 40.00.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    number = F.regexp_extract(F.regexp_replace(raw, _BEFORE_NUMBER, ""), f"^{_NUMBER}", 0)
    digits = F.length(F.translate(number, ".,", ""))
    plain = F.when(number.rlike(_POINT_DECIMAL), F.translate(number, ",", "")).when(
        number.rlike(_COMMA_DECIMAL), F.translate(number, ",.", ".")
    )
    readable = raw.rlike(_WRITTEN) & digits.between(1, _MOST_DIGITS)
    value = F.round(plain.try_cast("decimal(38,18)"), 2).cast("decimal(20,2)")
    return F.when(readable, F.when(raw.rlike(r"(?U)^\s*+[(-]"), -value).otherwise(value)).cast("decimal(20,2)")
