"""Column expressions that clean raw feed values, all evaluated in the JVM."""

from receiptlens.functions.addresses import (
    ADDRESS_PATTERN,
    email_domain,
    extract_address,
    fold_domain,
)
from receiptlens.functions.amounts import normalize_amount
from receiptlens.functions.timestamps import normalize_timestamp

__all__ = [
    "ADDRESS_PATTERN",
    "email_domain",
    "extract_address",
    "fold_domain",
    "normalize_amount",
    "normalize_timestamp",
]
