"""Column builders: text parsing, masks and shape checks, all built-in expressions."""

from custos.functions.masks import MASKS, mask_hash, mask_ip, mask_redact
from custos.functions.parsing import (
    full_match,
    parse_rating,
    parse_review_date,
    trimmed,
    utc_date,
)

__all__ = [
    "MASKS",
    "full_match",
    "mask_hash",
    "mask_ip",
    "mask_redact",
    "parse_rating",
    "parse_review_date",
    "trimmed",
    "utc_date",
]
