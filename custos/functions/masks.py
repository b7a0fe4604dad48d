"""Masks for personal data, as Column builders.

Each mask maps a column to its masked value with built-in expressions, so a
masked projection stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from custos.functions.parsing import full_match

REDACTED = "[REDACTED]"

# An IPv4 address written as four dot-separated groups of 1 to 3 ASCII digits.
DOTTED_QUAD = r"[0-9]{1,3}(\.[0-9]{1,3}){3}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_hash(c: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def mask_ip(c: Column | str) -> Column:
    """Hide the last group of a dotted quad; redact any other non-NULL value.

    ``10.0.0.1`` becomes ``10.0.0.***``. An IPv6 address, a padded value or a
    group of four digits would keep identifying digits after a partial mask,
    so it is redacted whole. NULL stays NULL.
    """
    value = _col(c).cast("string")
    return F.when(
        full_match(value, DOTTED_QUAD), F.regexp_replace(value, r"[0-9]{1,3}\z", "***")
    ).when(value.isNotNull(), F.lit(REDACTED))


def mask_redact(c: Column | str) -> Column:
    """Replace every value, NULL included, with the redaction token."""
    return F.lit(REDACTED)


# Mask names as they appear in a tag-to-mask policy table.
MASKS: dict[str, Callable[[Column | str], Column]] = {
    "hash_sha256": mask_hash,
    "partial_mask": mask_ip,
    "redact": mask_redact,
}
