"""Cleansing rules for order rows, as native Spark expressions.

They are plain Column expressions rather than Python UDFs, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clean category for each recognised spelling, after trimming and upper-casing.
# Anything else that is not null or empty becomes OTHER.
CATEGORY_LOOKUP = {
    "ELECT.": "ELECTRONICS",
    "ELECTRONICS": "ELECTRONICS",
    "APPAREL": "APPAREL",
    "HOME": "HOME",
    "TOYS": "TOYS",
}

# Unicode white space at either end of a string (Java's \s under the (?U) flag
# is the White_Space property; the four information separators 0x1c-0x1f are
# added because they also count as white space for str.strip()).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Remove Unicode white space (tab, newline, no-break space, ...) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_category(c: Column | str) -> Column:
    """Clean category of a free-text spelling.

    Null or empty gives UNKNOWN.  Otherwise the text is stripped of Unicode
    white space and upper-cased, then looked up; unknown values (a blank
    string included) give OTHER.
    """
    raw = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in CATEGORY_LOOKUP.items() for x in kv])
    cleaned = F.upper(strip_unicode_space(raw))
    return (F.when(raw.isNull() | (raw == F.lit("")), F.lit("UNKNOWN"))
            .otherwise(F.coalesce(F.try_element_at(lookup, cleaned), F.lit("OTHER"))))


def mask_customer_id(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 id; null for null or empty ids.

    The text is hashed as it is, without trimming or case folding.  An
    unsalted hash of a small id space is pseudonymisation, not anonymisation.
    """
    raw = _col(c)
    return F.sha2(F.nullif(raw, F.lit("")), 256)


def _missing(c: Column) -> Column:
    return c.isNull() | (c.cast("string") == F.lit(""))


def quality_score(order_id: Column | str, customer_id: Column | str,
                  unit_price: Column | str, quantity: Column | str) -> Column:
    """Completeness score in [0, 1] as a 32-bit float.

    Starts at 1 and loses 0.4 for a null or empty order id, 0.3 for a null or
    empty customer id, 0.2 for a null, unreadable or negative price and 0.1 for
    a null, unreadable or non-positive quantity.  Penalties are summed in
    integer tenths so the result has no rounding drift.  A quantity is
    truncated towards zero, so 0.5 is penalised and 2.5 is not.
    """
    oid, cid = _col(order_id), _col(customer_id)
    price = _col(unit_price).try_cast("double")
    qty = _col(quantity).try_cast("double")
    # A quantity truncated towards zero is below 1 exactly when it is below 1.
    tenths = (F.when(_missing(oid), 4).otherwise(0)
              + F.when(_missing(cid), 3).otherwise(0)
              + F.when(price.isNull() | (price < 0), 2).otherwise(0)
              + F.when(qty.isNull() | F.isnan(qty) | (qty < 1), 1).otherwise(0))
    return (F.greatest(F.lit(10) - tenths, F.lit(0)) / F.lit(10.0)).cast("float")
