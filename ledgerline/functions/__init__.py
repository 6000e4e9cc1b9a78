"""Column-level functions: cleansing rules and time helpers, all JVM-native."""

from ledgerline.functions.cleansing import (
    CATEGORY_LOOKUP,
    mask_customer_id,
    normalize_category,
    quality_score,
    strip_unicode_space,
)
from ledgerline.functions.time import hour_start, utc_day, utc_day_of_week, utc_hour_of_day

__all__ = [
    "CATEGORY_LOOKUP",
    "mask_customer_id",
    "normalize_category",
    "quality_score",
    "strip_unicode_space",
    "hour_start",
    "utc_day",
    "utc_day_of_week",
    "utc_hour_of_day",
]
