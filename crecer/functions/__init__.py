"""Column -> Column functions: parsing, text normalization, bands, dates."""

from crecer.functions.bands import age_band
from crecer.functions.dates import months_elapsed
from crecer.functions.parsing import (
    digits_to_long,
    parse_date,
    strip_zero_suffix,
    to_number,
    to_whole_long,
    truncate_to_int,
)
from crecer.functions.text import classify_keywords, fill_constant, normalize_text, prefix_key

__all__ = [
    "age_band",
    "classify_keywords",
    "digits_to_long",
    "fill_constant",
    "months_elapsed",
    "normalize_text",
    "parse_date",
    "prefix_key",
    "strip_zero_suffix",
    "to_number",
    "to_whole_long",
    "truncate_to_int",
]
