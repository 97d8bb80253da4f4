"""Column functions for descriptive texts, categories and dimension keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from crecer import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters the edge-space pattern matches: ASCII white space plus every
# Unicode space, line and paragraph separator (categories Zs, Zl, Zp).
EDGE_SPACE_CHARS = " \t\n\x0b\x0c\r" + "".join(
    ch for ch in map(chr, range(0x80, 0x10000)) if unicodedata.category(ch) in ("Zs", "Zl", "Zp")
)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.trim(_col(c), F.lit(EDGE_SPACE_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Trim, upper-case, blank out missing values and delete punctuation.

    Null first becomes the text 'NAN', which (like a whole value 'nan') ends up
    empty.  Punctuation is deleted after trimming and there is no second trim,
    so 'a - b' gives 'A  B'.  Accents and other scripts' letters stay.  Never
    null.
    """
    text = F.coalesce(_col(c), F.lit("NAN"))
    text = F.upper(trim_spaces(text))
    text = F.when(text == F.lit("NAN"), F.lit("")).otherwise(text)
    return F.regexp_replace(text, config.PUNCTUATION_PATTERN, "")


def fill_constant(c: Column | str, value: str = config.UNKNOWN_CATEGORY) -> Column:
    """The text unchanged, or ``value`` when it is null."""
    return F.coalesce(_col(c), F.lit(value))


def classify_keywords(
    c: Column | str,
    keywords=None,
    otherwise: str = config.UNCLASSIFIED,
) -> Column:
    """First keyword, by priority, that occurs anywhere in the text.

    A plain substring test: 'ANEMIA SEVERA' is SEVERA and 'RELEVE' is LEVE.
    Text without any keyword (or null text) gets ``otherwise``.
    """
    keywords = config.LEVEL_KEYWORDS if keywords is None else keywords
    text = _col(c)
    out = None
    for k in keywords:
        hit = F.coalesce(text.contains(k), F.lit(False))
        out = F.when(hit, F.lit(k)) if out is None else out.when(hit, F.lit(k))
    return out.otherwise(F.lit(otherwise))


def prefix_key(c: Column | str, prefix: str = config.KEY_PREFIX, width: int = 3) -> Column:
    """Dimension key: prefix plus the label's first characters, upper-cased."""
    return F.concat(F.lit(prefix), F.upper(F.substring(_col(c), 1, width)))
