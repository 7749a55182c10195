"""Text expressions shared by every job.

Shops type names, mobiles and barcodes by hand, so stored text carries tabs,
no-break spaces and other Unicode white space. Spark's ``trim`` removes only
the ASCII space, so trimming goes through one regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The walk-in buyer's placeholder mobile.
WALK_IN_MOBILE = "0000000000"


def ustrip(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; null stays null."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(ustrip(c) == "", F.lit(True))


def nonblank_or_null(c: Column | str) -> Column:
    """The trimmed text, or null when it is blank."""
    t = ustrip(c)
    return F.when(t != "", t)


def match_key(c: Column | str) -> Column:
    """Trimmed and lower-cased text, the key imports match names on."""
    return F.lower(ustrip(c))


def identified_buyer(mobile: Column | str) -> Column:
    """The trimmed buyer mobile, or null for blank and walk-in mobiles."""
    t = ustrip(mobile)
    return F.when((t != "") & (t != WALK_IN_MOBILE), t)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_ustrip(expr: str) -> str:
    """The same trim as ``ustrip``, as SQL text for engines with RE2 or Java regexes."""
    return f"regexp_replace({expr}, '{_STRIP_PATTERN}', '', 'g')"
