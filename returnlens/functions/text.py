"""Text expressions: whitespace stripping and letter-run title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as whitespace: ASCII controls
# \t-\r and \x1c-\x1f, \x85, and the Unicode separators (\p{Z}: spaces such
# as the no-break space, the line and paragraph separators).
_EDGE_SPACE = r"[\t\n\x0B\f\r\x1c-\x1f\x85\p{Z}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove all leading and trailing whitespace (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(col_of(c), rf"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", "")


def letter_run_title(c) -> Column:
    """Lower-case, then upper-case the first letter of every run of letters.

    A run restarts after any non-letter (digit, punctuation, space), so
    ``o'neil&co x1y`` becomes ``O'Neil&Co X1Y``.  The text is cut after
    each non-letter and each piece gets its first character upper-cased;
    a piece that starts with a non-letter is unchanged by that.
    """
    pieces = F.split(F.lower(col_of(c)), r"(?<=\P{L})", -1)
    titled = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 2147483647))
    )
    return F.array_join(titled, "")


def clean_state(c) -> Column:
    """Stripped, title-cased state text; aliases are not mapped."""
    return letter_run_title(strip_edges(c))
