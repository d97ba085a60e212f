"""Splitting text on a single separator character.

Line-oriented jobs split with the classic JVM rule: every separator cuts, so
leading and doubled separators leave empty tokens, while trailing separators
are dropped. An empty string gives one empty token and a string made only of
separators gives none. Spark's own ``split`` keeps trailing empty tokens, so the
rule is built from ``rtrim`` plus ``split`` here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(sep: str) -> str:
    # A single plain character takes the JVM's fast non-regex split path.
    return sep if sep not in _REGEX_META else "\\" + sep


def split_single(col: Column | str, sep: str = " ") -> Column:
    """Tokens of ``col`` split at every occurrence of the one-character ``sep``.

    Only ``sep`` itself is a separator: tabs, carriage returns and other white
    space stay inside tokens. Null input gives null (no tokens when exploded).
    """
    if len(sep) != 1:
        raise ValueError("the separator must be exactly one character")
    c = _col(col)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _pattern(sep), -1))
    )


def join_chars(col: Column | str, sep: str = ",") -> Column:
    """The characters (Unicode code points) of ``col`` joined with ``sep``."""
    return F.array_join(F.split(_col(col), "", -1), sep)


def separator_count(trimmed: Column, sep: str = " ") -> Column:
    """How many times ``sep`` occurs in ``trimmed``."""
    return F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))


def token_count(col: Column | str, sep: str = " ") -> Column:
    """The number of tokens ``split_single`` gives, without building the array."""
    c = _col(col)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(separator_count(trimmed, sep) + 1)
        .cast("int")
    )


def nth_of_trimmed(trimmed: Column, n: int, sep: str = " ") -> Column:
    """Token ``n`` (zero-based) of a value whose trailing separators are already trimmed.

    Only meaningful when the value has more than ``n`` tokens; two byte-level
    searches replace splitting the whole line.
    """
    return F.substring_index(F.substring_index(trimmed, sep, n + 1), sep, -1)


def nth_token(col: Column | str, n: int, sep: str = " ") -> Column:
    """Token ``n`` (zero-based) of ``split_single(col, sep)``, null when there are fewer."""
    c = _col(col)
    return F.when(token_count(c, sep) > n, nth_of_trimmed(F.rtrim(c, F.lit(sep)), n, sep))
