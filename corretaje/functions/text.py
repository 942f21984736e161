"""String matching and slicing. Whitespace is never trimmed, and matching is case-sensitive."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, as_column


def like(text: ColumnOrName, pattern: str) -> Column:
    """Apply SQL LIKE with no escape character: % matches any text, _ matches one character, and the rest is literal.

    Spark evaluates most patterns as regular expressions. Prefiltering on the longest literal substring avoids that
    cost for most rows, and can be pushed down to Parquet to skip row groups.
    """
    text = as_column(text)
    longest_literal = max(reversed(re.split("[%_]", pattern)), key=len)
    return text.contains(longest_literal) & text.like(pattern.replace("\\", "\\\\"))


def fits(text: ColumnOrName, regex: str) -> Column:
    """Check whether the entire string matches the regex. Unlike with `$`, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{regex})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use `lower`, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def before(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or an empty string if there is no separator."""
    return F.left(text, F.instr(text, separator) - 1)


def after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or an empty string if there is no separator."""
    pos = F.instr(text, separator)
    return F.when(pos == 0, "").otherwise(F.substr(text, pos + len(separator)))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name. Companies have only a last name; the result is null if it is missing."""
    return F.concat(F.coalesce(F.concat(first_name, F.lit(" ")), F.lit("")), last_name)


def replace_commas(text: ColumnOrName) -> Column:
    """Replace commas with semicolons so that names can be pasted into comma-separated sheets."""
    return F.replace(text, F.lit(","), F.lit(";"))
