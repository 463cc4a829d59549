"""Text expressions: the tokenizers and character splitting of the line jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_RUN = " +"


def tokens_lower(line: Column) -> Column:
    """Lower-case, split on runs of U+0020 only, drop empty tokens.

    Tabs, punctuation and other white space stay inside tokens.  Each character is
    lowered alone: a capital sigma never becomes the form for the end of a word.
    """
    return F.filter(F.split(F.lower(F.translate(line, "Σ", "σ")), SPACE_RUN, -1), lambda t: t != F.lit(""))


def tokens_raw(line: Column) -> Column:
    """Split like a Java ``String.split(" +")``: trailing spaces removed, case kept.

    A line starting with a space gives a leading empty token, an empty line
    gives one empty token and a line of spaces only gives none.
    """
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE_RUN, -1)))


def code_points(text: Column) -> Column:
    """The Unicode code points of ``text`` as one-character strings, in order."""
    return F.regexp_extract_all(text, F.lit(r"(?s)."), 0)


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a delimited line keeping empty and trailing fields (no quoting, no trimming)."""
    return F.split(line, sep, -1)
