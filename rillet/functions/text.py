"""String splitting with the semantics of Java's ``String.split``.

Java's split drops *trailing* empty fields but keeps leading and inner ones, and an empty
input gives one empty field.  Spark's ``split`` keeps trailing empty fields, so the
trailing separators are stripped first.  Everything here is a built-in Column expression
and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's \s matches: space, tab, line feed, vertical tab, form feed,
# carriage return.  U+3000, no-break space and other Unicode spaces are not separators.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: str | Column, delimiter_regex: str) -> Column:
    """Split ``text`` on a one-character delimiter pattern, dropping trailing empty fields.

    ``''`` gives ``['']``; a text of only delimiters gives ``[]``; ``'a,b,'`` gives
    ``['a', 'b']``; ``',b'`` gives ``['', 'b']``.  A null text gives null.
    """
    t = _col(text)
    return _fields(t, F.regexp_replace(t, f"(?:{delimiter_regex})+\\z", ""), delimiter_regex)


def _fields(t: Column, stripped: Column, delimiter_regex: str) -> Column:
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter_regex, -1))
    )


def split_commas(text: str | Column) -> Column:
    """Fields of a comma-separated line, as Java's ``line.split(",")``.

    Spark repeats this expression for every filter on a field, so it strips without a regular expression.
    """
    t = _col(text)
    return _fields(t, F.rtrim(t, F.lit(",")), ",")


def split_words(text: str | Column) -> Column:
    """Tokens of a text line, as Java's ``line.split("\\\\s")``."""
    return split_fields(text, WHITESPACE_CLASS)


def first_token_equal_ignore_case(tokens: str | Column, token: str) -> Column:
    """The first element of ``tokens`` equal to ``token`` ignoring ASCII case, else null."""
    target = token.lower()
    return F.get(
        F.filter(_col(tokens), lambda w: F.lower(w) == F.lit(target)), 0
    )
