"""Column expressions that turn lines and message payloads into tokens.

Everything here is a plain ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and works the same on a table and on
a stream.  The only Python on this page is the word normaliser, which runs as
an Arrow-batched pandas UDF and is meant to be applied to distinct words after
an aggregation, never to every occurrence.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DELIMITER = ","

# Python workers get this module's functions by value, so they need not be
# able to import the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _regex_literal(delimiter: str) -> str:
    """Java regex that matches ``delimiter`` literally (``split`` takes a regex)."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def split_tokens(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Split a line into tokens the way Java's ``String.split`` does.

    Leading and inner empty tokens stay, trailing empty tokens are dropped, an
    empty line gives one empty token and a line made only of delimiters gives
    no token.  Nothing is trimmed, case-folded or normalised.  A null line gives
    a null array, which ``explode`` turns into no rows.

    Spark's ``split`` keeps trailing empty strings, so the trailing delimiters
    are cut off first with ``rtrim`` (no regex needed for that step).
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    col = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(col, F.lit(delimiter))
    return (
        F.when(col.isNull(), F.lit(None).cast(T.ArrayType(T.StringType())))
        .when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(stripped, _regex_literal(delimiter), -1))
    )


def token_count(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Number of tokens in a line under :func:`split_tokens`; 0 for a null line."""
    return F.coalesce(F.size(split_tokens(line, delimiter)), F.lit(0))


def payload_text(value: Column | str) -> Column:
    """Decode a binary payload as UTF-8, replacing each ill-formed subsequence.

    Each maximal ill-formed subsequence becomes one U+FFFD, as a Kafka string
    deserializer does.  A null payload stays null.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def payload_is_valid(value: Column | str) -> Column:
    """True when the payload is non-null and well-formed UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.is_valid_utf8(col.cast("string")), F.lit(False))


# The Unicode White_Space characters (the property, not Python's isspace, which
# also counts the four information separators U+001C to U+001F).
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_word_value(word: str | None) -> str | None:
    """NFC, then the default Unicode lower-case mapping, then edge white space off.

    Returns None for a null word and for a word that normalises to ''.
    """
    if word is None:
        return None
    out = unicodedata.normalize("NFC", word).lower().strip(UNICODE_WHITE_SPACE)
    return out or None


@F.pandas_udf(T.StringType())
def normalize_word(words: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_word_value` over an Arrow batch of words."""
    return words.map(normalize_word_value, na_action="ignore").astype(object)


# Keeps filters on the normalised word above its projection, so that it is computed once.
normalize_word = normalize_word.asNondeterministic()
