"""From lines to token rows (one row per token occurrence)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.tokens import DEFAULT_DELIMITER, split_tokens


def explode_tokens(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    with_pos: bool = False,
    delimiter: str = DEFAULT_DELIMITER,
) -> DataFrame:
    """One row per token: ``keep`` columns, optional 1-based ``token_pos``, ``word``.

    Lines that give no token (null, or only delimiters) give no row.
    """
    keep = list(keep)
    tokens = split_tokens(line, delimiter)
    if not with_pos:
        return df.select(*keep, F.explode(tokens).alias("word"))
    exploded = df.select(*keep, F.posexplode(tokens).alias("__pos", "word"))
    return exploded.select(*keep, (F.col("__pos") + F.lit(1)).cast("int").alias("token_pos"), "word")


def weighted_tokens(tokens: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pair each token with weight 1 as a BIGINT ``count`` column."""
    return tokens.select(*keep, "word", F.lit(1).cast("long").alias("count"))
