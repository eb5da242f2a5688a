"""Scans in order within a group, without putting a whole group in one task.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one
task, which fails when one message partition holds a large share of all rows.
These helpers cut each group into blocks of consecutive ``x`` values
(``x div block_size``), scan inside each block with a window partitioned by
``(group, block)``, and carry what earlier blocks contribute through a small
per-block table (one row per non-empty block).  The results are exact.

The per-block table is short: a group of 10^11 rows has about 10^5 blocks.  With
``levels`` above 1 it is scanned in blocks itself, for still larger groups.
Each level reads its input twice, once for the scan and once for the blocks, so
pass narrow rows.

``order`` must be a numeric column; rows are ordered by ``order`` and then by
``tiebreak`` columns, which must make the order total where that matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20

_BLOCK = "__scan_block"


def _block_of(order: str, block_size: int) -> Column:
    o = F.col(order)
    return ((o - F.pmod(o, F.lit(block_size))) / F.lit(block_size)).cast("long")


def by_block(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Hash-partition ``df`` by ``(group, block of order)``, optionally keeping one row per ``distinct_on``.

    The scans below reuse this partitioning (pass the same ``block_size``), so
    deduplicating adds no shuffle to a scan.  The dedup key
    includes the block, which is a function of ``order``; a ``distinct_on``
    that contains ``order`` therefore keeps exactly one row per
    ``(group, *distinct_on)``.
    """
    group = list(group)
    staged = df.withColumn(_BLOCK, _block_of(order, block_size)).repartition(*group, _BLOCK)
    if distinct_on:
        staged = staged.dropDuplicates([*group, _BLOCK, *distinct_on])
    return staged


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df if _BLOCK in df.columns else df.withColumn(_BLOCK, _block_of(order, block_size))


def exclusive_running(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column | str,
    out: str,
    how: str = "sum",
    tiebreak: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    levels: int = 1,
) -> DataFrame:
    """Add ``out`` = sum or max of ``value`` over the rows strictly before each row.

    The sum of no rows is 0; the max of no rows is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    val = F.col(value) if isinstance(value, str) else value
    group = list(group)
    staged = _with_block(df, order, block_size).withColumn("__scan_val", val)

    in_block = (
        Window.partitionBy(*group, _BLOCK)
        .orderBy(order, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = staged.withColumn("__scan_local", agg("__scan_val").over(in_block))

    per_block = staged.groupBy(*group, _BLOCK).agg(agg("__scan_val").alias("__scan_block_total"))
    if levels > 1:
        position = f"__scan_pos{levels}"
        upper = exclusive_running(
            per_block.withColumnRenamed(_BLOCK, position), group, position, "__scan_block_total",
            f"__scan_prior{levels}", how, block_size=block_size, levels=levels - 1,
        )
        per_block = upper.select(*group, F.col(position).alias(_BLOCK), F.col(f"__scan_prior{levels}").alias("__scan_before"))
    else:
        across = Window.partitionBy(*group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        per_block = per_block.select(*group, _BLOCK, agg("__scan_block_total").over(across).alias("__scan_before"))

    joined = scanned.join(per_block, [*group, _BLOCK], "inner")
    if how == "sum":
        combined = F.coalesce(F.col("__scan_before"), F.lit(0)) + F.coalesce(F.col("__scan_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("__scan_before"), F.col("__scan_local"))
    return joined.withColumn(out, combined).drop("__scan_val", "__scan_local", "__scan_before", _BLOCK)


def with_rank(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    out: str = "rank",
    tiebreak: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    levels: int = 1,
) -> DataFrame:
    """Add a 1-based row number in ``(order, *tiebreak)`` order within each group."""
    ranked = exclusive_running(df, group, order, F.lit(1).cast("long"), "__n_before", "sum", tiebreak, block_size, levels)
    return ranked.withColumn(out, F.col("__n_before") + F.lit(1)).drop("__n_before")


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK_SIZE,
    levels: int = 1,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``columns``: the previous row's value.

    "Previous" is the row with the next lower ``order`` value in the group;
    ``order`` values must be distinct within a group.  The first row of a
    group gets nulls; ``prefix + order`` is null exactly there.
    """
    group = list(group)
    carried = [order, *[c for c in columns if c != order]]
    staged = _with_block(df, order, block_size)

    in_block = Window.partitionBy(*group, _BLOCK).orderBy(order)
    scanned = staged
    for c in carried:
        scanned = scanned.withColumn(f"__scan_lag_{c}", F.lag(c).over(in_block))

    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.col(order))
    per_block = staged.groupBy(*group, _BLOCK).agg(last.alias("__scan_last"))
    if levels > 1:
        position = f"__scan_pos{levels}"
        upper = with_previous(
            per_block.withColumnRenamed(_BLOCK, position), group, position, ["__scan_last"],
            prefix=f"__scan_up{levels}_", block_size=block_size, levels=levels - 1,
        )
        per_block = upper.select(
            *group, F.col(position).alias(_BLOCK), F.col(f"__scan_up{levels}___scan_last").alias("__scan_prev_last")
        )
    else:
        across = Window.partitionBy(*group).orderBy(_BLOCK)
        per_block = per_block.select(*group, _BLOCK, F.lag("__scan_last").over(across).alias("__scan_prev_last"))

    joined = scanned.join(per_block, [*group, _BLOCK], "inner")
    first_in_block = F.col(f"__scan_lag_{order}").isNull()
    for c in carried:
        joined = joined.withColumn(
            prefix + c,
            F.when(first_in_block, F.col("__scan_prev_last")[c]).otherwise(F.col(f"__scan_lag_{c}")),
        )
    return joined.drop(_BLOCK, "__scan_prev_last", *[f"__scan_lag_{c}" for c in carried])
