"""Aggregate per band without shuffling one row per band.

A waiting list has values in about ten bands, so grouping by list and band gains almost nothing from
map-side aggregation. Grouping by list and *block* of adjacent bands, with one aggregate for each
*slot* in the block, gives the same result while shuffling a fraction of the rows.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, posexplode

BLOCK_SIZE = 16


def group_in_blocks(
    df: DataFrame, position: Column, *keys: str, partitions: int | None = None
) -> GroupedData:
    """Group by ``keys`` and ``block_start``, where ``position`` is ``block_start + slot``.

    If a block's rows span many files, partial aggregation holds a nearly empty block for each row.
    To avoid this, pass ``partitions`` to first repartition by block into that many partitions.
    """
    slot = position.bitwiseAND(BLOCK_SIZE - 1)
    with_slots = df.withColumns({"slot": slot, "block_start": position - slot})
    if partitions:
        with_slots = with_slots.repartition(partitions, *keys, "block_start")
    return with_slots.groupBy(*keys, "block_start")


def aggregate_per_slot(agg_template: str) -> Column:
    """Build an array with one SQL aggregate per slot, substituting the slot index for ``{}``."""
    return expr(f"array({', '.join(map(agg_template.format, range(BLOCK_SIZE)))})")


def explode_blocks(blocks: DataFrame, values_col: str, position_col: str) -> DataFrame:
    """Explode the ``values_col`` array to one row per slot, adding ``slot`` and its position."""
    return (
        blocks.select("*", posexplode(values_col).alias("slot", "element"))
        .withColumns(
            {values_col: col("element"), position_col: col("block_start") + col("slot")}
        )
        .drop("element")
    )
