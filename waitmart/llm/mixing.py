"""Mix sources to target weights by proportionate-fair (Pfair) scheduling, using built-in functions.

Each source is randomly ordered and split into blocks, and the mixture is a sequence of one-block
slots. For a source with share w, block j (zero-based) is released at slot floor(j / w) and is due
before slot ceil((j + 1) / w). Each slot takes the released block with the earliest deadline. After
any n slots, every source that is not exhausted is less than one block away from n * w.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed slot by slot, and each document's position is derived from it arithmetically.

Each entry in the weights is a ``lane``. Sources that share a lane form a pool, whose slots are
divided by a second Pfair schedule. Pooled sources of similar weight are grouped into a ``band`` and
take its slots round-robin in ``seat`` order, as they would with equal deadlines. This supports any
number of sources, each less than one block away from its share of the pool.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waitmart.llm.documents import unpack_rows
from waitmart.llm.expressions import let
from waitmart.operators.joins import get_salt_bucket_count
from waitmart.session import create_small_df
from waitmart.sources.scratch import checkpointed

# Maximum sum of the weights, which also bounds the number of rows broadcast.
MAX_PERIOD = 10_000
_UNBOUNDED_END = 2**63 - 1
# The weights of the sources in one band differ by less than 2.2%.
_BANDS_PER_DOUBLING = 32
_POOL_RANK_BUCKETS = 4096
# Columns that identify a source; ``member`` is empty outside the pool.
_SOURCE_KEY = ["lane", "member"]

# Integer weights by source. The ``None`` weight is shared by null and all unlisted sources.
Weights = Mapping[str | None, int]


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5, resolution: int = 1000
) -> Weights:
    """Compute weights proportional to each source's document count raised to ``exponent``.

    The weights sum to about ``resolution``. Sources with a weight below one are pooled under
    ``None``, whose weight ``schedule_mixture`` divides among them when given the same ``exponent``.
    """
    masses_df = documents.groupBy("source").agg(
        F.pow(count("*"), exponent).alias("mass")
    )
    weight = col("mass") * resolution / masses_df.agg(F.sum("mass")).scalar()
    pooled_df = (
        masses_df.select("source", weight.alias("weight"))
        .groupBy(when(col("weight") >= 1, col("source")))
        .agg(F.round(F.sum("weight"), 6))
    )
    return {source: max(1, round(weight)) for source, weight in pooled_df.collect()}


def schedule_mixture(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 8,
    size: Column | None = None,
    shortfall: float | None = None,
    seed: int = 0,
    exponent: float = 0.5,
) -> DataFrame:
    """Add each row's ``position`` in the mixture, along with its scheduling columns.

    These are the source's ``target_share`` and the row's ``block``, with that block's ``release``,
    ``deadline`` and ``slot``.

    A block holds ``block_size`` documents, or that many units of ``size``, such as tokens. A
    document belongs to the block in which it begins, and a null or non-positive size counts as one.

    Null and unlisted sources split the ``None`` weight in proportion to their sizes raised to
    ``exponent``. Each has its own share, blocks, release times and deadlines.

    The slots of an exhausted source stay empty, so the others keep their relative proportions until
    all are exhausted. If ``shortfall`` is set, the mixture ends once exhausted sources account for
    more than that fraction of the total weight. ``selected`` flags the rows before the end.

    Every row is returned, and duplicates get distinct positions. Input columns are preserved unless
    an added column has the same name. Rows whose source has no weight get nulls and are not
    selected. Deadline ties go to the source that sorts first. Rows are randomly ordered by a hash
    of their id, or of their text if the id is null; otherwise, text only orders rows with equal ids.
    """
    sources = sorted(weights, key=lambda source: (source is None, source))
    lane_weights = [weights[source] for source in sources]
    period = sum(lane_weights)
    if (
        block_size < 1
        or period > MAX_PERIOD
        or not all(type(w) is int and w >= 0 for w in lane_weights)
    ):
        raise ValueError(
            f"need a positive block size, and whole weights of {MAX_PERIOD} at most"
        )
    spark = documents.sparkSession
    lanes_df = checkpointed(_build_lanes(spark, sources, lane_weights))
    rows_df = _assign_rows_to_lanes(
        documents, lanes_df, sources, lit(1) if size is None else size, seed
    )

    # Compute running totals per slice of the random order, so no task processes an entire source.
    slice_key = [*_SOURCE_KEY, "slice"]
    slices_df = checkpointed(
        rows_df.groupBy(*slice_key).agg(F.sum("size").alias("slice_size"))
    )
    totals_df = slices_df.groupBy(*_SOURCE_KEY).agg(F.sum("slice_size").alias("total"))
    slice_end = F.sum("slice_size").over(
        Window.partitionBy(*_SOURCE_KEY).orderBy("slice")
    )
    slice_starts_df = slices_df.select(
        *slice_key, (slice_end - col("slice_size")).alias("slice_start")
    )
    pool_positions_df, bands_df = _pool_small_sources(totals_df, sources, exponent)
    tiebreakers = [
        f"row.{name}"
        for name in ("doc_id", "source", "text")
        if name in documents.columns
    ]
    slice_window = Window.partitionBy(*slice_key).orderBy("draw", *tiebreakers, "size")
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = rows_df.withColumn("so_far", running_total).join(
        _with_pool_positions(slice_starts_df, pool_positions_df).hint("shuffle_hash"),
        slice_key,
    )
    weighted_df = _with_weights(offsets_df, lanes_df, bands_df)

    offset = col("slice_start") + col("so_far") - col("size")
    block = when(col("weight") > 0, _int_div(offset, block_size))
    release, deadline = _scheduling_window(block, period)
    slot = _block_slot(block, period)
    source_stats_df = _with_weights(
        _with_pool_positions(totals_df, pool_positions_df), lanes_df, bands_df
    )
    end_slot = _find_mixture_end(
        source_stats_df, lanes_df, block_size, period, shortfall
    )
    return unpack_rows(
        weighted_df.select(
            "row",
            struct(
                try_divide(_effective_source_weight(), lit(period)).alias(
                    "target_share"
                ),
                block.alias("block"),
                release.alias("release"),
                deadline.alias("deadline"),
                slot.alias("slot"),
                (slot * block_size + offset % block_size).alias("position"),
                coalesce(slot < end_slot, lit(False)).alias("selected"),
            ).alias("added"),
        )
    )


def mix(
    documents: DataFrame, weights: Weights, size: Column | None = None, **options
) -> DataFrame:
    """Return the rows ``schedule_mixture`` selects, in mixture order, with only the input columns."""
    packed_df = documents.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text"),
        struct("*").alias("document"),
        (lit(1) if size is None else size).alias("size"),
    )
    scheduled_df = schedule_mixture(packed_df, weights, size=col("size"), **options)
    return scheduled_df.filter("selected").orderBy("position").select("document.*")


def _release_slot(block: Column, weight: Column, period: Column | int) -> Column:
    return _int_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: Column | int) -> Column:
    return _int_div((block + 1) * period + weight - 1, weight)


def _scheduling_window(block: Column, period: int) -> tuple[Column, Column]:
    """Derive a block's global release and deadline from its window within its lane."""
    share = col("band_weight"), col("band_period") * col("seats")
    first_slot = _release_slot(block, *share)
    last_slot = _deadline_slot(block, *share) - 1
    return _release_slot(first_slot, col("weight"), period), _deadline_slot(
        last_slot, col("weight"), period
    )


def _block_slot(block: Column, period: int) -> Column:
    def nth_slot(
        n: Column, weight: Column, slots: Column, period_length: Column | int
    ) -> Column:
        return _int_div(n, weight) * period_length + slots[(n % weight).cast("int")]

    index_in_band = block * col("seats") + col("seat")
    index_in_lane = nth_slot(
        index_in_band, col("band_weight"), col("band_slots"), col("band_period")
    )
    return nth_slot(index_in_lane, col("weight"), col("slots"), period)


def _effective_source_weight() -> Column:
    return col("weight") * col("band_weight") / (col("band_period") * col("seats"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _build_lanes(
    spark: SparkSession, sources: list[str | None], lane_weights: list[int]
) -> DataFrame:
    """Build one row per ``source`` with its ``lane`` index, ``weight`` and first-period ``slots``."""
    period = sum(lane_weights)
    lanes_json = json.dumps(
        [
            {"lane": lane, "source": source, "weight": weight, "slots": []}
            for lane, (source, weight) in enumerate(zip(sources, lane_weights))
        ]
    )
    initial_lanes = from_json(
        lit(lanes_json),
        "array<struct<lane: int, source: string, weight: int, slots: array<int>>>",
    )

    def assign_slot(lanes: Column, slot: Column) -> Column:
        released = F.filter(
            lanes,
            lambda x: (
                when(x.weight > 0, _release_slot(F.size(x.slots), x.weight, period))
                <= slot
            ),
        )
        deadlines = transform(
            released,
            lambda x: struct(
                _deadline_slot(F.size(x.slots), x.weight, period).alias("deadline"),
                x.lane.alias("lane"),
            ),
        )
        return let(
            array_min(deadlines).lane,
            lambda next_lane: transform(
                lanes,
                lambda x: x.withField(
                    "slots",
                    when(x.lane == next_lane, array_append(x.slots, slot)).otherwise(
                        x.slots
                    ),
                ),
            ),
        )

    slots = sequence(lit(0), lit(max(period - 1, 0)))
    return spark.range(1, numPartitions=1).select(
        inline(aggregate(slots, initial_lanes, assign_slot))
    )


def _assign_rows_to_lanes(
    documents: DataFrame,
    lanes_df: DataFrame,
    sources: list[str | None],
    size: Column,
    seed: int,
) -> DataFrame:
    """Assign each ``row`` a ``lane`` (-1 if none), ``member``, and random ``slice`` and ``draw``."""
    slice_bits = get_salt_bucket_count(documents.sparkSession).bit_length()

    def pack_with_sort_key(df: DataFrame, hash_input: Column) -> DataFrame:
        sort_key = xxhash64(lit(seed), hash_input)
        return df.select(
            struct("*").alias("row"),
            col("source").cast("string"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            sort_key.alias("draw"),
            shiftright(sort_key, 64 - slice_bits).alias("slice"),
        )

    doc_id = col("doc_id").cast("long")
    if "text" in documents.columns:
        # Handle null ids separately, so sizing the slices reads no text from files without them.
        null_id_df = pack_with_sort_key(documents.filter("doc_id IS NULL"), col("text"))
        rows_df = pack_with_sort_key(
            documents.filter("doc_id IS NOT NULL"), doc_id
        ).union(null_id_df)
    else:
        rows_df = pack_with_sort_key(documents, doc_id)
    default_lane = sources.index(None) if None in sources else -1
    joined_df = rows_df.join(
        broadcast(lanes_df.select("source", "lane")), "source", "left"
    )
    is_pooled = col("lane").isNull() & lit(None in sources)
    # The prefix distinguishes an empty source name from a null one.
    member = coalesce(when(is_pooled, concat(lit("="), "source")), lit(""))
    assigned_df = joined_df.withColumn("member", member).drop("source")
    return assigned_df.withColumn("lane", coalesce("lane", lit(default_lane)))


def _pool_small_sources(
    totals_df: DataFrame, sources: list[str | None], exponent: float
) -> tuple[DataFrame | None, DataFrame]:
    """Return each pooled source's ``band`` and ``seat`` (``None`` if no pool) and the band schedule.

    Band -1 is used for sources that have their own lane.
    """
    spark = totals_df.sparkSession
    default_band_df = spark.sql(
        "SELECT -1 AS band, 1L AS seats, 1 AS band_weight, 1 AS band_period, array(0) AS band_slots"
    )
    if None not in sources:
        return None, default_band_df
    mass = F.pow("total", exponent)
    members_df = totals_df.filter(col("lane") == sources.index(None)).withColumns(
        {
            "level": floor(log2(mass) * _BANDS_PER_DOUBLING),
            "piece": pmod(xxhash64("member"), lit(_POOL_RANK_BUCKETS)),
        }
    )
    # Collects only one row per band. Decimals make the sum independent of row order.
    levels = sorted(
        members_df.groupBy("level")
        .agg(count("*"), F.sum(mass.cast("decimal(38,12)")))
        .collect()
    )
    if not levels:
        return None, default_band_df
    total_mass = sum(row[2] for row in levels)
    exact_weights = [row[2] * MAX_PERIOD / total_mass for row in levels]
    band_weights = [max(1, round(weight)) for weight in exact_weights]
    # Pad bands with a weight below one with unused positions, so rounding up doesn't oversample them.
    band_sizes = [
        round(row[1] / min(weight, 1)) for row, weight in zip(levels, exact_weights)
    ]
    divisor = math.gcd(*band_weights)
    band_weights = [weight // divisor for weight in band_weights]
    band_lookup_df = create_small_df(
        spark,
        [(band, row.level, band_sizes[band]) for band, row in enumerate(levels)],
        "band int, level long, seats long",
    )
    bands_df = (
        _build_lanes(spark, [None] * len(band_weights), band_weights)
        .select(
            col("lane").alias("band"),
            col("weight").alias("band_weight"),
            lit(sum(band_weights)).alias("band_period"),
            col("slots").alias("band_slots"),
        )
        .join(broadcast(band_lookup_df.drop("level")), "band")
    )

    # Rank sources within hash buckets, so no task processes an entire band.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("level").orderBy("piece")
    ) - col("count")
    offsets_df = (
        members_df.groupBy("level", "piece").count().withColumn("first", bucket_offset)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("level", "piece").orderBy("member")) - 1
    )
    joined_df = members_df.join(offsets_df, ["level", "piece"]).join(
        broadcast(band_lookup_df), "level"
    )
    return (
        joined_df.select(
            *_SOURCE_KEY, "band", (col("first") + index_in_bucket).alias("seat")
        ),
        checkpointed(default_band_df.unionByName(bands_df)),
    )


def _with_pool_positions(
    df: DataFrame, pool_positions_df: DataFrame | None
) -> DataFrame:
    if pool_positions_df is None:
        return df.withColumns({"band": lit(-1), "seat": lit(0)})
    return df.join(pool_positions_df, _SOURCE_KEY, "left").fillna(
        {"band": -1, "seat": 0}
    )


def _with_weights(df: DataFrame, lanes_df: DataFrame, bands_df: DataFrame) -> DataFrame:
    joined_df = df.join(broadcast(lanes_df.drop("source")), "lane", "left")
    return joined_df.join(broadcast(bands_df), "band")


def _find_mixture_end(
    source_stats_df: DataFrame,
    lanes_df: DataFrame,
    block_size: int,
    period: int,
    shortfall: float | None,
) -> int:
    """Find the first slot at which the exhausted share of the total weight exceeds ``shortfall``."""
    if shortfall is None:
        return _UNBOUNDED_END
    num_blocks = _int_div(col("total") + block_size - 1, block_size)
    source_ends_df = source_stats_df.filter("weight > 0").select(
        _block_slot(num_blocks, period).alias("slot"),
        _effective_source_weight().alias("weight"),
    )
    empty_lanes_df = lanes_df.filter("weight > 0").join(
        source_stats_df.select("lane").distinct(), "lane", "anti"
    )
    exhausted_df = source_ends_df.union(
        empty_lanes_df.select(col("slots")[0], "weight")
    )
    # The window is unpartitioned, but there is only one row per source.
    shortfall_df = exhausted_df.withColumn(
        "missing", F.sum("weight").over(Window.orderBy("slot"))
    )
    end_slot = (
        shortfall_df.filter(col("missing") > shortfall * period)
        .agg(F.min("slot"))
        .first()[0]
    )
    return _UNBOUNDED_END if end_slot is None else end_slot
