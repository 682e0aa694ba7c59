"""Derive dimension rows from extracts, band headers and the region lookup."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnotnull, lit, struct

from waitmart.functions.bands import Band
from waitmart.operators.repeats import get_first_row_per_key
from waitmart.rules import BREACH_WEEKS, UNKNOWN_COMMISSIONER
from waitmart.session import create_small_df
from waitmart.sources.schemas import STAR_TABLES


@dataclass(frozen=True)
class Dimension:
    """A dimension table populated from the extracts.

    ``fields`` maps its columns, code first and name second, to extract fields. A row with a null
    name produces no member, unless ``placeholder`` provides a default name.
    """

    table: str
    fields: Mapping[str, str]
    placeholder: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    def member(self) -> Column:
        """Return an extract row's member attributes as an array, in dimension column order."""
        code, name, *parents = self.fields.values()
        return array(code, coalesce(name, lit(self.placeholder)), *parents)

    def rows_among(self, members: DataFrame) -> DataFrame:
        """Select this dimension's rows from ``find_new_members``, unpacked into its columns."""
        columns = (
            col("member")[index].alias(name) for index, name in enumerate(self.fields)
        )
        return members.filter(col("table") == self.table).select(*columns)


PROVIDERS = Dimension(
    "dim_providers",
    {
        "provider_code": "provider_org_code",
        "provider_name": "provider_org_name",
        "provider_parent_code": "provider_parent_org_code",
        "provider_parent_name": "provider_parent_name",
    },
)
COMMISSIONERS = Dimension(
    "dim_commissioners",
    {
        "commissioner_code": "commissioner_org_code",
        "commissioner_name": "commissioner_org_name",
        "commissioner_parent_code": "commissioner_parent_org_code",
        "commissioner_parent_name": "commissioner_parent_name",
    },
    placeholder=UNKNOWN_COMMISSIONER,
)
TREATMENT_FUNCTIONS = Dimension(
    "dim_treatment_functions",
    {
        "treatment_function_code": "treatment_function_code",
        "treatment_function_name": "treatment_function_name",
    },
)
EXTRACT_DIMENSIONS = (PROVIDERS, COMMISSIONERS, TREATMENT_FUNCTIONS)


def find_new_members(
    df: DataFrame,
    existing_dims: Sequence[tuple[Dimension, DataFrame]],
    file_order_col: str,
    source_col: str,
) -> DataFrame:
    """Find the codes missing from each existing dimension table, in a single pass over ``df``.

    Each result has its ``table``, plus ``source_col`` and ``member`` from the code's first row.
    """
    member_structs = array(
        *(
            struct(
                lit(dimension.table).alias("table"), dimension.member().alias("member")
            )
            for dimension, _ in existing_dims
        )
    )
    members = df.select("*", inline(member_structs)).withColumn(
        "code", col("member")[0]
    )
    valid_members = members.filter(isnotnull("code") & isnotnull(col("member")[1]))
    deduplicated = get_first_row_per_key(
        valid_members,
        ["table", "code"],
        [file_order_col, "row_id"],
        ["member", source_col],
    )
    existing_keys = reduce(
        DataFrame.union,
        (
            dim_df.select(lit(dimension.table), dimension.key).toDF("table", "code")
            for dimension, dim_df in existing_dims
        ),
    )
    return deduplicated.join(existing_keys, ["table", "code"], "left_anti")


def build_band_dimension(spark: SparkSession, bands: list[Band]) -> DataFrame:
    """Build ``dim_weeks_bands`` from the parseable bands, numbered from 1 in header order."""
    valid_bands = (band for band in bands if band.lower is not None)
    rows = [
        (band_id, band.label, band.lower, band.upper, band.lower >= BREACH_WEEKS)
        for band_id, band in enumerate(valid_bands, start=1)
    ]
    return create_small_df(spark, rows, STAR_TABLES["dim_weeks_bands"])


def band_ids(bands: DataFrame) -> DataFrame:
    """Return the lowest id for each label, so that duplicate labels cannot double-count cells."""
    return bands.groupBy("band_label").agg(F.min("band_id").alias("band_id"))


def build_region_dimensions(lookup: DataFrame) -> dict[str, DataFrame]:
    """Build ``dim_regions`` and ``dim_icb_region_map`` from a lookup with one row per locality.

    Rows missing a care board or a region are dropped, so every board maps to a region. Conflicts
    are resolved by keeping the first row by ``object_id``.
    """
    complete_rows = lookup.dropna(
        subset=["icb_code", "icb_name", "region_code", "region_name"]
    )
    order_by = ["object_id"]
    return {
        "dim_regions": get_first_row_per_key(
            complete_rows, ["region_code"], order_by, ["region_name"]
        ),
        "dim_icb_region_map": get_first_row_per_key(
            complete_rows, ["icb_code"], order_by, ["icb_name", "region_code"]
        ),
    }
