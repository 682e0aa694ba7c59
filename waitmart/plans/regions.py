"""Region dimension reload. The lookup is small and rarely changes, so it gets a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from waitmart.operators.dimensions import build_region_dimensions
from waitmart.operators.joins import materialize_and_broadcast_if_small
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.plans.quality import region_match_coverage, unmatched_parent_sample
from waitmart.sources.landing import CsvDialect, read_landed, read_lookup_file
from waitmart.sources.warehouse import Warehouse


def reload_lookup_file(
    spark: SparkSession,
    lookup_file: str,
    warehouse: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Reload the region dimensions from a lookup CSV file; see ``reload_regions``."""
    lookup = read_lookup_file(spark, lookup_file, dialect)
    return reload_regions(Warehouse(spark, warehouse), lookup)


def reload_regions(warehouse: Warehouse, lookup: DataFrame) -> DataFrame:
    """Overwrite both region tables together and return each care board's region and provider count.

    Also writes ``region_match_coverage`` and ``unmatched_parent_sample`` to the warehouse to report
    the new mapping's coverage, because some providers keep an outdated code after boards merge.
    """
    warehouse.create_missing_tables()
    warehouse.replace(**build_region_dimensions(lookup))
    warehouse.replace(
        region_match_coverage=region_match_coverage(warehouse.spark, warehouse),
        unmatched_parent_sample=unmatched_parent_sample(warehouse.spark, warehouse),
    )
    warehouse.publish()

    provider_counts = (
        warehouse.read("dim_providers")
        .groupBy(col("provider_parent_code").alias("icb_code"))
        .agg(count("*").alias("provider_count"))
    )
    return (
        warehouse.read("dim_icb_region_map")
        .join(warehouse.lookup("dim_regions"), "region_code")
        .join(provider_counts, "icb_code", "left")
        .select("icb_code", "icb_name", "region_code", "region_name", "provider_count")
        .fillna({"provider_count": 0})
    )


def region_reload_impact(
    spark: SparkSession, source: str, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Return the providers whose region would change if the lookup in ``source`` were loaded.

    Each row includes the provider's patient count for the latest month.
    """
    mart = open_mart(spark, warehouse or source)
    join_key = "provider_parent_code"
    old_map = mart.parent_regions.withColumnRenamed("region_code", "old_region_code")
    new_map = build_region_dimensions(read_landed(spark, source, "region_lookup"))[
        "dim_icb_region_map"
    ]
    new_map = new_map.withColumnsRenamed(
        {"icb_code": join_key, "region_code": "new_region_code"}
    )
    patient_counts = (
        mart.facts.filter(mart.is_latest)
        .groupBy("provider_code")
        .agg(F.sum("patient_count").alias("latest_patients"))
    )

    old_region = col("old_region_code")
    new_region = col("new_region_code")
    change = (
        when(old_region.isNull(), "gained")
        .when(new_region.isNull(), "lost")
        .otherwise("moved")
    )
    return (
        mart.providers.join(old_map, join_key, "left")
        .join(materialize_and_broadcast_if_small(new_map), join_key, "left")
        .filter(~old_region.eqNullSafe(new_region))
        .join(patient_counts, "provider_code", "left")
        .select(
            "provider_code",
            join_key,
            old_region,
            new_region,
            change.alias("change_type"),
            "latest_patients",
        )
        .fillna({"latest_patients": 0})
    )
