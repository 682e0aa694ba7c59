"""End-to-end monthly pipeline, from landed files to regional metrics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waitmart.plans.breakdowns import region_breach_trend
from waitmart.plans.loading import load_new_months
from waitmart.plans.mart import Mart
from waitmart.plans.quality import profile_facts, write_checks
from waitmart.plans.regions import reload_regions
from waitmart.session import run_concurrently
from waitmart.settings import Settings
from waitmart.sources.extracts import CsvExtracts
from waitmart.sources.landing import read_lookup_file
from waitmart.sources.scratch import staging
from waitmart.sources.store import TableStore
from waitmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load new months, reload regions, run quality checks, and return the monthly trend by region.

    Check findings and the returned ``region_breach_trend`` are written to ``settings.output``.
    Failed checks are logged but do not fail the run. The pipeline and each step are idempotent.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    files = load_new_months(
        warehouse, CsvExtracts(spark, settings.raw_folder, settings.dialect)
    )
    for file in files.filter("status IN ('unreadable', 'repeated')").collect():
        log.warning("%s was not loaded: its month is %s", file.file_name, file.status)
    reload_regions(
        warehouse, read_lookup_file(spark, settings.lookup_file, settings.dialect)
    )

    mart = Mart(warehouse)
    store = TableStore(spark, settings.output)
    with staging(spark) as stage:
        profile = profile_facts(mart, stage)
        trend = region_breach_trend(spark, mart.with_totals(profile.totals))
        run_concurrently(
            spark,
            [
                partial(write_checks, mart, store, profile=profile),
                partial(store.replace, region_breach_trend=trend),
            ],
        )
    store.publish()
    for check in store.read("check_results").filter("NOT passed").collect():
        log.warning("check %s has %d findings", check.check_name, check.findings)
    return store.read("region_breach_trend")
