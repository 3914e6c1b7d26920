"""Sandbox runs: jobs that use an isolated warehouse seeded from a data folder's tables.

The folder is never modified, so a load or rebuild can be tested on production data first.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from meterhouse.schemas import FACT, STAGING, INGESTION_STATE, TableSpec
from meterhouse.scratch import create_scratch_folder
from meterhouse.sources.inputs import INPUT_SCHEMAS, input_path
from meterhouse.sources.warehouse import Warehouse

# Sandbox runs use fixed audit timestamps so that their outputs can be compared.
SANDBOX_RUN_TIME = datetime(2024, 5, 10, 6, 0)
EARLIER_SANDBOX_RUN_TIME = datetime(2024, 4, 1, 7, 0)

_INPUT_TABLE_SPECS: Mapping[str, TableSpec] = {
    "stg_trips": STAGING,
    "ingestion_state": INGESTION_STATE,
    "legacy_fact_trips": FACT,
}


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *input_names: str
) -> Warehouse:
    """Create a scratch warehouse that references the named inputs without copying them."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    for name in input_names:
        table = warehouse.table(_INPUT_TABLE_SPECS[name])
        table.with_files(input_path(data_dir, name), INPUT_SCHEMAS[name]).publish()
    return warehouse
