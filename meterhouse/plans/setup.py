"""Table creation and schema evolution for the warehouse."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.schemas import FACT, WAREHOUSE_TABLES
from meterhouse.sources.table import Table
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> list[str]:
    """Create any missing warehouse tables as empty tables and return their names."""
    missing = [
        table for table in map(warehouse.table, WAREHOUSE_TABLES) if not table.exists
    ]
    for table in missing:
        table.publish()
        logger.info("created %s", table.spec.name)
    return [table.spec.name for table in missing]


def evolve_fact_schema(warehouse: Warehouse) -> Table:
    """Add any derived columns missing from an older fact schema, without rewriting rows."""
    fact = warehouse.table(FACT)
    evolved = fact.with_columns(FACT.columns)
    return fact if evolved.columns == fact.columns else evolved.publish()


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each existing table, with its type and the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', '{dtype}', {name in table.spec.key}"
            for name, dtype in table.columns.items()
        )
        count_df = table.read().selectExpr("count(*) AS row_count")
        return count_df.selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, data_type, is_key)",
            "row_count",
        )

    tables = map(warehouse.table, WAREHOUSE_TABLES)
    return reduce(
        DataFrame.union, (describe_table(table) for table in tables if table.exists)
    )
