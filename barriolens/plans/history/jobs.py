"""Jobs that process ``listing_sightings`` in event-time order, including late-arriving records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barriolens.functions.dates import Period
from barriolens.operators import history
from barriolens.plans.defaults import REPORT_DATE
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output


def listing_changes(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Detect new, changed and withdrawn listings between the last two periods."""
    sightings_df = read_table(spark, data_dir, "listing_sightings")
    return history.listing_changes(sightings_df, Period.days_before(as_of, days))


def price_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's price changes, with the previous price and percentage change.

    Late-arriving sightings can alter earlier changes, so each run overwrites the table instead of appending to it.
    """
    tables = Workspace(spark, data_dir, output_dir)
    tables.publish(
        Output(
            "price_history", history.price_history(tables.table("listing_sightings"))
        )
    )
    return tables.read("price_history")


def status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's status history as validity intervals."""
    tables = Workspace(spark, data_dir, output_dir)
    tables.publish(
        Output(
            "status_history", history.status_history(tables.table("listing_sightings"))
        )
    )
    return tables.read("status_history")
