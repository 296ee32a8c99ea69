"""Helpers for the shared keyword alert table, which the batch scan and the stream deduplicate against and append to."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators.alerts import KEYWORD_ALERT_KEY
from barriolens.operators.joins import checkpoint_and_check_size, filter_new_rows
from barriolens.operators.merging import assign_new_ids
from barriolens.runtime import checkpoint, run_concurrently
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output

NEW_ALERT_COLUMNS = ("keyword", "property_id", "source_name", "status")


def create_keyword_alerts(
    workspace: Workspace, matches: DataFrame, origin: str, run_at: datetime
) -> tuple[DataFrame, list[Output]]:
    """Return new alerts for ``keyword`` matches that have no existing alert, and the outputs that persist them."""
    alert_table = KeyedTable(workspace, "monitoring_alerts", KEYWORD_ALERT_KEY)
    pairs, is_small = checkpoint_and_check_size(
        matches.selectExpr("keyword", "id AS property_id", "source_name")
    )
    existing_alerts, max_id = run_concurrently(
        workspace.spark, [partial(alert_table.lookup, pairs), alert_table.highest_id]
    )
    with_ids = assign_new_ids(
        filter_new_rows(pairs, existing_alerts, KEYWORD_ALERT_KEY),
        max_id,
        KEYWORD_ALERT_KEY,
        is_small,
    )
    new_alerts = checkpoint(with_ids).withColumns(
        {
            "status": F.lit("new"),
            "notes": F.lit(None).cast("string"),
            "created_at": moment(run_at),
        }
    )
    origins = new_alerts.select("id", F.lit(origin).alias("origin"))
    return new_alerts, [
        alert_table.changed(new_alerts),
        workspace.appended("alert_origins", origins),
    ]


def read_alerts_with_origin(workspace: Workspace) -> DataFrame:
    """Read all keyword alerts with their ``origin``, defaulting to 'stored' for alerts not created by these jobs."""
    alerts = workspace.table_or_empty("monitoring_alerts")
    origins = workspace.table_or_empty("alert_origins")
    return alerts.join(origins, "id", "left").fillna("stored", ["origin"])
