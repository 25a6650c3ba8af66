"""Build cleaned copies of the ledgers for forecasting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockcast.functions.formulas import with_columns
from stockcast.operators.repairs import classify_postings
from stockcast.plans.working_copy import WorkingCopy
from stockcast.schemas import LEDGER_SCHEMA, LEDGERS
from stockcast.session import run_concurrently
from stockcast.sources.tables import Table
from stockcast.sources.warehouse import Warehouse


def ledger_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Correct mistyped item IDs, quarantine incomplete, unknown-item and duplicate postings, and return each outcome.

    The cleaned ledgers are written to the working copy, so ``WorkingCopy(spark, data_dir, work_dir).books`` can be
    passed to other jobs. Alongside them, the ``quarantine`` table holds the rejected rows unchanged, and
    ``corrections`` holds the original ID of each corrected row. A rerun overwrites all five tables.
    """
    source = Warehouse(spark, data_dir)
    working_copy = WorkingCopy(spark, data_dir, work_dir)
    classified = classify_postings(source.postings, source.item_master)
    is_clean = col("outcome").isin("kept", "corrected")
    clean = with_columns(classified.filter(is_clean), item_id="clean_item_id")
    rejected = classified.filter(~is_clean)
    corrected = classified.filter("outcome = 'corrected'").select(
        "ledger", "seq", "item_id", "outcome"
    )
    quarantine = Table(working_copy.path / "quarantine", rejected.schema)
    corrections = Table(working_copy.path / "corrections", corrected.schema)
    outputs = [
        (
            working_copy.books.table(name),
            clean.filter(col("ledger") == name).select(*LEDGER_SCHEMA.names),
        )
        for name in LEDGERS
    ]
    outputs += [(quarantine, rejected), (corrections, corrected)]
    run_concurrently(spark, *(partial(table.replace, df) for table, df in outputs))

    accepted = working_copy.books.postings.withColumnRenamed("item_id", "clean_item_id")
    accepted = accepted.join(corrections.read(), ["ledger", "seq"], "left")
    accepted = with_columns(
        accepted,
        item_id="coalesce(item_id, clean_item_id)",
        outcome="coalesce(outcome, 'kept')",
    )
    columns = [
        "ledger",
        "seq",
        "item_id",
        "clean_item_id",
        "txn_date",
        "qty",
        "outcome",
    ]
    return accepted.select(*columns).union(quarantine.read().select(*columns))
