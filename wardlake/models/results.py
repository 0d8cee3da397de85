"""Persist model predictions together with their evaluation report."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.sources.store import Store
from wardlake.tables import Table

log = logging.getLogger(__name__)


def warn_if_untrained(n_examples: int, split_at: datetime) -> None:
    """Log a warning if the training set is empty, since the model still produces output in that case."""
    if not n_examples:
        log.warning(
            "Nothing to learn from before %s, so the results mean nothing. Choose a later split.",
            split_at,
        )


def save_with_report(
    predictions: DataFrame,
    table: Table,
    build_report: Callable[[DataFrame], DataFrame],
    report_table: Table,
    output: str | None,
) -> DataFrame:
    """Write the predictions and the small summary from ``build_report`` to the ``output`` store in one batch.

    Logs the report and returns the predictions read back from the store.
    """
    store = Store.at_or_new(predictions.sparkSession, output, table.name)
    with store.batch() as batch:
        batch.replace(report_table, build_report(batch.replace(table, predictions)))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s in %s: %s",
            report_table.name,
            store.path,
            store.read(report_table).collect(),
        )
    return store.read(table)
