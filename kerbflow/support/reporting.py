"""Logging of operational job reports, such as the number of rows loaded."""

import logging

from pyspark.sql import DataFrame

# Just above WARNING, so that reports are emitted even when logging is not configured.
REPORT_LOG_LEVEL = logging.WARNING + 1
logging.addLevelName(REPORT_LOG_LEVEL, "REPORT")

log = logging.getLogger("kerbflow.reports")


def log_report_line(title: str, **metrics: object) -> None:
    """Log one report line, with ``metrics`` formatted as ``name=value`` pairs."""
    formatted_metrics = ", ".join(
        f"{name}={value!r}" for name, value in metrics.items()
    )
    log.log(REPORT_LOG_LEVEL, "%s: %s", title, formatted_metrics)


def report(title: str, df: DataFrame) -> None:
    """Log one line for every row, fetching the rows to the driver one partition at a time."""
    for row in df.toLocalIterator(prefetchPartitions=True):
        log_report_line(title, **row.asDict())
