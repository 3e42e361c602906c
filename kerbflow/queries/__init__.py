"""Entry points for running each job on a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new
scratch folder and never modify ``data_dir``. Where a result can be expressed in plain SQL, a
``*_SQL`` constant next to the function holds the DuckDB equivalent, and the tests compare the two.
"""

from datetime import datetime

# Reference time for lookback windows, fixed so that runs are reproducible.
REPORT_TIME = datetime(2026, 4, 5, 18)
