"""Storing tables whose rows are large, such as packed sets of tokens.

Spark hands rows to Python in batches of up to 64 MB, and Parquet looks at the
size of a page only every 100 rows. With rows of megabytes both take far more
memory than a task needs, on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.sources.tables import materialize

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_OFTEN = {"parquet.page.size.row.check.min": "2", "parquet.page.size.row.check.max": "100",
          "parquet.block.size.row.check.min": "2", "parquet.block.size": str(32 << 20)}


def materialize_wide(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` like ``materialize``, in small batches, pages and row groups."""
    settings = df.sparkSession.conf
    before = settings.get(_BATCH_SETTING)
    settings.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        return materialize(df, label, **_OFTEN)
    finally:
        settings.set(_BATCH_SETTING, before)
