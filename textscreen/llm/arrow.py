"""Arrow functions over texts, in batches small enough for long texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Rows that go to a Python worker at once. Spark's default of 10,000 is meant for numbers;
#: as many texts can take a large part of an executor's memory.
ROWS = 500


def over_texts(run: Callable[[pa.Array], pa.Array], kind: str) -> Callable[..., Column]:
    """A column function that applies ``run`` to batches of a column.

    Lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` to ``ROWS`` unless
    it is lower already.
    """
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ROWS:
        conf.set(name, str(ROWS))
    return F.arrow_udf(run, kind)
