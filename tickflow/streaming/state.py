"""The only state that signals need: each symbol's previous statistic.

Spark's own streaming aggregations roll summaries up into closed periods, with
partial sums before the shuffle. What is left for custom state is one number for
each symbol, so the rows it handles are periods, not messages.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DoubleType, StructField, StructType


def with_previous_in_state(periods: DataFrame, order_col: str) -> DataFrame:
    """Add ``prev_statistic`` to a stream of closed periods: 0.0 for a symbol's first one.

    A symbol's periods must arrive in order across micro-batches; within one they
    are sorted by ``order_col``. The state is checkpointed with the query, so a
    restarted job goes on without a second warm-up.
    """
    def function(key, frames, state):
        rows = pd.concat(list(frames)).sort_values(order_col)
        known = [state.get[0] if state.exists else 0.0, *rows["statistic"]]
        state.update((float(known[-1]),))
        yield rows.assign(prev_statistic=known[:-1])

    schema = StructType([*periods.schema.fields, StructField("prev_statistic", DoubleType())])
    return periods.groupBy("symbol").applyInPandasWithState(
        function, schema, "statistic double", "append", GroupStateTimeout.NoTimeout)
