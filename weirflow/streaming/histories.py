"""Track each plant's most recent records in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from weirflow.functions.expressions import derive, quoted

# A task flushes its buffer of trimmed records once it exceeds this many rows.
_MAX_BUFFERED_ROWS = 50_000


def track_recent_histories(
    records_df: DataFrame, measurements: Sequence[str], history_size: int
) -> DataFrame:
    """Turn a stream of parsed records into one that emits the history of each plant present in a micro-batch.

    A history covers the plant's latest ``history_size`` distinct timestamps, keeping the record with the lowest ``id``
    for each. Every task trims its own records this way before the shuffle, so a hot plant cannot overload one task.
    Only histories that changed are written to the state store.
    """

    def get_latest_records(pdfs: Iterable[pd.DataFrame]) -> pd.DataFrame:
        deduplicated_pdf = (
            pd.concat(pdfs)
            .sort_values(["ts", "id"])
            .drop_duplicates(["plant_id", "ts"])
        )
        return (
            deduplicated_pdf.groupby("plant_id")
            .tail(history_size)
            .reset_index(drop=True)
        )

    def trim_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for pdf in pdfs:
            buffer = [get_latest_records([*buffer, pdf])]
            if len(buffer[0]) > _MAX_BUFFERED_ROWS:
                yield buffer.pop()
        yield from buffer

    def update_history(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        history = previous = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        for pdf in pdfs:
            history = [get_latest_records([*history, pdf])]
        if not (previous and previous[0].equals(history[0])):
            state.update(
                (pa.ipc.serialize_pandas(history[0], nthreads=1).to_pybytes(),)
            )
        yield from history

    # Pass timestamps as epoch microseconds to avoid time zone ambiguity.
    measurement_exprs = (
        f"double({quoted(name)}) AS {quoted(name)}" for name in measurements
    )
    input_df = records_df.selectExpr(
        "plant_id", "unix_micros(ts) AS ts", "id", *measurement_exprs
    )
    by_plant = input_df.mapInPandas(trim_partition, input_df.schema).groupBy("plant_id")
    histories_df = by_plant.applyInPandasWithState(
        update_history,
        input_df.schema,
        "rows BINARY",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return derive(histories_df, ts="timestamp_micros(ts)")
