"""Track the latest value per key in a stream, with cost proportional to batch size rather than history."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bucket adjacent keys into one state entry to amortize the overhead of each Python call.
_KEY_BITS_PER_ENTRY = 8

_STATE_FIELDS = {
    "key": "long",
    "time": "long",
    "serial": "long",
    "label": "string",
    "amount": "double",
}
_READING_DTYPE = np.dtype(
    {
        "names": [*_STATE_FIELDS, "is_new"],
        "formats": ["i8", "i8", "i8", object, "f8", bool],
    }
)
_DELTA_FIELDS = {
    "label": "string",
    "exponent": "int",
    "n_rows": "long",
    "units": "long",
}


def pre_deduplicate(
    stream: DataFrame, key: str, version: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``version`` per integer ``key`` within each Arrow batch.

    Stateful operators shuffle without map-side aggregation, so this prevents a hot key from skewing a task.
    """
    return stream.mapInArrow(partial(_deduplicate_batches, key, version), stream.schema)


def compute_amount_deltas(readings: DataFrame) -> DataFrame:
    """Compute each micro-batch's deltas to the per-label count and sum of every key's latest amount.

    ``readings`` must have five columns: an integer key, two integers that order its versions, a string
    label and a finite or null amount. Each delta has ``n_rows`` of 1 or -1 and a signed amount of
    ``units * 2 ** exponent``. Units are integers, so retractions cancel exactly, with no rounding error.
    """
    readings = pre_deduplicate(readings.toDF(*_STATE_FIELDS), "key", ["time", "serial"])
    state_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _STATE_FIELDS.items()
    )
    grouped = readings.withColumn(
        "entry", F.shiftright("key", _KEY_BITS_PER_ENTRY)
    ).groupBy("entry")
    output_schema = ", ".join(map(" ".join, _DELTA_FIELDS.items()))
    return grouped.applyInPandasWithState(
        _update_state, output_schema, state_schema, "update", "NoTimeout"
    )


def _deduplicate_batches(
    key: str, version: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        newest_first = batch.sort_by([(name, "descending") for name in (key, *version)])
        yield newest_first.take(
            np.unique(newest_first[key].to_numpy(), return_index=True)[1]
        )


def _update_state(
    _entry: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = latest = _to_readings_array(
        state.get if state.exists else [[]] * len(_STATE_FIELDS), is_new=False
    )
    for batch in batches:
        combined = np.concatenate(
            [
                latest,
                _to_readings_array(
                    [batch[name] for name in _STATE_FIELDS], is_new=True
                ),
            ]
        )
        # Stored readings win ties, so a duplicate is a no-op.
        newest_first = combined[
            np.lexsort([~combined["is_new"], combined["serial"], combined["time"]])[
                ::-1
            ]
        ]
        latest = newest_first[np.unique(newest_first["key"], return_index=True)[1]]

    upserted = latest[latest["is_new"]]
    if len(upserted):
        state.update(tuple(latest[name].tolist() for name in _STATE_FIELDS))
        yield _aggregate_deltas(
            np.concatenate(
                [upserted, previous[np.isin(previous["key"], upserted["key"])]]
            )
        )


def _to_readings_array(columns: Sequence[Sequence], is_new: bool) -> np.ndarray:
    readings = np.empty(len(columns[0]), _READING_DTYPE)
    for name, values in zip(_READING_DTYPE.names, [*columns, is_new], strict=True):
        readings[name] = values
    return readings


def _aggregate_deltas(readings: np.ndarray) -> pd.DataFrame:
    """Return additions for new readings and retractions for superseded ones, skipping null amounts."""
    non_null = readings[~np.isnan(readings["amount"])]
    signs = np.where(non_null["is_new"], 1, -1)
    mantissa_bits = sys.float_info.mant_dig
    mantissas, exponents = np.frexp(non_null["amount"])
    units = signs * np.ldexp(mantissas, mantissa_bits).astype(np.int64)
    return pd.DataFrame(
        dict(
            zip(
                _DELTA_FIELDS,
                [non_null["label"], exponents - mantissa_bits, signs, units],
                strict=True,
            )
        )
    )
