"""Track each user's last known position in Spark's state store.

Tasks first pre-aggregate to one row per user, so a hot key such as a pooled account sends only a
few rows to the stateful operator. That operator only emits the previous position and stores the
new one. The transactions bypass it and are compared by batch operators that handle skew.

Spark calls Python once per state key per batch, which costs far more than updating a position.
Users are therefore hashed into buckets, and each call processes a whole bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.money import to_cents, from_cents
from tillwatch.functions.sql import with_columns
from tillwatch.schemas import to_ddl

# A user's position is their last row when sorted by these columns, ascending with nulls first.
POSITION_COLUMNS = (
    "transaction_timestamp",
    "ingested_at",
    "transaction_id",
    "location_city",
    "amount",
    "source",
)
# Changing this breaks existing checkpoints: a resumed stream would hash users to other buckets.
_NUM_STATE_BUCKETS = 1024

_TIMESTAMP_COLUMNS = POSITION_COLUMNS[:2]
_COLUMNS = ("user_id", *POSITION_COLUMNS)
_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if name in (*_TIMESTAMP_COLUMNS, "amount") else pa.string())
    for name in _COLUMNS
)
# Pass numbers as strings, because pandas casts integer columns with nulls to lossy floats.
_ARROW_STRING_SCHEMA = pa.schema((name, pa.string()) for name in _COLUMNS)


def get_previous_positions(rows: DataFrame) -> DataFrame:
    """Return a stream of the pre-batch position, if any, of each user in a micro-batch."""
    numeric_exprs = {
        **{name: f"unix_micros({name})" for name in _TIMESTAMP_COLUMNS},
        "amount": to_cents("amount"),
    }
    encoded_df = with_columns(rows, **numeric_exprs).select(*_COLUMNS)
    string_exprs = (f"string({name}) AS {name}" for name in _COLUMNS)
    previous_df = (
        encoded_df.mapInArrow(
            lambda batches: map(_get_latest_per_user, batches), encoded_df.schema
        )
        .selectExpr(
            f"pmod(xxhash64(user_id), {_NUM_STATE_BUCKETS}) AS user_group",
            *string_exprs,
        )
        .groupBy("user_group")
        .applyInPandasWithState(
            _update_position_state,
            to_ddl(dict.fromkeys(_COLUMNS, "string")),
            "positions binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    timestamp_exprs = {
        name: f"timestamp_micros(bigint({name}))" for name in _TIMESTAMP_COLUMNS
    }
    return with_columns(
        previous_df, **timestamp_exprs, amount=from_cents("bigint(amount)")
    )


def _get_latest_per_user(rows: pa.RecordBatch) -> pa.RecordBatch:
    sorted_indices = pc.sort_indices(
        rows, [(name, "descending") for name in POSITION_COLUMNS]
    )
    user_codes = pc.dictionary_encode(rows["user_id"]).indices.take(sorted_indices)
    return rows.take(sorted_indices.take(np.unique(user_codes, return_index=True)[1]))


def _merge_latest_positions(*parts: pa.RecordBatch) -> pa.RecordBatch:
    (rows,) = pa.Table.from_batches(parts).combine_chunks().to_batches()
    return _get_latest_per_user(rows)


def _update_position_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    def get_latest_in_chunk(chunk: pd.DataFrame) -> pa.RecordBatch:
        columns = [
            pa.array(chunk[field.name], pa.string()).cast(field.type)
            for field in _ARROW_SCHEMA
        ]
        return _get_latest_per_user(pa.record_batch(columns, schema=_ARROW_SCHEMA))

    positions = reduce(_merge_latest_positions, map(get_latest_in_chunk, chunks))
    if state.exists:
        stored_positions = pa.ipc.read_record_batch(
            pa.py_buffer(state.get[0]), _ARROW_SCHEMA
        )
        previous_positions = stored_positions.filter(
            pc.is_in(stored_positions["user_id"], positions["user_id"])
        )
        positions = _merge_latest_positions(stored_positions, positions)
        yield pa.table(previous_positions).cast(_ARROW_STRING_SCHEMA).to_pandas(
            use_threads=False
        )
    state.update((positions.serialize().to_pybytes(),))


# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
