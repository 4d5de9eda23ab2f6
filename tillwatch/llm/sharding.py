"""Shard assignment using a Maglev consistent hashing lookup table.

Follows Eisenbud et al., "Maglev" (NSDI 2016). Slot counts differ by at most one between shards,
and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, posexplode

from tillwatch.functions.sql import with_columns

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so its size is capped: about 16 MB at this many slots.
MAX_SLOTS = 1 << 20


def build_maglev_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot, assigning shards their preferred free slots round-robin.

    ``slots`` must be prime, and should be at least 100 times the number of shards.
    """
    shards = sorted(set(shards))
    if not 1 < slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime up to {MAX_SLOTS}, not {slots}")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"Between 1 and {slots} shards are needed, not {len(shards)}")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle([(shard, _slot_permutation(shard, slots)) for shard in shards])
    for shard, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the result of :func:`build_maglev_table` as a DataFrame of ``slot`` and ``shard``."""
    slot_to_shard = from_json(lit(str(build_maglev_table(shards, slots))), "array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key_col: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, using one broadcast join and no shuffle.

    Only ``key_col`` is read, so text length and nulls in other columns have no effect. Rows with
    equal keys share a shard, as do all rows with a null key. Empty input gives empty output.
    Existing ``slot`` and ``shard`` columns are replaced; all others are kept.
    """
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, slots))
    hashed_df = with_columns(
        df, slot=f"CAST(pmod(xxhash64(`{key_col}`), {slots}) AS int)"
    ).drop("shard")
    return hashed_df.join(
        lookup_df, hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned into ``shard=<n>`` folders; Spark splits large shards across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. As ``slots`` is prime, any stride visits each once."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    offset = seed % slots
    stride = seed // slots % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
