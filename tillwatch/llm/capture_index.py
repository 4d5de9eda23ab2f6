"""A global web capture index, sorted by URL key and time to keep each page's history contiguous."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json

from tillwatch.functions.sql import with_columns, literal, alias_columns
from tillwatch.llm.external_merge import RUN_LINES, merge_sort
from tillwatch.llm.warc import RECORD_SCHEMA
from tillwatch.sources.scratch import materialize

_METADATA_FIELDS = [name for name in RECORD_SCHEMA.names if name != "payload"]
# Scheme, credentials and "www." are skipped. The groups are host, port, path and query.
_URL_PATTERN = literal(
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)(:\d*)?(/[^?#]*)?"
    r"(?:\?([^#]*))?(?:#|$)"
)


def url_key(url: str) -> str:
    """Return SQL that normalizes a URL to a SURT-style key, such as ``org,example)/path?a=1&b=2``.

    Lowercases the URL, sorts its query parameters and strips the scheme, credentials, ``www.``,
    default port and fragment. Host labels are reversed so that a site's subdomains sort together.
    """
    normalized_url = (
        f"regexp_replace(lower(coalesce({url}, '')), '[\\\\x00-\\\\x20]', '%20')"
    )
    host, port, path, query = (
        f"regexp_extract({normalized_url}, {_URL_PATTERN}, {n})" for n in range(1, 5)
    )
    return f"""concat(
        array_join(reverse(split({host}, '[.]')), ','),
        IF({port} IN (':', ':80', ':443'), '', {port}),
        ')/', substring({path}, 2),
        IF({query} = '', '', '?' || array_join(sort_array(split({query}, '&')), '&')))"""


def index_captures(
    records_df: DataFrame, n_ranges: int | None = None, run_lines: int = RUN_LINES
) -> DataFrame:
    """Build one sorted index from the ``warc.read_archives`` records of any number of crawls.

    The result has all record columns except ``payload``, plus ``url_key`` and the CDXJ ``line``.
    ``position`` is the zero-based global row number, and ``visit`` is the one-based capture number
    within each key. The sort is split into ``n_ranges`` range merges, by default one per shuffle
    partition; the captures of a hot URL span multiple ranges.

    Captures with the same key and second are ordered by the rest of their line, and duplicate
    rows are preserved. A null URL or date is treated as empty. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = records_df.sparkSession
    metadata_json = f"to_json(struct({', '.join(_METADATA_FIELDS)}))"
    timestamp = "regexp_replace(coalesce(date, ''), '[^0-9]', '')"
    lines_df = records_df.selectExpr(
        f"concat_ws(' ', {url_key('url')}, {timestamp}, {metadata_json}) AS line"
    )
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = merge_sort(materialize(lines_df), n_ranges, run_lines)
    sorted_df = materialize(
        with_columns(sorted_df, url_key="substring_index(line, ' ', 1)")
    )

    key_start_position = "min(place) OVER (PARTITION BY range, url_key)"
    record = from_json(
        expr("split(line, ' ', 3)[2]"), records_df.select(_METADATA_FIELDS).schema
    )
    return (
        sorted_df.join(broadcast(_compute_range_start_state(sorted_df)), "range")
        .withColumn("record", record)
        .selectExpr(
            "base + place AS position",
            "url_key",
            f"IF(url_key = open_key, open_visits, 0) + place - {key_start_position} + 1 AS visit",
            "record.*",
            "line",
        )
    )


def _compute_range_start_state(sorted_df: DataFrame) -> DataFrame:
    """Return one row per range with the state carried over from all preceding ranges.

    ``base`` is their total row count, ``open_key`` is their last URL key, and ``open_visits`` is
    that key's running capture count.
    """
    key_counts_df = sorted_df.groupBy("range", "url_key").agg(
        *alias_columns(n="count(*)")
    )
    range_stats_df = key_counts_df.groupBy("range").agg(
        *alias_columns(size="sum(n)", last="max(struct(url_key, n))")
    )
    start_states = []
    offset = 0
    prev_key = None
    prev_visits = 0
    for range_id, size, (key, visits) in sorted(range_stats_df.collect()):
        start_states.append(
            dict(
                range=range_id, base=offset, open_key=prev_key, open_visits=prev_visits
            )
        )
        offset, prev_key, prev_visits = (
            offset + size,
            key,
            visits + prev_visits * (key == prev_key),
        )
    schema = pa.schema(
        dict(
            range=pa.int32(),
            base=pa.int64(),
            open_key=pa.string(),
            open_visits=pa.int64(),
        )
    )
    return sorted_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(start_states, schema)
    )
