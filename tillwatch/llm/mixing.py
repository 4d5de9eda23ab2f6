"""Mix sources to target weights using Poisson resampling in pure SQL.

A source of size ``s`` with target share ``w`` in a mix of size ``T`` is repeated at the rate
``w * T / s``. Each document's copy count is a Poisson sample with that mean, derived from the
document's hash. Every step is deterministic, so a retried task produces exactly the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, let, literal, alias_columns
from tillwatch.llm.columns import join_as_struct, unique_column_name
from tillwatch.sources.scratch import materialize

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 16


def repetition_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Return the ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    Shares are proportional to ``weights``, where missing sources have weight zero, or to
    ``size ** (1 / temperature)`` if no weights are given. ``size`` is a SQL expression, such as a
    token count, and the mix is ``epochs`` times as large as the input. Sources of size zero cannot
    contribute, so their share is zero.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if weights is None:
        weight_expr = f"pow(size, {literal(1 / temperature)})"
    elif weights and all(0 <= value < math.inf for value in weights.values()):
        cases = (
            f"WHEN source <=> {literal(s)} THEN {float(w)!r}D"
            for s, w in weights.items()
        )
        weight_expr = f"CASE {' '.join(cases)} ELSE 0D END"
    else:
        raise ValueError("weights must name a source, and be finite and not negative")
    sizes_df = docs_df.groupBy("source").agg(
        *alias_columns(size=f"coalesce(sum({size}), 0)")
    )
    sources_df = materialize(
        with_columns(sizes_df, weight=f"IF(size > 0, {weight_expr}, 0D)")
    )
    total_size, total_weight = sources_df.selectExpr("sum(size)", "sum(weight)").first()
    share_expr = f"weight / {literal(total_weight or 1.0)}"
    mix_size = literal(float(epochs) * float(total_size or 0))
    return sources_df.selectExpr(
        "source",
        "size",
        f"{share_expr} AS share",
        f"IF(size > 0, share * {mix_size} / size, 0) AS rate",
    )


def mix_sources(docs_df: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times and shuffle all copies globally.

    ``rates_df`` has one ``rate`` per ``source``, as returned by :func:`repetition_rates`. The result
    has the input columns, a zero-based ``copy`` index, and the ``shuffle_key`` it is sorted by.

    Null is treated as a regular source, and sources without a rate are dropped. Sampling hashes
    ``doc_id``, ``text`` and ``seed``, nulls included, so duplicate rows each get the same number
    of copies. Texts are never truncated, and empty input gives empty output. Existing ``copy`` and
    ``shuffle_key`` columns are replaced; all others are preserved.
    """
    distribution_col = unique_column_name(docs_df, "law")
    copies_col = unique_column_name(docs_df, "copies")
    uniform_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, 'draw', doc_id, text), 11) / pow(2, 53)"
    )
    inverse_cdf_expr = f"{distribution_col}.least + size(filter({distribution_col}.cdf, below -> below <= draw))"
    sampled_df = join_as_struct(
        docs_df, _distributions(rates_df), ["source"], distribution_col
    )
    sampled_df = with_columns(
        sampled_df, **{copies_col: let("draw", uniform_expr, inverse_cdf_expr)}
    ).drop(distribution_col)
    max_rate = rates_df.selectExpr("coalesce(max(rate), 0)").first()[0]
    return _replicate(sampled_df, copies_col, max_rate, seed).orderBy("shuffle_key")


def restore_shuffle(mixed_df: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``copy`` and ``shuffle_key`` for a mix stored without them. Does not sort."""
    copies_col = unique_column_name(mixed_df, "copies")
    columns = [mixed_df[i] for i in range(len(mixed_df.columns))]
    counts_df = mixed_df.groupBy(columns).agg(
        *alias_columns(**{copies_col: "count(*)"})
    )
    max_copies = (
        mixed_df.groupBy("doc_id")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    return _replicate(counts_df, copies_col, max_copies, seed)


def _distributions(rates_df: DataFrame) -> DataFrame:
    """Compute each source's Poisson ``cdf``, starting at the minimum count ``least``.

    Ten standard deviations on either side of the mean cover every value a 53-bit sample can reach.
    Probabilities are computed as ratios in log space, because ``exp(-rate)`` underflows to zero
    for rates of a thousand.
    """
    support_expr = "sequence(greatest(0, floor(rate - 10 * sqrt(rate))), ceil(rate + 10 * sqrt(rate)) + 20)"
    cumulative_window = "OVER (PARTITION BY source ORDER BY k)"
    source_window = "OVER (PARTITION BY source)"
    terms_df = rates_df.filter("rate > 0").selectExpr(
        "source",
        "CAST(rate AS double) AS rate",
        f"posexplode({support_expr}) AS (step, k)",
    )
    terms_df = with_columns(
        terms_df, log_mass=f"sum(IF(step = 0, 0, ln(rate / k))) {cumulative_window}"
    )
    terms_df = with_columns(
        terms_df, mass=f"exp(log_mass - max(log_mass) {source_window})"
    )
    terms_df = with_columns(terms_df, below=f"sum(mass) {cumulative_window}")
    terms_df = with_columns(terms_df, cdf=f"below / max(below) {source_window}")
    return terms_df.groupBy("source").agg(
        *alias_columns(least="min(k)", cdf="sort_array(collect_list(cdf))")
    )


def _replicate(
    df: DataFrame, copies_col: str, approx_max_copies: float, seed: int
) -> DataFrame:
    """Explode each row into ``copies_col`` rows, replacing that column with ``copy`` and ``shuffle_key``.

    ``approx_max_copies`` estimates the largest count and determines whether to repartition for skew.
    """
    start_col = unique_column_name(df, "first_copy")
    starts_expr = (
        f"IF({copies_col} > 0, sequence(0L, {copies_col} - 1, {COPIES_PER_TASK}), NULL)"
    )
    chunks_df = with_columns(df, **{start_col: f"explode({starts_expr})"})
    if approx_max_copies > COPIES_PER_TASK:
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
        skewed_df = chunks_df.filter(f"{copies_col} > {COPIES_PER_TASK}").repartition(
            n_partitions, "doc_id", start_col
        )
        chunks_df = chunks_df.filter(f"{copies_col} <= {COPIES_PER_TASK}").union(
            skewed_df
        )
    end_expr = f"least({start_col} + {COPIES_PER_TASK}, {copies_col}) - 1"
    replicated_df = with_columns(
        chunks_df, copy=f"explode(sequence({start_col}, {end_expr}))"
    ).drop(start_col, copies_col)
    return with_columns(
        replicated_df, shuffle_key=f"xxhash64({seed}L, 'order', copy, doc_id, text)"
    )
