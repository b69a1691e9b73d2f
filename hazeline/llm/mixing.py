"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The token budget is split into equal blocks, which the highest-quotient method allocates first to sources, then to
groups of shards (districts), and finally to shards. Each shard independently samples its integer quota of blocks
using the seed, so even a source with a third of the corpus is spread across tasks in proportion to its size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    regexp_count,
    struct,
    when,
)

from hazeline.functions.sql import exprs, lookup, over, with_columns
from hazeline.llm.frames import nest, unnest
from hazeline.sources.workspace import broadcast_if_small, materialize

# The block size is reduced until the smallest target spans this many blocks, which bounds the rounding error.
_MIN_BLOCKS_PER_TARGET = 512

_ADDED_COLUMNS = (
    "size",
    "source_size",
    "target",
    "taken",
    "copies",
    "shard",
    "shard_blocks",
    "block_size",
)

Weights = Mapping[str | None, float] | Callable[[Column], Column]


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    return lambda position: lit([float(weight) for weight in cycle])[
        position % len(cycle)
    ]


def apportion_sainte_lague(
    df: DataFrame, group_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Apportion each group's total (``house``) among its rows by weight (``votes``), adding the result as ``seats``.

    Seats go to the highest quotients ``votes / (2k - 1)``. For any divisor, each of the n rows is rounded by at most
    half a seat, so the divisors for ``house - n`` and ``house + n`` seats bound the result. Only the quotients between
    those bounds are ranked: about three per row, regardless of the total.
    """
    window = over(group_cols)
    share = f"coalesce(try_divide(votes, sum(votes) {window}), 0)"
    bounded = with_columns(
        df,
        sure=f"floor({share} * greatest(house - count(*) {window}, 0) + 0.5)",
        most=f"floor({share} * (house + count(*) {window}) + 0.5)",
    )
    candidates = bounded.selectExpr(
        "*", f"house - sum(sure) {window} AS open"
    ).withColumn("seat", expr("explode(sequence(sure + 1, most + 1))"))
    is_allocated = f"votes > 0 AND row_number() {over(group_cols, f'votes / (2D * seat - 1) DESC, {tie_break}')} <= open"
    grouped = with_columns(candidates, won=is_allocated).groupBy(*df.columns)
    return grouped.agg(expr("min(sure) + count_if(won) AS seats")).drop(
        "votes", "house"
    )


def _weight(weights: Weights) -> Column:
    if callable(weights):
        return weights(col("position"))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    lookup_expr = lookup(
        "source",
        {name: float(weight) for name, weight in weights.items() if name is not None},
        "0D",
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(
        expr(lookup_expr)
    )


def _allocate_source_blocks(
    sources: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: int,
    block_size: int,
) -> DataFrame:
    """Compute each source's token target and block quota. The unpartitioned windows see only one row per source."""
    sources = with_columns(
        sources, position=f"row_number() {over([], 'source NULLS LAST')} - 1"
    )
    sources = sources.withColumns(
        {"weight": _weight(weights), "cap": col("source_size") * float(max_repeats)}
    )
    # Water-filling: sources reach their caps in order of cap / weight. The remaining tokens per unit of weight
    # increase with each binding cap and decrease after that, so the maximum level is the solution.
    order = "try_divide(cap, weight) NULLS LAST, position"
    capped_tokens = f"coalesce(sum(cap) {over([], order, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}, 0)"
    remaining_weight = f"sum(weight) {over([], 'try_divide(cap, weight) DESC NULLS FIRST, position DESC')}"
    sources = with_columns(
        sources,
        level=f"try_divide({budget!r}D * sum(source_size) OVER () - {capped_tokens}, {remaining_weight})",
    )
    sources = with_columns(
        sources, target="least(cap, weight * coalesce(max(level) OVER (), 0))"
    )
    max_block_size = f"floor(min(nullif(target, 0)) OVER () / {_MIN_BLOCKS_PER_TARGET})"
    sources = with_columns(
        sources, block_size=f"greatest(least({max_block_size}, {block_size}), 1)"
    )
    total_blocks = "CAST(round(sum(target) OVER () / block_size) AS long) AS house"
    targets = sources.selectExpr(
        "source", "source_size", "target", "block_size", "target AS votes", total_blocks
    )
    return apportion_sainte_lague(targets, [], "source NULLS LAST").withColumnRenamed(
        "seats", "house"
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Join a materialized lookup table on ``source`` and ``extra_keys`` using null-safe equality."""
    join_keys = ["source", *extra_keys]
    right_df = broadcast_if_small(lookup_df).withColumnsRenamed(
        {key: f"other_{key}" for key in join_keys}
    )
    conditions = [col(key).eqNullSafe(col(f"other_{key}")) for key in join_keys]
    return df.join(right_df, conditions).drop(*(f"other_{key}" for key in join_keys))


def _allocate_shard_blocks(
    shards: DataFrame, source_quotas: DataFrame, district_shards: int
) -> DataFrame:
    """Allocate each source's blocks to districts and then to shards, so that no single task ranks all its shards."""
    shards = with_columns(
        shards, district=f"shard div {district_shards}", votes="shard_size"
    )
    districts = _join_on_source(
        shards.groupBy("source", "district").agg(F.sum("votes").alias("votes")),
        source_quotas,
    )
    districts = materialize(
        apportion_sainte_lague(districts, ["source"], "district").withColumnRenamed(
            "seats", "house"
        )
    )
    shard_quotas = apportion_sainte_lague(
        _join_on_source(shards, districts, "district"), ["source", "district"], "shard"
    )
    return shard_quotas.drop("district").withColumnRenamed("seats", "shard_blocks")


def _select_blocks(df: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Order each shard's documents by a seeded hash and take its quota from a seeded start block, wrapping around."""
    window = over(
        ["source", "shard"],
        f"xxhash64(doc_id, {seed} + 1), doc_id, size",
        "ROWS UNBOUNDED PRECEDING",
    )
    first_block = (
        f"pmod(xxhash64(source, shard, {seed}), greatest(shard_size div block_size, 1))"
    )
    shard_length = "greatest(shard_size, 1)"
    token_quota = f"least(shard_blocks * block_size, {max_repeats} * shard_size)"
    df = with_columns(
        df,
        start=f"pmod(sum(size) {window} - size - {first_block} * block_size, {shard_length})",
        laps=f"{token_quota} div {shard_length}",
        rest=f"{token_quota} % {shard_length}",
    )
    tokens_before_wrap = "greatest(least(start + size, rest) - start, 0)"
    tokens_after_wrap = "greatest(least(start + size - shard_size, rest), 0)"
    df = with_columns(
        df, taken=f"laps * size + {tokens_before_wrap} + {tokens_after_wrap}"
    )
    return with_columns(
        df, copies="CAST((2 * taken + size) div greatest(2 * size, 1) AS int)"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 2048,
    shard_docs: int = 1024,
    seed: int = 0,
    district_shards: int = 8192,
) -> DataFrame:
    """Compute how much of each document to sample for a mixture of ``budget`` times the corpus's total ``size``.

    ``weights`` is a mapping from ``source`` to weight (0 if absent), or a function of a source's position. Each target
    is capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight. Every input row
    is returned with:

    - ``size``, and the ``source_size`` and ``target`` of its source;
    - ``taken``, its tokens in the selected blocks including repeats, and ``copies``, that rounded to whole documents;
    - its ``shard`` of about ``shard_docs`` documents, the quota ``shard_blocks`` and the ``block_size`` used.

    Input columns with these names are replaced and all others are passed through, so select only what you need.
    A single task apportions blocks among at most ``district_shards`` shards.

    A null source is treated as a separate source. A null size counts as 0, and such rows are never sampled. Duplicate
    rows count separately, tied quotients go to the earlier source or shard, and empty input yields empty output.
    """
    size = greatest(size.cast("long"), lit(0))
    df = materialize(nest(docs, doc_id=col("doc_id"), source=col("source"), size=size))
    shard_counts = materialize(
        df.groupBy("source").agg(ceil(count("*") / shard_docs).alias("n_shards"))
    )
    df = with_columns(
        _join_on_source(df, shard_counts),
        shard=f"pmod(xxhash64(doc_id, {seed}), n_shards)",
    )
    shards = materialize(
        df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sources = shards.groupBy("source").agg(*exprs("sum(shard_size) AS source_size"))
    source_quotas = materialize(
        _allocate_source_blocks(
            sources, weights, float(budget), max_repeats, block_size
        )
    )
    shard_quotas = materialize(
        _allocate_shard_blocks(shards, source_quotas, district_shards)
    )
    return unnest(
        _select_blocks(_join_on_source(df, shard_quotas, "shard"), max_repeats, seed),
        _ADDED_COLUMNS,
    )


def resample_documents(
    docs: DataFrame, size: Column, weights: Weights, **mix_options
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of ``copies`` that :func:`mix_sources` assigns it."""
    sized_docs = docs.select(
        "doc_id", "source", size.alias("size"), struct(docs["*"]).alias("document")
    )
    mixture = mix_sources(sized_docs, col("size"), weights, **mix_options)
    return mixture.select(inline(array_repeat("document", col("copies"))))
