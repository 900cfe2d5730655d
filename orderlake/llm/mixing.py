"""Mix corpus sources to target weights by upsampling and downsampling their documents.

A document's size is its word count, or 0 for null text. Each source gets a target size and a
sampling rate of target / size. Its documents are emitted floor(rate) times, plus once more with
probability equal to the fractional part of the rate. The random draw is a hash of the seed, id and
text, so reruns are deterministic and identical rows are sampled identically. Null is treated as its
own source. A source with no words has rate 0.

Only per-source totals are shuffled. The rates of the largest sources are broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
)

from orderlake.functions.draws import random_fraction
from orderlake.llm.tables import Ranges, lookup_join, stage
from orderlake.llm.words import WORD_PATTERN
from orderlake.sources.tables import create_inline_table


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The target mix size is ``share`` times
    the corpus size. Each source's target is capped at ``max_repeats`` times its size, and the
    excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample the corpus according to ``config``, preserving all columns."""
    rates = _compute_sampling_rates(_measure_documents(docs), config)
    rows = docs.select(
        struct("*").alias("row"), _source_key(), _extra_copy_draw(config)
    )
    return lookup_join(rows, rates, "source_key").select(
        inline(array_repeat("row", _copy_count()))
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the per-row sampling plan for ``mix_sources``, including the rows it drops.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``source``.
    """
    sizes = stage(_measure_documents(docs, "doc_id", _extra_copy_draw(config)), "sizes")
    with_rates = lookup_join(
        sizes, _compute_sampling_rates(sizes, config), "source_key"
    )
    return with_rates.select(
        "doc_id", "size", "source_size", "target", _copy_count(), "source"
    )


def _measure_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return docs.select("source", _source_key(), word_count.alias("size"), *extra_cols)


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts null sources last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _extra_copy_draw(config: MixConfig) -> Column:
    return random_fraction(config.seed, "extra copy", "doc_id", "text").alias("draw")


def _copy_count() -> Column:
    has_extra_copy = col("draw") < col("rate") % 1
    return (floor("rate") + has_extra_copy.cast("int")).cast("int").alias("copies")


def _compute_sampling_rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("uses")
    )
    sources = _add_weights(stage(totals, "sources"), config.weights)
    uncapped_target = col("weight") * _words_per_weight(sources, config)
    target = least(uncapped_target, col("source_size") * float(config.max_repeats))
    rate = coalesce(try_divide(uncapped_target, "source_size"), lit(0.0))
    capped_rate = least(rate, lit(float(config.max_repeats)))
    return sources.select(
        "source_key",
        "uses",
        "source_size",
        target.alias("target"),
        capped_rate.alias("rate"),
    )


def _add_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"named": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = create_inline_table(
            sources.sparkSession, rows, "named string, weight double"
        )
        weighted = sources.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        )
        return weighted.fillna(0.0, ["weight"])

    # Sources can be high-cardinality (one per website), so each key range is ranked in its own task.
    ranges = Ranges.over(sources.select("source_key"))
    bucketed = sources.withColumn("range", ranges.index_of(col("source_key")))
    range_sizes = dict(bucketed.groupBy("range").count().collect())
    offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(ranges.count)), initial=0
    )
    local_rank = (
        row_number().over(Window.partitionBy("range").orderBy("source_key")) - 1
    )
    rank = get(lit([offset % len(weights) for offset in offsets]), "range") + local_rank
    weight = get(lit([float(value) for value in weights]), rank % len(weights))
    return stage(bucketed.withColumn("weight", weight), "weights")


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute the word budget per unit of weight, redistributing the excess of capped sources."""
    unit_budget, n_capped = 0.0, -1
    while True:
        is_capped = (
            col("weight") * unit_budget > col("source_size") * config.max_repeats
        )
        stats = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("full"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_size"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.full <= n_capped or not stats.open_weight:
            return unit_budget
        remaining_budget = (
            stats.size * config.share - stats.full_size * config.max_repeats
        )
        unit_budget = remaining_budget / stats.open_weight
        n_capped = stats.full
