"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target word count, so each of its documents has ``target / source size`` expected copies. These are
summed cumulatively within the source from one random offset, and a document is sampled once for every integer that
the sum crosses. Documents are sorted by size, so a source misses its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import ROWS_PER_SALT, join_lookup
from shelfrank.core.ordering import add_prefix_sums
from shelfrank.core.scratch import materialize
from shelfrank.llm.columns import WORD_PATTERN, null_to_empty, materialize_with_row_ids

# Expected copies are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so summation order cannot affect rounding.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class MixConfig:
    """Settings for how much to sample from each source.

    Attributes:
        weights: Weights by source name, where unlisted sources get zero. Or a list of weights, assigned round-robin
            to the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the total corpus size.
        max_repeats: Caps each target at this multiple of its source's size; the excess is redistributed by weight.
        seed: Determines each source's offset and the order of equal-length documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, budget or limit may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts of the full text, and ``taken`` is ``size * copies``. A null or blank text has size 0, and
    a source without words gets no copies. Null is a separate source. Duplicate rows and rows with null ids are ordinary
    documents. Other columns are ignored, empty input gives empty output, and partitioning does not affect the result.
    """
    sampled = _sample_copy_counts(
        docs.select(
            "doc_id", "source", _word_count(), F.xxhash64("text").alias("row_key")
        ),
        config,
    )
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, share: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the mixed corpus: each row, with all columns unchanged, repeated as many times as it is sampled.

    Identical rows are deduplicated for the shuffle. Each full batch of ``share`` copies is then generated by its own task.
    """
    row_key = F.unhex(F.md5(F.to_json(F.struct("*")))).alias("row_key")
    sampled = _sample_copy_counts(
        docs.select("doc_id", "source", _word_count(), row_key), config
    ).where("copies > 0")
    copy_counts = materialize(
        sampled.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    selected_rows = (
        docs.select(row_key, F.struct("*").alias("row"))
        .dropDuplicates(["row_key"])
        .join(copy_counts, "row_key")
    )
    mixed = _replicate_rows(selected_rows, F.col("copies") % share)
    n_full_batches = F.expr(f"copies div {share}")
    if n_tasks := copy_counts.agg(F.sum(n_full_batches)).first()[0]:
        mixed = mixed.union(
            _replicate_rows(
                _replicate_rows(selected_rows, n_full_batches).repartition(n_tasks),
                F.lit(share),
            )
        )
    return mixed.select("row.*")


def _replicate_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    return (
        rows.where(n_copies > 0)
        .select("row", F.explode(F.sequence(F.lit(1), n_copies)))
        .select("row")
    )


def _word_count() -> Column:
    return (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )


def _sample_copy_counts(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct so that the join key is null-safe and nulls sort last.
    source_key = F.struct(
        F.isnull("source").alias("missing"), null_to_empty("source").alias("name")
    )
    doc_sizes = materialize_with_row_ids(doc_sizes.withColumn("source", source_key))
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _with_targets(materialize(_with_weights(sources, config.weights)), config)
    )

    expected_copies = F.expr(
        f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_FIXED_POINT_SCALE}))"
    )
    doc_rates = join_lookup(doc_sizes, targets, ["source"]).withColumns(
        {"expected": expected_copies, "lot": F.xxhash64(F.lit(config.seed), "doc_id")}
    )
    cumulative = add_prefix_sums(
        doc_rates,
        ["source"],
        ["size", "lot", "row_key", "serial"],
        F.col("expected"),
        "total",
    )
    return cumulative.withColumn(
        "reached",
        F.expr(f"total + pmod(xxhash64({config.seed}, source), {_FIXED_POINT_SCALE})"),
    ).withColumn(
        "copies",
        F.expr(
            f"reached div {_FIXED_POINT_SCALE} - (reached - expected) div {_FIXED_POINT_SCALE}"
        ),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(F.col("source.missing"), weights.get(None)).otherwise(
            weight_map[F.col("source.name")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return add_prefix_sums(sources, [], ["source"], F.lit(1), "place").withColumn(
        "weight", round_robin_weight
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * float(config.budget)
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words_left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight_left"),
        ).first()
        if stats.n_full <= n_capped or not stats.weight_left:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = stats.words_left / stats.weight_left
        n_capped = stats.n_full
