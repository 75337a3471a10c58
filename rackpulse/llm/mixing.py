"""Mix sources according to target weights, using only built-in Spark functions.

Each source's target is filled with full epochs first. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential variate
divided by its quality, and documents are selected in key order until the budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.hashing import hash_columns
from rackpulse.llm.rows import pack, unpack_with_results
from rackpulse.llm.tables import read_table
from rackpulse.llm.text import word_count
from rackpulse.operators.running_totals import with_exclusive_prefix_sums
from rackpulse.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_UNIFORM_BITS = 52
_QUALITY_RANGE = (1e-12, 1e12)


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source each default to ``others``."""
    weight_map = F.create_map(
        *(F.lit(part) for entry in weights.items() for part in entry)
    )
    weight = F.coalesce(
        F.try_element_at(weight_map.cast("map<string,double>"), "source"), F.lit(others)
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_exclusive_prefix_sums(
            flagged, ["unnamed", "source"], {"rank": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of characters that are letters or whitespace, a cheap quality score."""
    symbol_count = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return 1 - F.try_divide(symbol_count, F.length(text))


def plan_mixture(
    documents: DataFrame,
    weighting: Weighting,
    budget: float | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, ``source_size``, ``target`` and number of ``copies`` to emit.

    ``documents`` must have ``doc_id``, ``text`` and ``source``. ``size`` defaults to the word count
    and ``quality`` to :func:`prose_ratio`. ``budget`` defaults to the total size and is allocated
    to sources in proportion to their weights. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources. Each source's output is
    within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null
    or empty text has size 0. Documents without a positive quality are sampled last. Rows with the
    same id and text get the same sampling key. Rows with tied keys are adjacent in sampling order,
    and if the cutoff falls among them, only as many as the budget allows are selected. Existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    key = _sampling_key(prose_ratio() if quality is None else quality, seed)
    keyed = pack(documents, source=F.col("source"), size=size, key=key)
    agg_exprs = F.sum("size").alias("size"), F.count("*").alias("tied")
    key_totals = materialize(keyed.groupBy("source", "key").agg(*agg_exprs), "draws")

    sources = weighting(
        key_totals.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    quotas = materialize(
        _compute_quotas(materialize(sources, "sources"), budget, max_epochs), "quotas"
    )
    cutoffs = materialize(
        _join_on_source(quotas, _compute_sampling_cutoffs(key_totals, quotas)),
        "cutoffs",
    )

    # Sampling needs only one cutoff row per source, which avoids shuffling the text.
    flagged = _join_on_source(keyed, cutoffs).withColumn(
        "drawn", F.expr("key <= last_key")
    )
    if not cutoffs.filter("split_key IS NOT NULL").isEmpty():
        is_cutoff_tie = F.expr("key <=> split_key")
        flagged = flagged.filter(~is_cutoff_tie).union(
            _break_ties(flagged.filter(is_cutoff_tie))
        )
    planned = flagged.withColumn("copies", F.expr("epochs + if(drawn, 1, 0)"))
    return unpack_with_results(planned, "size", "source_size", "target", "copies")


def mix(documents: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Emit each document, with all its columns, as many times as :func:`plan_mixture` specifies."""
    required_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    metrics = {
        name: options[name]
        for name in ("size", "quality")
        if options.get(name) is not None
    }
    packed = pack(documents, **required_cols, **metrics).withColumnRenamed(
        "row", "document"
    )
    planned = plan_mixture(
        packed, weighting, **options | {name: F.col(name) for name in metrics}
    )
    repeated = planned.select("document", F.explode(F.array_repeat(F.lit(0), "copies")))
    return repeated.select("document.*")


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, hash-based for deterministic retries."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    uniform = (bits + 0.5) / float(1 << _UNIFORM_BITS)
    min_rate, max_rate = map(F.lit, _QUALITY_RANGE)
    rate = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_rate), min_rate), max_rate
    )
    return -F.log(uniform) / rate


def _compute_quotas(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remainder``."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * max_epochs}
    )
    target = F.least(
        F.col("cap"), F.col("weight") * _compute_budget_per_weight(sources, budget)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    return (
        sources.select("source", "source_size", target.alias("target"))
        .withColumn("epochs", epochs)
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )


def _compute_budget_per_weight(sources: DataFrame, budget: float | None) -> float:
    """Compute the budget per unit of weight after redistributing all excess, without iterating.

    Sources reach their caps in order of cap / weight. Each source gives an estimate that assumes
    only the preceding sources are capped. No estimate exceeds the true value and one equals it, so
    the result is their maximum.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter("weight > 0").withColumn(
        "fills_at", F.expr("cap / weight")
    )
    sum_cols = {"capped_size": F.col("cap"), "capped_weight": F.col("weight")}
    cumulative = with_exclusive_prefix_sums(weighted, ["fills_at", "source"], sum_cols)
    budget_per_weight = F.try_divide(
        F.lit(total_size if budget is None else budget) - F.col("capped_size"),
        F.lit(total_weight) - F.col("capped_weight"),
    )
    return cumulative.agg(F.max(budget_per_weight)).first()[0] or 0.0


def _compute_sampling_cutoffs(key_totals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each source's ``last_key`` sampled and the budget (``room``) left for cutoff ties."""
    cumulative = with_exclusive_prefix_sums(
        key_totals, ["key"], {"spent": F.col("size")}, within=["source"]
    )
    is_split = F.expr("tied > 1 AND spent < remainder AND remainder < spent + size")
    return (
        _join_on_source(cumulative, quotas)
        .groupBy("source")
        .agg(
            F.max(F.when(F.expr("spent + size / 2 < remainder"), F.col("key"))).alias(
                "last_key"
            ),
            F.max(F.when(is_split, F.col("key"))).alias("split_key"),
            F.max(F.when(is_split, F.expr("remainder - spent"))).alias("room"),
        )
    )


def _break_ties(tied: DataFrame) -> DataFrame:
    """Recompute ``drawn`` for each tied row. The order is deterministic up to identical rows."""
    sort_keys = {
        "digest": hash_columns("row"),
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize so that the generated IDs are stable across task retries.
    numbered = materialize(tied.withColumns(sort_keys), "tied-documents")
    cumulative = with_exclusive_prefix_sums(
        numbered, [*sort_keys], {"spent": F.col("size")}, within=["source"]
    )
    return cumulative.withColumn("drawn", F.expr("spent + size / 2 < room")).select(
        tied.columns
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "of_source")
    return df.join(lookup, F.expr("source <=> of_source"), "left").drop("of_source")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, using round-robin source weights of 1, 2 and 3."""
    planned = plan_mixture(
        read_table(spark, data_dir, "documents"), round_robin_weights([1, 2, 3])
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
