"""Mix data sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each of its documents is
replicated a Poisson-distributed number of times, with that rate as the mean. Samples are derived from
a hash of the seed and the row, so the output is deterministic across task retries and reruns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    count,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlake.llm.expressions import let, running_totals, text_or_empty
from stationlake.llm.frames import passthrough_columns, pack, materialize, unpack
from stationlake.operators.hot_keys import top_n_per_group, bloom_split
from stationlake.operators.shapes import repartition_for_parallelism

TEMPERATURE = 2.0
# Rows with more copies than this are replicated across multiple tasks, in batches of this size.
COPIES_PER_BATCH = 256
# The Poisson tail mass beyond this many standard deviations is below the precision of a uniform sample.
_TAIL_DEVIATIONS = 9


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mix and the ``rate`` needed to reach it.

    Size is bytes of text plus one separator per document, and the mix is ``epochs`` times the corpus
    size. Null is treated as its own source. ``weights`` are normalized over the sources present, and
    unlisted sources get zero weight. If ``weights`` is omitted, each source is weighted by
    ``size ** (1 / temperature)``, which upsamples small sources.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither weights nor epochs may be negative."
        )
    sizes = materialize(
        docs.groupBy("source").agg(
            F.sum(octet_length(text_or_empty()) + 1).alias("size")
        )
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        weighted = sizes.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        ).fillna({"weight": 0.0})
    total_weight, total_size = weighted.agg(
        F.sum(col("weight").cast("decimal(38,18)")), F.sum("size")
    ).first()
    share = col("weight") / float(total_weight or 1)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as ``cumulative``, for counts starting at ``fewest``.

    Terms are computed relative to the first, because ``exp(-rate)`` underflows at high rates.
    """
    rate = col("rate")
    margin = _TAIL_DEVIATIONS * sqrt(rate)
    min_count = greatest(floor(rate - margin), lit(0))
    counts = sequence(min_count + 1, ceil(rate + margin) + 2 * _TAIL_DEVIATIONS)
    log_terms = running_totals(
        array_prepend(transform(counts, lambda n: log(rate / n)), 0.0), "double"
    )
    cdf = let(
        running_totals(transform(log_terms, lambda term: exp(term)), "double"),
        lambda sums: transform(sums, lambda mass: mass / element_at(sums, -1)),
    )
    return rates.filter(rate > 0).select(
        struct("source").alias("source_key"),
        "rate",
        min_count.alias("fewest"),
        cdf.alias("cumulative"),
    )


def _replicate_rows(
    df: DataFrame, count_col: str, index_col: str, spread: bool
) -> DataFrame:
    """Replicate each row ``count_col`` times, storing the zero-based copy index in ``index_col``."""
    last_index = col(count_col) - 1
    batch_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(COPIES_PER_BATCH))
    )
    batches = df.withColumn("batch_start", explode(batch_starts))
    if spread:
        batches = repartition_for_parallelism(batches, "row_key", "batch_start")
    indices = sequence(
        "batch_start", least(col("batch_start") + COPIES_PER_BATCH - 1, last_index)
    )
    return batches.withColumn(index_col, explode(indices)).drop("batch_start")


def _number_duplicates(packed: DataFrame) -> DataFrame:
    """Number duplicate rows so that (``row_key``, ``twin_no``) is unique.

    Duplicates are interchangeable, so they are counted, deduplicated before the shuffle and replicated
    again. This numbers them without sending all copies to a single task.
    """
    passthrough_hash = xxhash64(
        *(xxhash64(col(name).cast("string")) for name in passthrough_columns(packed))
    )
    keyed = packed.withColumn(
        "row_key", col("row_key").withField("others_hash", passthrough_hash)
    )
    counts = materialize(
        keyed.groupBy("row_key").agg(count("*").alias("n_twins")).filter("n_twins > 1")
    )
    candidates, unique_rows = bloom_split(keyed, counts.select("row_key"))
    deduplicated = (
        top_n_per_group(candidates, ["row_key"], ["doc_id"])
        .join(counts, "row_key", "left")
        .fillna({"n_twins": 1})
    )
    numbered = _replicate_rows(deduplicated, "n_twins", "twin_no", spread=True).select(
        *keyed.columns, "twin_no"
    )
    return numbered.unionByName(unique_rows.withColumn("twin_no", lit(0)))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and return them in a global random order.

    Adds ``n_copies``, a zero-based ``copy_no`` and the ``shuffle_key`` used for ordering, replacing any
    input columns with the same names. Documents sampled zero times or whose source has no rate are
    dropped. Duplicate input rows are sampled and ordered independently.
    """
    # Materialize so Spark can broadcast it if small, or otherwise split a skewed source's partition.
    distributions = materialize(_poisson_cdfs(rates))
    max_rate = distributions.agg(F.max("rate")).first()[0] or 0
    uniform_sample = shiftrightunsigned(
        xxhash64(lit(seed), "row_key", "twin_no"), 11
    ) / float(2**53)
    n_copies = col("fewest") + let(
        uniform_sample, lambda u: size(F.filter("cumulative", lambda mass: mass <= u))
    )
    with_counts = (
        _number_duplicates(pack(docs, "source"))
        .withColumn("source_key", struct("source"))
        .join(distributions, "source_key")
        .withColumn("n_copies", n_copies)
    )
    copies = _replicate_rows(
        with_counts, "n_copies", "copy_no", spread=max_rate > COPIES_PER_BATCH
    )
    keyed = copies.withColumn(
        "shuffle_key", xxhash64(lit(seed), "row_key", "twin_no", "copy_no")
    )
    return unpack(keyed, docs, "n_copies", "copy_no", "shuffle_key").orderBy(
        "shuffle_key"
    )
