"""Prediction by partial matching (PPM) for models stored in a distributed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from stationlake.llm.frames import materialize
from stationlake.operators.hot_keys import skew_join


def code_lengths_by_joins(
    counts: DataFrame, query_ngrams: DataFrame, order: int
) -> DataFrame:
    """Compute ``bits`` for each ``lang`` and ``gram`` in ``query_ngrams``, like ``ppm.code_lengths`` with no in-memory tree.

    ``counts`` holds the frequency ``n`` of each ``lang`` and highest-order ``gram``.
    """

    def extract_suffix(n_bytes: int) -> Column:
        return col("gram").bitwiseAND(256**n_bytes - 1).alias("ending")

    context = shiftright("ending", 8).alias("context")
    levels = [
        materialize(
            counts.groupBy("lang", extract_suffix(n + 1)).agg(F.sum("n").alias("n"))
        )
        for n in range(order + 1)
    ]
    scored = query_ngrams.selectExpr(
        "lang", "gram", "0D AS bits", "0L AS excluded", "true AS uncoded"
    )
    for depth, level in reversed(list(enumerate(levels))):
        symbols = level.select(
            "lang", context, "n", col("ending").alias("gram")
        ).select("*", extract_suffix(depth))
        if depth:
            symbols = skew_join(
                symbols,
                levels[depth - 1].withColumnRenamed("n", "in_parent"),
                ["lang", "ending"],
            )
        context_stats = symbols.groupBy("lang", "context").agg(
            count("*").alias("escapes"),
            F.sum(col("n") + 1).alias("mass"),
            F.sum("in_parent" if depth else lit(1)).alias("ruled_out"),
        )
        scored = skew_join(
            scored.select("*", extract_suffix(depth + 1)),
            level,
            ["lang", "ending"],
            "left",
        )
        scored = skew_join(
            scored.select("*", context), context_stats, ["lang", "context"], "left"
        ).selectExpr(
            "lang",
            "gram",
            "bits + if(uncoded AND mass IS NOT NULL, log2((mass - excluded) / coalesce(n, escapes)), 0) AS bits",
            "coalesce(ruled_out, 0) AS excluded",
            "uncoded AND n IS NULL AS uncoded",
        )
    return scored.selectExpr(
        "lang", "gram", "bits + if(uncoded, log2(256 - excluded), 0) AS bits"
    )
