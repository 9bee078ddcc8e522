"""Line-level deduplication: remove long boilerplate lines that repeat across documents.

Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared after
trimming ASCII whitespace and lowercasing A-Z. A line of at least ``min_length`` code points that appears
under at least ``min_documents`` distinct IDs is kept only in the document with the largest ID. Rows that
share an ID count as one document. Rows with a null ID do not count towards the threshold, but still have
their boilerplate lines removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from stationlake.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    digest,
    expand_struct,
    let,
    text_or_empty,
)
from stationlake.llm.frames import passthrough_columns, pack, materialize, unpack
from stationlake.operators.hot_keys import skew_join

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def _find_boilerplate_positions(
    packed: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return each ``row_key`` with the positions of its ``dropped`` lines. Lines are hashed before shuffling."""
    occurrences = materialize(
        packed.select(
            "row_key",
            posexplode(split(text_or_empty(), "\n")).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select(
            "row_key", "position", digest(ascii_lower(col("line"))).alias("line_hash")
        )
    )
    doc_id = col("row_key.doc_id")
    boilerplate = (
        occurrences.groupBy("line_hash")
        .agg(count_distinct(doc_id).alias("n_holders"), F.max(doc_id).alias("keeper"))
        .filter(col("n_holders") >= min_documents)
    )
    return (
        skew_join(occurrences, boilerplate, ["line_hash"])
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )


def _reassemble_text(lines: Column) -> Column:
    dropped = col("dropped")
    remaining = array_except(sequence(lit(0), size(lines) - 1), dropped)
    cleaned_text = array_join(
        transform(remaining, lambda position: lines[position]), "\n"
    )
    return struct(
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        when(dropped.isNull(), col("text")).otherwise(cleaned_text).alias("text"),
    )


def _deduplicate_lines(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    packed = pack(docs)
    # Materialize so Spark knows the size and can broadcast it if small, avoiding a shuffle of the texts.
    dropped = materialize(
        _find_boilerplate_positions(packed, min_length, min_documents)
    )
    result = let(split(text_or_empty(), "\n"), _reassemble_text)
    return packed.join(dropped, "row_key", "left").select(
        "doc_id", *passthrough_columns(packed), expand_struct(result)
    )


def deduplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the cleaned ``text``. Null texts stay null."""
    return _deduplicate_lines(docs, min_length, min_documents).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_boilerplate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove boilerplate lines from ``text``, preserving all rows and columns."""
    return unpack(_deduplicate_lines(docs, min_length, min_documents), docs)
