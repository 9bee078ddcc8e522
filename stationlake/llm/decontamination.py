"""Benchmark decontamination using a prefix-filtered set similarity join (Xiao et al., "PPJoin", 2008).

Each window of a benchmark item is a set of positional word shingles. A document span that meets the
containment threshold must contain at least one shingle from the window's prefix, i.e. its rarest
shingles (only the single rarest for full containment). Only prefix shingles are joined to the
documents. Each match gives a candidate start position, length and position filters prune windows that
cannot fit there, and the remaining candidates are verified against the words of the span.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stationlake.llm import bloom
from stationlake.llm.buffers import (
    HASH_BASE,
    PrefixHashes,
    flatten_texts,
    concat_ranges,
    split_batches,
)
from stationlake.llm.expressions import covered_length, let, text_bytes
from stationlake.llm.frames import pack, build_output_schema, materialize, unpack
from stationlake.operators.hot_keys import skew_join

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
CONTAMINATED_PERCENT = 5

_SLICE_BYTES = 1 << 19
# Lookup table that maps word bytes to their lowercase form and delimiter bytes to zero.
_WORD_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8) * np.array(
    [
        code > 127 or chr(code) in string.ascii_letters + string.digits
        for code in range(256)
    ]
)
_PROBE_SCHEMA = (
    "struct<shingle: long, position: long, context_start: long, context: array<binary>>"
)


class _TokenizedTexts:
    """A batch of texts tokenized into one flat word sequence. Text ``n`` starts at word index ``firsts[n]``."""

    def __init__(self, texts: Sequence[bytes]):
        data, offsets = flatten_texts(texts, b" ")
        self._data = _WORD_BYTES[data]
        boundaries = np.flatnonzero(np.diff(self._data != 0, append=False)) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._hashes = PrefixHashes(self._data).of(self._starts, self._ends)
        self.firsts = np.searchsorted(self._starts, offsets)

    def shingles(self, width: int) -> np.ndarray:
        """Return the hash of the ``width``-word shingle starting at each word."""
        hashes = np.zeros(max(len(self._hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = (
                (hashes ^ hashes >> 29) + self._hashes[offset : offset + len(hashes)]
            ) * np.uint64(HASH_BASE)
        return hashes.view(np.int64)

    def shingles_in(
        self, bloom_filter: np.ndarray, widths: Sequence[int]
    ) -> np.ndarray:
        """Return the shingles that pass the Bloom filter, ordered by text.

        The result has three rows: text index, start word index and shingle hash.
        """
        matches = [np.empty((3, 0), np.int64)]
        for width in widths:
            hashes = self.shingles(width)
            starts = bloom.probe_filter(bloom_filter, hashes)
            text_idx = np.searchsorted(self.firsts, starts, "right") - 1
            matches.append(
                np.stack([text_idx, starts, hashes[starts]])[
                    :, starts + width <= self.firsts[text_idx + 1]
                ]
            )
        merged = np.hstack(matches)
        return merged[:, np.argsort(merged[0], kind="stable")]

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the list of words in each ``[start, end)`` range of word indices."""
        offsets = np.cumsum([0, *(ends - starts)])
        word_idx, inverse = np.unique(concat_ranges(starts, ends), return_inverse=True)
        words = [
            self._data[start:end].tobytes()
            for start, end in zip(self._starts[word_idx], self._ends[word_idx])
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(words, pa.binary()).take(inverse)
        )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``item_id``, ``words`` and ``shingles`` for each distinct window of each benchmark item."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            tokens = _TokenizedTexts(batch["data"].to_pylist())
            hashes = [tokens.shingles(width) for width in range(shingle_words + 1)]
            word_counts = np.diff(tokens.firsts)
            item_idx = np.repeat(np.arange(len(batch)), word_counts)
            ends = (
                np.arange(len(item_idx))
                + np.minimum(word_counts, window_words)[item_idx]
            )
            starts = np.flatnonzero(ends <= tokens.firsts[item_idx + 1])
            ends = ends[starts]
            widths = np.minimum(ends - starts, shingle_words)
            shingles = [
                hashes[width][start : end - width + 1]
                for start, end, width in zip(starts, ends, widths)
            ]
            columns = {
                "item_id": batch["item_id"].take(item_idx[starts]),
                "words": tokens.spelled(starts, ends),
            }
            yield pa.record_batch(
                columns | {"shingles": pa.array(shingles, pa.list_(pa.int64()))}
            )

    items = benchmark.select("item_id", text_bytes())
    windows = items.mapInArrow(
        extract_windows,
        build_output_schema(
            items, "item_id", "words array<binary>, shingles array<long>"
        ),
    )
    return materialize(
        windows.distinct().withColumn("width", size("words") - size("shingles") + 1)
    )


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], min_containment: float
) -> DataFrame:
    """Return one row per prefix shingle of each window, with its ``offset``. Frequencies are counted over all texts."""
    min_overlap = ceil(lit(min_containment).cast("decimal(10,9)") * size("shingles"))
    exploded = windows.select(
        "*",
        min_overlap.alias("needed"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        bloom.build_filter(exploded, "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            _, _, hashes = _TokenizedTexts(batch["data"].to_pylist()).shingles_in(
                bloom_filter.value, widths
            )
            shingles, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"shingle": shingles, "n": counts})

    partial_counts = texts.select("data").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = skew_join(exploded, frequencies, ["shingle"], "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    return materialize(
        ranked.filter("rank <= size(shingles) - needed + 1").drop(
            "shingles", "frequency", "rank"
        )
    )


def _extract_probes(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Return ``n_words`` and ``probes`` (candidate prefix shingles with their surrounding words) for each text."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        bloom.build_filter(prefixes, "shingle")
    )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            tokens = _TokenizedTexts(batch["data"].to_pylist())
            text_idx, positions, hashes = tokens.shingles_in(bloom_filter.value, widths)
            text_starts = tokens.firsts[text_idx]
            context_starts = np.maximum(positions - window_words + 1, text_starts)
            contexts = tokens.spelled(
                context_starts,
                np.minimum(positions + window_words, tokens.firsts[text_idx + 1]),
            )
            fields = {
                "shingle": hashes,
                "position": positions - text_starts,
                "context_start": context_starts - text_starts,
            }
            probes = pa.record_batch(fields | {"context": contexts}).to_struct_array()
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            by_text = pa.ListArray.from_arrays(offsets.astype(np.int32), probes)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_words": np.diff(tokens.firsts),
                    "probes": by_text,
                }
            )

    return materialize(
        texts.mapInArrow(
            build_probes,
            build_output_schema(
                texts, "row_key", f"n_words long, probes array<{_PROBE_SCHEMA}>"
            ),
        )
    )


def _find_matching_spans(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``start`` and ``end`` for each span that matches a benchmark window."""
    window_length = size("words")

    def count_matching_shingles(span_words: Column) -> Column:
        positions = sequence(lit(1), window_length - col("width") + 1)
        return size(
            F.filter(
                positions,
                lambda pos: F.slice(span_words, pos, "width")
                == F.slice("words", pos, "width"),
            )
        )

    in_bounds = (
        (window_length <= col("n_words"))
        & (col("start") >= 0)
        & (col("end") <= col("n_words"))
    )
    span_words = F.slice(
        "context", col("start") - col("context_start") + 1, window_length
    )
    return (
        probes.select("row_key", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + window_length)
        .filter(
            when(in_bounds, let(span_words, count_matching_shingles)) >= col("needed")
        )
    )


def _flag_contaminated(
    packed: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and the containment must be above 0 and at most 1."
        )
    texts = packed.select("row_key", text_bytes())
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefixes = _build_prefix_index(windows, texts, widths, min_containment)
    probes = _extract_probes(texts, prefixes, widths, window_words)
    matches = (
        _find_matching_spans(probes, prefixes)
        .groupBy("row_key")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        probes.join(matches, "row_key", "left")
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("spans", "item_ids")
            }
        )
        .withColumn("n_hit", covered_length(col("spans")))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {CONTAMINATED_PERCENT} * n_words"),
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` and word ``spans``, and ``contaminated``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item, or the whole item if it is
    shorter. It matches a span of the same length that has at least ``min_containment`` of its shingles
    at the same positions; the default requires identical words. A document is contaminated if matches
    cover at least 5% of its words. Null texts have no words. Items with a null ID count towards
    ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Full texts are never shuffled.
    """
    flagged = _flag_contaminated(
        pack(docs), benchmark, window_words, shingle_words, min_containment
    )
    return flagged.select(
        "row_key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``, preserving all input columns."""
    packed = pack(docs)
    flagged = _flag_contaminated(
        packed, benchmark, window_words, shingle_words, min_containment
    )
    return unpack(
        packed.join(
            materialize(flagged.filter("contaminated").select("row_key")),
            "row_key",
            "left_anti",
        ),
        docs,
    )
