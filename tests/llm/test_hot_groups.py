"""Test skew handling: a line, text or source shared by a third of the documents must be split across tasks."""

import re
from collections import Counter

import pytest

from stationlake.llm import frames, lines, mixing, simhash, substrings
from stationlake.sources.scratch import staged
from tests.compare import get_query_plan

OPERATORS = {
    "line_hash": lines.deduplicate_lines,
    "fingerprint": simhash.near_duplicate_groups,
    "seed": substrings.remove_repeats,
    "source_key": lambda docs: mixing.mix(docs, mixing.repetition_rates(docs)),
}


@pytest.mark.parametrize("hot_key", OPERATORS)
def test_hot_key_triggers_skew_join_optimization(spark, settings, monkeypatch, hot_key):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    join_nodes = []

    def record_joins_and_stage(df):
        df.toArrow()
        join_nodes.extend(
            node
            for node in get_query_plan(df).split("\n\n")
            if re.search(f"Left keys.*{hot_key}#", node)
        )
        return staged(df)

    monkeypatch.setattr(frames, "staged", record_joins_and_stage)
    docs = spark.range(0, 6000, 1, 6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS original"
    )
    text_expr = "array_join(transform(sequence(1, 4), n -> sha2(n || '/' || original, 256)), ' ') AS text"
    record_joins_and_stage(
        OPERATORS[hot_key](
            docs.selectExpr("doc_id", text_expr, "string(original) AS source")
        )
    )
    assert any("skew=true" in node for node in join_nodes)


def test_duplicate_rows_are_sampled_independently_and_spread_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "10",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ids = spark.range(0, 9000, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "map('shelf', id % 2) AS tags"
    )
    docs = ids.selectExpr("*", "'text' AS text", "'web' AS source")
    rates = mixing.repetition_rates(docs)
    mixed = (
        mixing.mix(docs, rates)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    duplicates = [row for row in mixed if row.doc_id is None]
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert Counter(row.tags["shelf"] for row in duplicates) == pytest.approx(
        {0: 1500, 1: 1500}, rel=0.1
    )
    assert Counter(row.task for row in duplicates) == pytest.approx(
        dict.fromkeys(range(10), 300), rel=0.4
    )
    assert mixing.mix(docs.repartition(7), rates).collect() == [
        row[:-1] for row in mixed
    ]


def test_drop_near_duplicates_shuffles_text_column_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated = simhash.drop_near_duplicates(
        spark.range(0, 9, 1, 3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert (
        len(re.findall(r"Exchange\nInput .*text#", get_query_plan(deduplicated))) == 1
    )
