from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from flightloom.llm.sharding import interleave_into_shards, write_shards
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_documents,
    sort_rows,
    table,
    collect_sorted_tuples,
)
from tests.plans import session_settings

SHARDS = 7
ROWS = [
    (i, f"text {i}", "en", "hot" if i < 600 else ("news", None)[i % 2])
    for i in range(850)
]
ROWS += [(5000, "one of many copies", "en", "copies")] * 30 + edge_case_documents()


@pytest.fixture(scope="module")
def sharded(spark):
    return interleave_into_shards(
        with_conflicting_columns(table(spark, ROWS), "shard"), SHARDS
    )


def test_assigns_unique_slots_and_balances_sources_across_shards(sharded):
    rows = sharded.collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(ROWS)
    shard_sizes = Counter(row.shard for row in rows)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [
        (s, slot) for s in range(SHARDS) for slot in range(shard_sizes[s])
    ]

    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row[3] for row in ROWS).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / SHARDS) < 3
            for shard in range(SHARDS)
        )
    first_shard_doc_ids = [
        row.doc_id for row in rows if (row.source, row.shard) == ("hot", 0)
    ]
    assert min(first_shard_doc_ids) < 100 and max(first_shard_doc_ids) > 500


def test_assignments_depend_on_seed_but_not_partitioning(spark, sharded):
    docs_df = with_conflicting_columns(table(spark, ROWS[::-1]), "shard").repartition(3)
    columns = ("doc_id", "lang", "shard", "slot")
    same_seed_rows, other_seed_rows = (
        collect_sorted_tuples(
            interleave_into_shards(docs_df, SHARDS, seed=seed), *columns
        )
        for seed in (0, 1)
    )
    assert same_seed_rows == collect_sorted_tuples(sharded, *columns) != other_seed_rows


def test_skewed_key_is_split_across_tasks_without_changing_assignments(spark):
    docs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'web' AS source"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    with session_settings(spark, skew_join_conf):
        rows = (
            interleave_into_shards(docs_df, SHARDS, crowd=70)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows if row.doc_id == 0).values()) < 1500
    expected = collect_sorted_tuples(
        interleave_into_shards(docs_df, SHARDS), "doc_id", "shard", "slot"
    )
    assert sort_rows((row.doc_id, row.shard, row.slot) for row in rows) == expected


def test_shards_are_written_in_slot_order(sharded, tmp_path):
    write_shards(
        sharded.select("doc_id", "shard", "slot"),
        str(tmp_path / "shards"),
        rows_per_file=50,
    )
    files = sorted(Path(tmp_path, "shards", "shard=2").glob("part=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(len(slots)))
