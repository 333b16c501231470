from __future__ import annotations

import pytest

from flightloom.schema import Field, Table
from flightloom.sources.store import TableStore, scan_table
from tests.builders import make_df, collect_sorted_tuples
from tests.plans import session_settings

READINGS = Table(
    "readings",
    (Field("id", "bigint"), Field("value", "string"), Field("month", "int")),
    primary_key=("id",),
    partition_by=("month",),
)
INITIAL_ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 11)]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    store.replace_table(READINGS, make_df(spark, READINGS, INITIAL_ROWS))
    return store


def test_draft_is_not_visible_until_published(spark, store):
    draft = store.draft()
    draft.append_table(
        READINGS, make_df(spark, "month int, value string, id int", [(2, "d", 4)])
    )
    assert draft.scan_table(READINGS).count() == 4
    assert collect_sorted_tuples(store.latest().scan_table(READINGS)) == INITIAL_ROWS

    draft.publish()
    assert collect_sorted_tuples(scan_table(spark, store.root.location, READINGS)) == [
        *INITIAL_ROWS,
        (4, "d", 2),
    ]
    assert collect_sorted_tuples(store.version(1).scan_table(READINGS)) == INITIAL_ROWS


def test_second_concurrent_writer_fails(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_latest_returns_highest_version(store):
    for version_number in range(2, 20):
        store.draft().publish()
        assert store.latest().number == version_number


def test_replace_rows_rewrites_only_affected_files(spark, store):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        original_files = set(
            store.replace_table(
                READINGS, make_df(spark, READINGS, INITIAL_ROWS)
            ).inputFiles()
        )
    draft = store.draft()
    outgoing_df = draft.scan_table(READINGS, with_file=True).where("id = 2")
    draft.replace_rows(
        READINGS,
        outgoing_df,
        incoming=make_df(spark, READINGS, [(2, "B", 1), (5, "e", 5)]),
    )
    updated_df = draft.publish().scan_table(READINGS)
    assert collect_sorted_tuples(updated_df) == [
        (1, "a", 1),
        (2, "B", 1),
        (3, "c", 11),
        (5, "e", 5),
    ]
    assert collect_sorted_tuples(store.latest().scan_table(READINGS, [(1,)]), "id") == [
        (1,),
        (2,),
    ]

    (replaced_file,) = original_files - set(updated_df.inputFiles())
    (unused_path,) = store.unused_folders(keep_versions=1)[1:]
    assert replaced_file.endswith(unused_path)


def test_interleaving_clusters_rows_by_both_columns(spark, tmp_path):
    grid_table = Table(
        "grid", (Field("x", "int"), Field("y", "int")), interleave=("x", "y")
    )
    grid_df = make_df(
        spark, grid_table, [(x, y) for x in range(16) for y in range(16)]
    ).coalesce(1)
    stored_rows = (
        TableStore(spark, str(tmp_path)).replace_table(grid_table, grid_df).collect()
    )
    for start in range(0, 256, 16):
        assert [
            len(set(values)) for values in zip(*stored_rows[start : start + 16])
        ] == [4, 4]


def test_overwriting_partition_with_empty_df_clears_it(spark, store):
    draft = store.draft()
    draft.replace_partitions(READINGS, make_df(spark, READINGS, []), [(1,)])
    assert collect_sorted_tuples(draft.scan_table(READINGS)) == [(3, "c", 11)]


def test_created_table_is_empty_with_declared_schema(store):
    df = store.create_tables([READINGS]).scan_table(READINGS)
    assert (df.dtypes, df.count()) == (
        [("id", "bigint"), ("value", "string"), ("month", "int")],
        0,
    )


def test_reading_unpublished_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError, match="readings"):
        TableStore(spark, str(tmp_path)).latest().scan_table(READINGS)


def test_compaction_merges_folders_without_deleting_originals(spark, store):
    draft = store.draft()
    draft.append_table(READINGS, make_df(spark, READINGS, [(4, "d", 1)]))
    draft.publish()

    compacted = store.compact(READINGS, max_folders=1)
    assert len(compacted.folders["readings"]) == 2
    assert collect_sorted_tuples(compacted.scan_table(READINGS)) == [
        *INITIAL_ROWS,
        (4, "d", 1),
    ]

    unused_paths = store.unused_folders(keep_versions=1)
    assert sorted(spark.read.parquet(path).count() for path in unused_paths) == [1, 2]
    assert not any(
        f"{path}/" in file
        for path in unused_paths
        for file in compacted.scan_table(READINGS).inputFiles()
    )
    assert store.unused_folders(keep_versions=2) == []
