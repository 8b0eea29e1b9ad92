import random

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, create_df, physical_plan
from trackatlas.operators.versions import in_key_ranges, look_up_tiles
from trackatlas.sources import keyed_table
from trackatlas.sources.commits import CommitLog
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable
from trackatlas.sources.tile_table import TileTable, as_records

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["name"])


def test_upserts_and_deletes_leave_earlier_versions_readable(spark, table):
    assert table.read().isEmpty()
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.upsert(
        create_df(spark, SCHEMA, [("b", None), ("d", 2)]),
        create_df(spark, SCHEMA, [("c", 0)]),
    )
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", None, 2), ("d", 2, 2)])
    assert_rows_equal(table.read(version=1), [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)])
    table.replace(create_df(spark, SCHEMA, [("c", 3)]))
    assert_rows_equal(table.read(), [("c", 3, 3)])


def test_failed_commit_leaves_table_unchanged_and_writable(spark, table):
    value_expr = "IF(id < 7, 1, raise_error('made-up failure')) AS value"
    failing_df = spark.range(8).selectExpr("STRING(id) AS name", value_expr)
    with pytest.raises(PySparkException):
        table.upsert(failing_df, notes={"done": True})
    assert (table.version(), table.notes()) == (0, {})
    table.upsert(create_df(spark, SCHEMA, [("a", 1)]))
    assert_rows_equal(table.read(), [("a", 1, 1)])


def test_batch_writes_are_idempotent_per_stream(spark, tmp_path):
    log = KeyedTable(spark, str(tmp_path), SCHEMA)
    for marker in (
        BatchMarker("one", 0),
        BatchMarker("one", 0),
        BatchMarker("other", 0),
    ):
        log.upsert(create_df(spark, SCHEMA, [(marker.stream_id, 1)]), batch=marker)
    assert_rows_equal(log.read().select("name"), [("one",), ("other",)])


def test_compaction_does_not_restore_deleted_rows(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 2)
    for i in range(6):
        deletes_df = create_df(spark, SCHEMA, [("0", 0)]) if i == 4 else None
        table.upsert(create_df(spark, SCHEMA, [(str(i), 0), ("last", i)]), deletes_df)
    expected = [(str(i), 0, i + 1) for i in range(1, 6)] + [("last", 5, 6)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        table.history().where("name IN ('0', 'last')"), [("last", n) for n in range(6)]
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_commit_log_rejects_duplicate_commit_number(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        log.write(1, {"writer": "second"})
    assert (log.last_number(), log.read(1)) == (1, {"writer": "first"})


def test_commit_log_ignores_non_commit_files(spark, table, tmp_path):
    table.upsert(create_df(spark, SCHEMA, [("a", 1)]))
    for name in (".keep", "notes.json", "0000000007.json.tmp"):
        (tmp_path / "a table" / "_commits" / name).touch()
    table.upsert(create_df(spark, SCHEMA, [("b", 2)]))
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 2, 2)])


def test_tile_lookup_prunes_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROW_GROUP_BYTES", 1 << 16)
    keys = [f"{x}-{y}-0" for x in range(100) for y in range(30)]
    payloads = {key: random.Random(key).randbytes(1000) for key in keys}
    tiles = TileTable(spark, str(tmp_path))
    tiles.load(
        as_records(create_df(spark, "row_key string, payload binary", payloads.items()))
    )
    for lookup_keys in ([], keys[::7], ["7-3-0", "64-20-0", "32-10-1"]):
        result_df = look_up_tiles(
            tiles, create_df(spark, "row_key string", zip(lookup_keys)), ["payload"]
        )
        expected = [(key, payloads[key]) for key in lookup_keys if key in payloads]
        assert_rows_equal(result_df.select("row_key", "payload"), expected)
    assert (
        "GreaterThanOrEqual(row_key,"
        in physical_plan(result_df).split("PushedFilters")[1]
    )

    filtered_df = tiles.read().where(in_key_ranges(lookup_keys))
    assert len(filtered_df.collect()) == 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(keys) / 5


def test_read_level_prunes_other_partitions(spark, tmp_path):
    tiles = TileTable(spark, str(tmp_path))
    for keys in (["1-1-0", "1-1-3", "odd key"], ["1-1-3", "2-2-3", "0-0-8"]):
        tiles.load(
            as_records(
                create_df(spark, "row_key string, payload binary", zip(keys, [b""] * 3))
            )
        )
    assert_rows_equal(
        tiles.read_level(3).select("row_key", "version"), [("1-1-3", 2), ("2-2-3", 2)]
    )
    assert {path.split("/")[-2] for path in tiles.read_level(3).inputFiles()} == {
        "part=3"
    }
    assert tiles.read().count() == 5 and tiles.read_level(5).isEmpty()
