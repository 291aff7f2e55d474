"""Tests for scratch space, tables and keyed tables, including recovery from interrupted writes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelpace.schemas import INT, TEXT, SchemaMismatch, schema_of
from parcelpace.storage import keyed
from parcelpace.storage.keyed import KeyedTable
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import Table, write_results
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, get_parquet_mtimes

COLUMNS = {"key": TEXT, "value": TEXT, "part": INT}


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, schema_of(COLUMNS)).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    table = Table(
        spark, str(tmp_path), "t", schema_of(COLUMNS, required=("key",)), "part"
    )
    table.overwrite(frame(("a", "old", 1), ("b", "old", 2), ("c", "old", 3)))
    return table


class TestScratch:
    def test_uses_checkpoint_dir_and_cleans_up(self, spark):
        with ScratchSpace(spark) as scratch:
            assert scratch.materialize(spark.range(3)).count() == 3
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
            assert str(scratch.folder).startswith(checkpoint_dir)
        assert not scratch.folder.exists()

    def test_requires_checkpoint_dir_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            ScratchSpace(SimpleNamespace(conf={}, sparkContext=context))


class TestTable:
    def test_create_is_idempotent(self, table, tmp_path):
        mtimes = get_parquet_mtimes(tmp_path)
        table.create()
        assert get_parquet_mtimes(tmp_path) == mtimes

    def test_create_rejects_conflicting_schema(self, spark, table, tmp_path):
        with pytest.raises(SchemaMismatch):
            Table(spark, str(tmp_path), "t", schema_of({"key": TEXT})).create()

    def test_append_matches_columns_by_name_and_keeps_existing_files(
        self, table, frame, tmp_path
    ):
        mtimes = get_parquet_mtimes(tmp_path)
        table.append(frame(("a", "new", 1)).select("part", "value", "key"))
        table.append(frame())
        assert mtimes.items() <= get_parquet_mtimes(tmp_path).items()
        assert_rows_equal(
            table.read().filter("part = 1"), [("a", "old", 1), ("a", "new", 1)]
        )

    @pytest.mark.parametrize(
        "columns",
        [
            ["key", "part"],
            ["key", "value AS other", "part"],
            ["*", "1 AS more"],
            ["key", "0 AS value", "part"],
        ],
    )
    def test_append_rejects_schema_mismatch(self, table, frame, columns):
        with pytest.raises(SchemaMismatch):
            table.append(frame().selectExpr(*columns))

    @pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.rewrite])
    def test_rejects_null_in_required_column(self, table, frame, write):
        with pytest.raises(Exception, match="t.key must not be null"):
            write(table, frame(("a", "new", 1), (None, "new", 2)))
        assert [row.value for row in table.read().collect()] == ["old"] * 3

    def test_partition_overwrite_preserves_other_partitions(self, table, frame):
        table.overwrite_partitions(frame(("x", "new", 1)))
        assert_rows_equal(
            table.read(), [("x", "new", 1), ("b", "old", 2), ("c", "old", 3)]
        )

    def test_full_overwrite_drops_absent_partitions(self, table, frame):
        table.overwrite(frame(("x", "new", 2)))
        assert table.partitions() == {2}
        table.overwrite(frame())
        assert table.read().collect() == []

    @pytest.mark.parametrize(
        "owner, method, after, is_visible",
        [
            (SharedPath, "write_once", False, False),
            (Table, "_replace", False, True),
            (Table, "_overwrite_with_nothing", False, True),
            (Table, "_replace", True, True),
            (Table, "_apply_journal", True, True),
        ],
    )
    def test_interrupted_rewrite_is_atomic(
        self, spark, table, frame, stop_at, owner, method, after, is_visible
    ):
        def move_a_to_partition_2():
            moved_df = (
                table.read().filter("part < 3").selectExpr("key", "value", "2 AS part")
            )
            table.rewrite(moved_df, [1, 2])

        original_rows = table.read().collect()
        rewritten_rows = [("a", "old", 2), ("b", "old", 2), ("c", "old", 3)]
        stop_at(owner, method, after=after)
        with pytest.raises(SimulatedCrash):
            move_a_to_partition_2()
        assert_rows_equal(table.read(), rewritten_rows if is_visible else original_rows)

        move_a_to_partition_2()
        assert_rows_equal(spark.read.parquet(str(table.path)), rewritten_rows)
        assert table.meta.glob("journal*") == []

    def test_completed_rewrite_removes_journal(self, table, tmp_path):
        table.rewrite(table.read().filter("part = 1"))
        assert [
            Path(name).parent.as_posix() for name in get_parquet_mtimes(tmp_path)
        ] == ["t/part=1"]


def test_write_results_overwrites_previous_run(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    write_results(spark, str(tmp_path), {"numbers": spark.range(5)})
    assert (
        write_results(spark, str(tmp_path), {"numbers": spark.range(2)})[
            "numbers"
        ].count()
        == 2
    )
    assert (tmp_path / "unrelated.txt").exists()


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "k", schema_of(COLUMNS), ["key"], "part"
        )

    @pytest.fixture
    def numbered(self, spark):
        def make_df(ids: range, value: str, version: int):
            ids_df = spark.range(ids.start, ids.stop, ids.step)
            return ids_df.selectExpr(
                "'key' || id AS key", f"'{value}' AS value", f"{version} AS part"
            )

        return make_df

    @pytest.mark.parametrize("bits", [0, 3])
    def test_merge_is_independent_of_order_batching_and_replays(
        self, table, frame, monkeypatch, bits
    ):
        monkeypatch.setattr(keyed, "bits_for", lambda n_rows: bits)
        rng = random.Random(bits)
        keys = [*"abcdefgh", None]
        values = ["x", "y", None]
        rows = [
            (rng.choice(keys), rng.choice(values), rng.randrange(3)) for _ in range(40)
        ]
        batches = [rows[:10], rows[10:25], rows[:10], [], rows[25:]]
        for batch in batches:
            table.merge(frame(*batch))
        sorted_rows = sorted(rows, key=lambda row: (row[2], row[1] or ""))
        latest_by_key = {row[0]: row for row in sorted_rows if row[0] is not None}
        assert_rows_equal(table.read(), latest_by_key.values())
        assert_rows_equal(
            table.rows_for(frame(("a", None, 0), ("z", None, 0))), [latest_by_key["a"]]
        )

    def test_small_merge_leaves_most_files_unchanged(self, table, numbered, tmp_path):
        table.merge(numbered(range(300_000), "old", 0))
        mtimes = get_parquet_mtimes(tmp_path)
        table.merge(numbered(range(0, 4000, 100), "new", 1))
        assert (
            len(mtimes.items() - get_parquet_mtimes(tmp_path).items())
            <= 40
            < len(mtimes) / 2
        )
        assert_rows_equal(
            table.read().groupBy("value").count(), [("new", 40), ("old", 299_960)]
        )

    def test_buckets_split_as_small_batches_grow_the_table(
        self, table, numbered, monkeypatch
    ):
        monkeypatch.setattr(
            keyed, "bits_for", lambda n_rows: (n_rows // 100).bit_length()
        )
        bucket_counts = []
        for start in range(0, 320, 80):
            table.merge(numbered(range(start, start + 80), "old", 0))
            bucket_counts.append(len(table.files.partitions()))
        assert bucket_counts == [1, 1, 2, 4] and table.read().count() == 320

    def test_uneven_splits_and_empty_buckets_do_not_lose_or_duplicate_keys(
        self, table, numbered, monkeypatch, stop_at
    ):
        def merge(ids: range, bits: int, version: int) -> None:
            monkeypatch.setattr(keyed, "bits_for", lambda n_rows: bits)
            expected.update({f"key{n}": (f"key{n}", "v", version) for n in ids})
            table.merge(numbered(ids, "v", version))

        expected = {}
        merge(range(30), 2, 0)
        stop_at(Table, "_replace", after=True)
        with pytest.raises(SimulatedCrash):
            merge(range(1), 5, 1)
        assert_rows_equal(table.read(), expected.values())
        table.discard(F.length("key") == 4)
        expected = {key: row for key, row in expected.items() if len(key) > 4}
        merge(range(8, 13), 0, 2)
        merge(range(28, 34), 6, 3)
        assert_rows_equal(table.read(), expected.values())
        assert_rows_equal(
            table.rows_for(numbered(range(20, 21), "", 0)), [expected["key20"]]
        )

    def test_merge_shuffles_once_and_writes_one_file_per_bucket(
        self, table, numbered, tmp_path, monkeypatch, capsys
    ):
        monkeypatch.setattr(keyed, "bits_for", lambda n_rows: 2)
        table.merge(numbered(range(100), "old", 0))
        writer_cls = type(table.read().write)
        original_parquet = writer_cls.parquet

        def explain_and_write(self, *args, **options):
            self._df.explain()
            original_parquet(self, *args, **options)

        monkeypatch.setattr(writer_cls, "parquet", explain_and_write)
        table.merge(numbered(range(100), "new", 1))
        assert capsys.readouterr().out.count("Exchange") == 1
        footers = [
            pq.read_metadata(tmp_path / name) for name in get_parquet_mtimes(tmp_path)
        ]
        assert [footer.row_group(0).column(0).compression for footer in footers] == [
            "ZSTD"
        ] * 4

    def test_hot_key_is_deduplicated_before_bucket_shuffle(
        self, spark, table, monkeypatch
    ):
        row_counts = []
        original_latest = KeyedTable._latest

        def latest_spy(self, rows, *args):
            row_counts.append(rows.count())
            return original_latest(self, rows, *args)

        monkeypatch.setattr(KeyedTable, "_latest", latest_spy)
        skewed_df = spark.range(150_000).selectExpr(
            "'a' AS key", "'v' AS value", "int(id) AS part"
        )
        table.merge(skewed_df)
        table.merge(
            skewed_df.withColumn("value", F.lit("u")), replace_equal_versions=True
        )
        assert row_counts == [1, 2]
        assert_rows_equal(table.read(), [("a", "u", 149_999)])

    def test_bucket_count_scales_with_square_root_of_row_count(self):
        assert [keyed.bits_for(n) for n in (0, 2000, 10**6, 10**8, 10**12)] == [
            0,
            0,
            8,
            12,
            16,
        ]

    def test_discard_removes_only_matching_rows(self, table, frame):
        table.merge(frame(("a", "x", 1), ("b", None, 2), ("c", "y", 3)))
        table.discard(F.col("value") == "x")
        assert_rows_equal(table.read(), [("b", None, 2), ("c", "y", 3)])

    def test_merge_removes_superseded_rows_from_storage(
        self, spark, table, frame, tmp_path
    ):
        table.merge(frame(("a", "first", 0), ("b", "first", 0)))
        table.merge(frame(("a", "second", 1)))
        table.merge(frame(("a", "third", 2)))
        stored_df = spark.read.parquet(
            *(str(tmp_path / name) for name in get_parquet_mtimes(tmp_path))
        )
        assert_rows_equal(
            stored_df.select(*COLUMNS), [("a", "third", 2), ("b", "first", 0)]
        )

    def test_merge_can_replace_equal_versions_but_not_newer_ones(self, table, frame):
        table.merge(frame(("a", "z", 0), ("b", "z", 1)))
        table.merge(
            frame(("a", "m", 0), ("a", "k", 0), ("b", "m", 0)),
            replace_equal_versions=True,
        )
        assert_rows_equal(table.read(), [("a", "m", 0), ("b", "z", 1)])

    @pytest.mark.parametrize("after", [False, True])
    def test_interrupted_merge_is_readable_and_retryable(
        self, table, frame, stop_at, after
    ):
        table.merge(frame(("a", "z", 0), ("b", "old", 0)))
        expected = [("a", "new", 0), ("b", "old", 0)]
        stop_at(Table, "_replace", after=after)
        with pytest.raises(SimulatedCrash):
            table.merge(frame(("a", "new", 0)), replace_equal_versions=True)
        assert_rows_equal(table.read(), expected)
        table.merge(frame(("a", "new", 0)), replace_equal_versions=True)
        assert_rows_equal(table.read(), expected)
        assert table.files.meta.glob("journal*") == []
