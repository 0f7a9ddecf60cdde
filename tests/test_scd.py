import random

from pyspark.sql import functions as F

from builders import day
from tidewater.operators.marks import MARKED, with_marks
from tidewater.operators.scd import first_versions, scd1, scd2, version_changes
from tidewater.streaming.changes import KeyedTable, apply_changes, scd_schema
from tidewater.streaming.snapshots import SnapshotTable
from tidewater.streaming.tables import stream_table

SCHEMA = "k string, v string, n int, seq timestamp"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _changes(spark, rows):
    return spark.createDataFrame([(k, v, n, day(s)) for k, v, n, s in rows], SCHEMA)


CHANGES = [("a", "x", 1, 1), ("a", "y", 2, 3), ("a", "z", 3, 2), ("a", "w", None, 3),
           ("b", "p", 5, 1), ("b", "p", 5, 1), ("b", None, 6, 4), (None, "u", 7, 2), (None, "v", 8, 5),
           ("c", "q", 1, 1), ("c", "q", 1, 2)]


def test_scd2_intervals_follow_sequence_not_arrival(spark):
    out = scd2(_changes(spark, [("a", "one", 1, 1), ("a", "three", 3, 3), ("a", "two", 2, 2)]), ["k"], "seq")
    got = [(r.v, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in out.orderBy("valid_from").collect()]
    assert got == [("one", 1, 2), ("two", 2, 3), ("three", 3, None)]


def test_scd2_ties_keep_greatest_row_and_null_keys_group(spark):
    out = scd2(_changes(spark, CHANGES), ["k"], "seq")
    a3 = out.filter((F.col("k") == "a") & (F.col("seq") == day(3))).collect()
    assert [(r.v, r.n) for r in a3] == [("y", 2)]
    nulls = out.filter(F.col("k").isNull()).orderBy("seq").collect()
    assert [(r.v, r.valid_to.day if r.valid_to else None) for r in nulls] == [("u", 5), ("v", None)]
    # Every key has exactly one open version and contiguous intervals.
    open_counts = out.groupBy("k").agg(F.count_if(F.col("valid_to").isNull()).alias("o")).collect()
    assert all(r.o == 1 for r in open_counts)
    assert out.filter(F.col("k") == "c").count() == 2


def test_scd1_newest_row_wins_wholesale(spark):
    out = {r.k: r for r in scd1(_changes(spark, CHANGES), ["k"], "seq").collect()}
    assert (out["a"].v, out["a"].n) == ("y", 2)
    assert (out["b"].v, out["b"].n) == (None, 6)
    assert out[None].v == "v"


def _table(spark, path, scd_type):
    return KeyedTable(spark, path, scd_schema(_changes(spark, []).schema, scd_type), ["k"], "seq", scd_type)


def test_changes_in_any_split_give_the_batch_result(spark, scratch):
    rng = random.Random(7)
    whole = {1: _rows(scd1(_changes(spark, CHANGES), ["k"], "seq")), 2: _rows(scd2(_changes(spark, CHANGES), ["k"], "seq"))}
    for n in range(3):
        rows = CHANGES[:]
        rng.shuffle(rows)
        cut = sorted(rng.sample(range(1, len(rows)), 2))
        parts = [rows[:cut[0]], rows[cut[0]:cut[1]], rows[cut[1]:]]
        for scd_type in (1, 2):
            table = _table(spark, f"{scratch}/{n}-{scd_type}", scd_type)
            for i, part in enumerate(parts):
                table.apply(_changes(spark, part), f"part {i}")
            assert _rows(table.read()) == whole[scd_type]
            written = table.changes().count()
            table.apply(_changes(spark, parts[0]), "part 0")  # applied before, so it is passed over
            assert table.latest_version() == 2
            table.apply(_changes(spark, parts[0]), "the same rows again")
            assert _rows(table.read()) == whole[scd_type] and table.changes().count() == written


def test_an_older_change_leaves_the_newest_row(spark, scratch):
    table = _table(spark, scratch, 1)
    table.apply(_changes(spark, [("a", "new", 2, 5)]), "1")
    table.apply(_changes(spark, [("a", "old", 1, 1)]), "2")
    assert not table.apply(_changes(spark, []), "3")
    assert _rows(table.read()) == _rows(_changes(spark, [("a", "new", 2, 5)]))


def test_written_rows_do_not_grow_with_the_table(spark, scratch):
    for size in (10, 1000):
        table = _table(spark, f"{scratch}/{size}", 2)
        table.apply(_changes(spark, [(f"k{i}", "v", i, 1) for i in range(size)]), "many")
        table.apply(_changes(spark, [("k1", "w", 0, 2), ("new", "w", 0, 2), ("k2", "earlier", 0, 1), ("k3", "z", 0, 1)]), "few")
        rows = {(r.k, r.v, r.change) for r in table.changes(after=0).collect()}
        assert rows == {("k1", "v", "close"), ("k1", "w", "insert"), ("new", "w", "insert"), ("k3", "z", "replace")}


def test_first_changes_are_shuffled_only_to_be_grouped(spark):
    """An empty table takes them as they are: nothing is joined, and each row is sent to its key and sequence, then to its key."""
    for scd_type, exchanges in ((1, 1), (2, 2)):
        changes = _changes(spark, CHANGES)
        first = first_versions(changes, ["k"], "seq", scd_type)
        plan = first._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == exchanges and "Join" not in plan
        empty = spark.createDataFrame([], scd_schema(changes.schema, scd_type))
        assert _rows(first) == _rows(version_changes(empty, changes, ["k"], "seq", scd_type).select(first.columns))


def test_a_commit_sends_each_change_to_its_key_once(spark, scratch, monkeypatch):
    """With or without a key that has many rows, which are reduced first, the table is the same."""
    plans, commit = [], SnapshotTable.commit

    def planned(self, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(self, df, *args, **options)

    monkeypatch.setattr(SnapshotTable, "commit", planned)
    for least, exchanges in ((10_000, 1), (1, 2)):
        monkeypatch.setattr("tidewater.streaming.changes.FREQUENT", least)
        table = _table(spark, f"{scratch}/{least}", 2)
        table.apply(_changes(spark, CHANGES), "first")
        assert plans[-1].count("Exchange hashpartitioning") == exchanges
        table.apply(_changes(spark, CHANGES[:4] + [("a", "t", 0, 2), ("d", "t", 0, 2)]), "second")
        assert _rows(table.read()) == _rows(scd2(_changes(spark, CHANGES + [("a", "t", 0, 2), ("d", "t", 0, 2)]), ["k"], "seq"))


def test_stored_rows_are_first_matched_with_the_changed_keys(spark, scratch):
    """All further steps then only see rows of these keys, however large the table is."""
    table = _table(spark, scratch, 2)
    for i, part in enumerate((CHANGES[:4], CHANGES[4:8], CHANGES[8:])):
        table.apply(_changes(spark, part), str(i))
    whole = table.read()
    for keys in (["a", None], ["c", "unknown"]):
        touched = _changes(spark, [(k, "v", 0, 1) for k in keys * 2])
        assert _rows(table.read(touched)) == [r for r in _rows(whole) if r[0] in keys]


def test_marks_find_every_match_and_little_else(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("k"))
    marked = with_marks(rows, rows.filter("id < 1000"), ["k"]).filter(MARKED).select("id").collect()
    found = {r.id for r in marked}
    assert found >= {*range(1000), *range(1000, 2000, 10)} and len(found) < 1150 and len(marked) == len(found)


def test_unaltered_rows_stay_where_they_are_read(spark, scratch):
    """However large a table is, reading it shuffles only rows that were altered."""
    table = _table(spark, scratch, 2)
    for i, part in enumerate((CHANGES[:4], CHANGES[4:8], CHANGES[8:])):
        table.apply(_changes(spark, part), str(i))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = table.read()
        assert "SortMergeJoin" not in whole._jdf.queryExecution().executedPlan().toString()
        assert _rows(whole) == _rows(scd2(_changes(spark, CHANGES), ["k"], "seq"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_only_the_newest_state_stays(spark, scratch):
    table = _table(spark, f"{scratch}/table", 2)
    for i, part in enumerate((CHANGES[:4], CHANGES[4:8], CHANGES[8:])):
        table.apply(_changes(spark, part), str(i))
    before, states = _rows(table.read()), _rows(table.states())
    assert [s[2] for s in states] == [True, True, False] and states[-1][1] == len(before)
    assert len(table.keep_newest_state()) == 3
    assert _rows(table.read()) == before and _rows(table.states()) == states[-1:]
    table.apply(_changes(spark, [("a", "later", 1, 9)]), "after")
    assert table.read().count() == len(before) + 1 and table.keep_newest_state() and not table.keep_newest_state()


def test_streamed_changes_apply_batch_by_batch(spark, scratch):
    source = f"{scratch}/changes"
    schema = _changes(spark, []).schema
    for part in (CHANGES[:4], CHANGES[4:8], CHANGES[8:]):
        _changes(spark, part).coalesce(1).write.mode("append").parquet(source)
    target = _table(spark, f"{scratch}/target", 2)
    for _ in range(2):  # the second run finds no new files and commits nothing
        apply_changes(stream_table(spark, source, schema, max_files_per_trigger=1), target, f"{scratch}/checkpoint").awaitTermination()
        assert target.latest_version() == 2
    assert _rows(target.read()) == _rows(scd2(_changes(spark, CHANGES), ["k"], "seq"))
