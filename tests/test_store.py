import pytest
from pyspark.sql import functions as F

from pixverdict.sources import store as store_module
from pixverdict.sources.store import Store


def make_key_value_df(spark, rows: str):
    return spark.sql(f"SELECT string(k) AS k, v FROM VALUES {rows} AS t(k, v)")


def read_sorted_rows(store, table="t"):
    return sorted(map(tuple, store.read(table).collect()), key=repr)


def test_failed_transaction_leaves_all_tables_unchanged(spark, out_dir):
    with Store(spark, out_dir).transaction() as tx:
        tx.replace("t", make_key_value_df(spark, "('a', 1)"))
    with pytest.raises(Exception, match="made-up failure"), Store(
        spark, out_dir
    ).transaction() as tx:
        tx.replace("t", make_key_value_df(spark, "('a', 2)"))
        tx.append(
            "events",
            spark.range(1).select(
                F.raise_error("made-up failure").cast("int").alias("x")
            ),
        )
    reopened = Store(spark, out_dir)
    assert read_sorted_rows(reopened) == [("a", 1)]
    assert "events" not in reopened


def test_upsert_replaces_all_rows_for_a_key_and_is_null_safe(spark, out_dir):
    store = Store(spark, out_dir)
    for rows in (
        "('a', 1), ('a', 2), (NULL, 3), ('b', 4)",
        "('a', 5), ('c', 6)",
        "(NULL, 7), ('c', 8)",
    ):
        with store.transaction() as tx:
            tx.upsert("t", make_key_value_df(spark, rows), ["k"])
    assert read_sorted_rows(Store(spark, out_dir)) == [
        ("a", 5),
        ("b", 4),
        ("c", 8),
        (None, 7),
    ]


def test_many_upserts_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_WRITES", 2)
    store = Store(spark, out_dir)
    for i in range(6):
        with store.transaction() as tx:
            tx.upsert("t", make_key_value_df(spark, f"('{i % 4}', {i})"), ["k"])
    assert read_sorted_rows(store) == [("0", 4), ("1", 5), ("2", 2), ("3", 3)]
    assert len(store.tables["t"]["writes"]) <= 3
    assert Store(spark, out_dir).version == 6


def test_many_appends_are_compacted_without_losing_or_duplicating_rows(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD_WRITES", 3)
    store = Store(spark, out_dir)
    for i in range(11):
        with store.transaction() as tx:
            tx.append("t", make_key_value_df(spark, f"('a', {i})"))
            assert tx.written("t").count() == 1
    assert sorted(value for _, value in read_sorted_rows(store)) == list(range(11))
    assert len(store.tables["t"]["writes"]) == 3


def test_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    with first_writer.transaction() as tx:
        tx.replace("t", make_key_value_df(spark, "('a', 1)"))
    with pytest.raises(FileExistsError), second_writer.transaction() as tx:
        tx.replace("t", make_key_value_df(spark, "('a', 2)"))
    assert read_sorted_rows(Store(spark, out_dir)) == [("a", 1)]
