from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.compare import assert_same_rows, values
from tieout.schema import BOOKINGS, CURRENCIES
from tieout.sources.csv_files import csv_writer, read_in_order, read_report_csv
from tieout.sources.files import exists
from tieout.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchStore,
    new_scratch_path,
    get_checkpoint_folder,
    stage,
)
from tieout.sources.store import Store, source_file_column
from tieout.sources.tables import FILE_FORMATS, Tables, apply_defaults


def test_failed_write_preserves_existing_table(spark, target):
    store = Store(spark, target)
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers",
            spark.range(100, numPartitions=4).filter("assert_true(id < 99) IS NULL"),
        )
    # Simulate the partial output left by a node that fails mid-write.
    uncommitted_dir = Path(target, "numbers", "00000002-all-00000000")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert sorted(values(store.read("numbers"))) == [0, 1, 2]


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, target):
    store = Store(spark, target)
    original_df = store.replace("numbers", spark.range(3))
    assert sorted(
        values(store.replace("numbers", original_df.selectExpr("id * 2 AS id")))
    ) == [0, 2, 4]


def test_appends_are_idempotent_and_superseded_by_replace(spark, target):
    store = Store(spark, target)
    store.append("numbers", spark.range(2), number=1)
    store.append("numbers", spark.range(2), number=1)
    assert sorted(values(store.append_new("numbers", spark.range(4), "id"))) == [
        0,
        1,
        2,
        3,
    ]
    assert values(store.replace("numbers", spark.range(9, 10))) == [9]
    assert store.names() == ["numbers"]


def make_stub_session(master: str, settings: dict):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_folder():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/tieout-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_stub_session(master, {}))


def test_scratch_store_deletes_only_its_own_tables_on_exit(spark):
    with ScratchStore(spark) as scratch:
        temporary_df = scratch.stage(spark.range(3))
        retained_df = stage(temporary_df)
    assert not any(exists(spark, file) for file in temporary_df.inputFiles())
    assert sorted(values(retained_df)) == [0, 1, 2]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_table_round_trips_in_every_format(spark, tables_of, tmp_path, file_format):
    edge_cases = [
        rows.booking(1, ' a,"b"\\\n', "9999999999999999.99"),
        rows.booking(2, "é", "0.10", trade_date=rows.BASE_DATE),
    ]
    bookings = Tables(spark, tables_of(internal_transactions=edge_cases)).bookings
    reordered_df = bookings.select(*reversed(bookings.columns))
    writer = (
        csv_writer(reordered_df)
        if file_format == "csv"
        else reordered_df.write.format(file_format)
    )
    writer.save(str(tmp_path / f"{BOOKINGS.name}.{file_format}"))
    tables = Tables(spark, tmp_path)
    assert_same_rows(tables.bookings.collect(), bookings.collect())
    assert_same_rows(tables.with_defaults(BOOKINGS).collect(), bookings.collect())


def test_table_is_read_from_first_folder_containing_it(spark, tables_of, target):
    source = tables_of()
    Store(spark, target).replace(
        "funds", Tables(spark, source).funds.filter("fund_id = 2")
    )
    tables = Tables(spark, target, source)
    assert (values(tables.funds, "fund_id"), tables.accounts.count()) == ([2], 2)
    with pytest.raises(FileNotFoundError, match="accounts"):
        Tables(spark, target)["accounts"]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    input_df = spark.range(1).selectExpr(
        "'XTS' AS currency_code", "'Test' AS currency_name", "NULL AS is_supported"
    )
    assert values(apply_defaults(input_df, CURRENCIES)) == [("XTS", "Test", 2, None)]
    with pytest.raises(ValueError, match="currency_name"):
        apply_defaults(input_df.drop("currency_name"), CURRENCIES)


def test_csv_preserves_text_and_order_across_part_files(spark, target):
    texts = [
        "a,b",
        ' "q" ',
        "back\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#",
        " ",
        "é😀",
        None,
        "z" * 30_000,
    ] * 5
    df = spark.createDataFrame(list(enumerate(texts, start=1)), "id int, text string")
    sorted_df = df.repartitionByRange(12, "id").sortWithinPartitions("id")
    folder = Store(spark, target).publish("texts.csv", csv_writer(sorted_df))
    expected = [
        (row_number, str(row_number), text)
        for row_number, text in enumerate(texts, start=1)
    ]
    assert_same_rows(read_in_order(spark, folder, df.columns).collect(), expected)


def test_read_report_csv_trims_whitespace_and_handles_missing_or_empty_files(
    spark, tmp_path
):
    (tmp_path / "padded.csv").write_text(" a.b\xa0,\tc\n 1 ,\xa0\n", encoding="utf-8")
    (tmp_path / "empty.csv").touch()
    report_df = read_report_csv(spark, str(tmp_path / "padded.csv"))
    assert (report_df.columns, values(report_df)) == (["a.b", "c"], [("1", None)])
    for name in ("empty.csv", "missing.csv"):
        assert values(
            read_report_csv(spark, str(tmp_path / name)).agg(F.count("*"))
        ) == [0]


def test_multi_table_writes_commit_atomically(spark, target):
    store = Store(spark, target)
    store.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.together() as txn:
        txn.append("a", spark.range(7, 8))
        txn.replace("b", spark.range(2))
        raise ZeroDivisionError
    with store.together() as txn:
        txn.append("a", spark.range(1, 2))
        txn.replace("c", spark.range(3))
        assert (
            txn.names() == ["a", "c"]
            and store.names() == ["a"]
            and values(store.read("a")) == [0]
        )
    assert (
        store.names() == ["a", "c"]
        and sorted(values(store.read("a"))) == [0, 1]
        and store.revision() == 1
    )


def test_patch_replaces_only_specified_files(spark, target):
    store = Store(spark, target)
    store.replace("a", spark.range(6, numPartitions=3))
    origin = store.origin("a")
    for row_id, replacement_df in (
        (2, spark.range(20, 22, numPartitions=2)),
        (21, spark.range(30, 31)),
    ):
        store.patch(
            "a",
            values(
                store.read("a").filter(f"id = {row_id}").select(source_file_column())
            ),
            replacement_df,
        )
    assert (
        sorted(values(store.read("a"))) == [0, 1, 4, 5, 20, 30]
        and store.origin("a") == origin
    )
    assert (
        values(store.replace("a", spark.range(1))) == [0]
        and store.origin("a") != origin
    )
