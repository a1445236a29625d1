"""Table jobs under bad, rewritten and half-finished input, and operators with padded or tied rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import registry, transfers
from ledgerlens.plans import tables
from ledgerlens.sources import SCHEMAS
from ledgerlens.sources.tables import SchemaMismatch

TIME = dt.datetime(2022, 1, 1)


def transfer_rows(spark, count, day=1):
    rows = [(b"t" * 20, b"a" * 20, b"b" * 20, Decimal(k), TIME.replace(day=day), k, b"h" * 32, k) for k in range(count)]
    return spark.createDataFrame(rows, SCHEMAS["token_transfers"]).coalesce(1)


@pytest.mark.parametrize("broken", [lambda df: df.drop("evt_index"),
                                    lambda df: df.withColumn("value", F.col("value").cast("decimal(20,0)"))])
def test_one_bad_file_beside_a_good_one_fails_the_ingest(spark, scratch_dir, broken):
    source, target = f"{scratch_dir}/in.parquet", f"{scratch_dir}/clean"
    transfer_rows(spark, 5).write.parquet(source)
    assert tables.ingest_transfers(spark, source, target).count() == 5
    log = spark.read.parquet(f"{target}_files").count()
    broken(transfer_rows(spark, 9)).write.mode("append").parquet(source)
    with pytest.raises(SchemaMismatch):
        tables.ingest_transfers(spark, source, target)
    assert spark.read.parquet(target).count() == 5 and spark.read.parquet(f"{target}_files").count() == log


def test_only_touched_partitions_are_read(spark, scratch_dir):
    for day in (1, 2, 3):
        tables.write_by_day(transfer_rows(spark, 2, day).withColumn("day", F.to_date("evt_block_time")), f"{scratch_dir}/t")
    stored = tables.in_partitions_of(spark.read.parquet(f"{scratch_dir}/t"), transfer_rows(spark, 1, 2).select(F.to_date("evt_block_time").alias("day")))
    assert stored.count() == 2
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        stored.explain("formatted")
    filters = next(x for x in plan.getvalue().splitlines() if "PartitionFilters" in x)
    assert "2022-01-02" in filters or "18994" in filters


def test_a_merge_that_stopped_is_completed(spark, scratch_dir, monkeypatch):
    def balance(wallet, amount):
        return spark.createDataFrame([(TIME, wallet, b"t" * 20, Decimal(1), amount)], SCHEMAS["balances_daily"])

    target = f"{scratch_dir}/balances"
    tables.merge_balances(spark, balance(b"a" * 20, 1.0), target)

    def stop(*_args, **_options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "write_by_day", stop)
        tables.merge_balances(spark, balance(b"b" * 20, 2.0), target)
    merged = tables.merge_balances(spark, balance(b"c" * 20, 3.0), target)
    assert sorted(r["amount"] for r in merged.collect()) == [1.0, 2.0, 3.0]


def test_names_with_underscores_and_call_tables(spark):
    names = spark.createDataFrame([("s", "my_pool_evt_Big_Swap"), ("s", "vault_call_add_liquidity"), ("s", "plain")],
                                  "table_schema string, table_name string")
    found = {tuple(r)[2:] for r in registry.split_decoded_table_names(names).collect()}
    assert found == {("my_pool", "evt", "Big_Swap"), ("vault", "call", "add_liquidity")}


def test_labels_lose_all_surrounding_white_space(spark):
    labels = spark.createDataFrame([(b"a" * 20, "\tDex \n", " ns\t", "\nName x\r\n")], SCHEMAS["address_labels"])
    row = registry.address_book_clean(labels).first()
    assert (row["label_types"], row["namespace"], row["name"]) == (["dex"], "ns", "Name x")


def test_approximate_wallets_of_small_groups_are_exact(spark):
    rows = [(bytes([g]) * 20, bytes([k]) * 20, b"\xff" * 20, Decimal(1), TIME, k, b"h" * 32, k) for g in range(1, 60) for k in range(1, g + 1)]
    found = transfers.daily_active_wallets_approx(spark.createDataFrame(rows, SCHEMAS["token_transfers"]))
    assert {r["token"][0]: (r["active_approx"], r["transfers"]) for r in found.collect()} == {g: (g + 1, g) for g in range(1, 60)}
