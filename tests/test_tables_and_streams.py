"""Table loads, incremental jobs and streams: reruns, restarts and late files.

Input batches are made from the real transfer table by time: an early
batch, and a later batch that also repeats some early rows (logs delivered
twice) -- the late and repeated arrivals the jobs must absorb.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.issuance import issuance_events
from ledgerlens.plans import tables as jobs
from ledgerlens.sources import SCHEMAS, SchemaMismatch, read_table, table_path
from ledgerlens.streaming import issuance_stream, transfers_stream

CUT = "2022-01-01"


def split_transfers(spark, root, folder):
    """Write the transfers as two files: early rows, then late rows plus repeats of early ones."""
    rows = read_table(spark, root, "token_transfers")
    early = rows.filter(F.col("evt_block_time") < F.lit(CUT).cast("timestamp"))
    late = rows.filter(F.col("evt_block_time") >= F.lit(CUT).cast("timestamp")).unionByName(
        early.filter(F.dayofmonth("evt_block_time") == 1))
    early.coalesce(1).write.parquet(f"{folder}/batch1")
    late.coalesce(1).write.parquet(f"{folder}/batch2")
    first = [f for f in spark.read.parquet(f"{folder}/batch1").inputFiles()]
    second = [f for f in spark.read.parquet(f"{folder}/batch2").inputFiles()]
    return rows, first, second


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_transfers_ingest_reruns_and_quarantine(spark, table_root, scratch_dir):
    source = table_path(table_root, "token_transfers")
    target = f"{scratch_dir}/clean"
    first = jobs.ingest_transfers(spark, source, target)
    n = first.count()
    again = jobs.ingest_transfers(spark, source, target)
    assert again.count() == n
    raw = read_table(spark, table_root, "token_transfers")
    good = raw.filter(F.col("value").isNotNull()).dropDuplicates()
    assert n == good.count()
    bad = spark.read.parquet(f"{target}_quarantine")
    assert bad.count() == raw.filter(F.col("value").isNull()).dropDuplicates().count()
    assert bad.select("reason").distinct().count() == 1
    cols = jobs.TRANSFER_COLUMNS
    assert as_set(first, cols) == as_set(good, cols)
    assert first.filter(F.col("day") != F.to_date("evt_block_time")).count() == 0


def test_transfers_ingest_rejects_wrong_schema(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "token_transfers")
    raw.withColumn("value", F.col("value").cast("string")).write.parquet(f"{scratch_dir}/src")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_transfers(spark, f"{scratch_dir}/src", f"{scratch_dir}/t")
    raw.drop("evt_index").write.parquet(f"{scratch_dir}/src2")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_transfers(spark, f"{scratch_dir}/src2", f"{scratch_dir}/t2")


def test_daily_incremental_equals_full_recompute(spark, table_root, scratch_dir):
    rows, first, second = split_transfers(spark, table_root, scratch_dir)
    state, target = f"{scratch_dir}/state", f"{scratch_dir}/daily"
    jobs.update_daily_transfer_totals(spark, first, state, target)
    jobs.update_daily_transfer_totals(spark, first + second, state, target)
    result = jobs.update_daily_transfer_totals(spark, first + second, state, target)
    full = jobs.daily_transfer_totals(rows.dropDuplicates().withColumn("day", F.to_date("evt_block_time")))
    cols = ["token", "day", "transfers", "volume", "null_values", "senders"]
    assert as_set(result, cols) == as_set(full.select(*cols), cols)
    assert result.count() == full.count()


def test_balances_upsert_picks_and_is_idempotent(spark, scratch_dir):
    # Made-up balance rows: one key with three candidate rows, one plain key.
    day = dt.datetime(2022, 1, 1)
    rows = [
        (day, b"\x01" * 20, b"\x02" * 20, Decimal(5), 1.0),
        (day, b"\x01" * 20, b"\x02" * 20, None, 3.0),
        (day, b"\x01" * 20, b"\x02" * 20, Decimal(7), 3.0),
        (day, b"\x03" * 20, b"\x02" * 20, Decimal(9), 2.0),
    ]
    schema = SCHEMAS["balances_daily"]
    df = spark.createDataFrame(rows, schema)
    target = f"{scratch_dir}/balances"
    jobs.merge_balances(spark, df, target)
    out = jobs.merge_balances(spark, df, target)
    got = {(bytes(r.wallet_address), r.amount_raw, r.amount) for r in out.collect()}
    assert got == {(b"\x01" * 20, 7, 3.0), (b"\x03" * 20, 9, 2.0)}
    update = spark.createDataFrame([(day, b"\x03" * 20, b"\x02" * 20, Decimal(1), 0.5)], schema)
    out = jobs.merge_balances(spark, update, target)
    got = {(bytes(r.wallet_address), r.amount_raw, r.amount) for r in out.collect()}
    assert got == {(b"\x01" * 20, 7, 3.0), (b"\x03" * 20, 1, 0.5)}


def test_product_dimension_load_replaces(spark, sf001):
    first_count = jobs.product_dimension_load(spark, sf001).count()
    second = jobs.product_dimension_load(spark, sf001)
    products = read_table(spark, sf001, "products")
    cols = products.columns
    assert second.count() == products.count() == first_count
    assert as_set(second, cols) == as_set(products, cols)


def test_stream_ingest_restarts_without_loss_or_repeats(spark, table_root, scratch_dir):
    rows, first, second = split_transfers(spark, table_root, scratch_dir)
    source = f"{scratch_dir}/incoming"
    spark.read.parquet(*first).write.parquet(source, mode="append")
    target, checkpoint = f"{scratch_dir}/rows", f"{scratch_dir}/ckpt"
    transfers_stream.ingest_transfer_stream(spark, source, target, checkpoint)
    spark.read.parquet(*second).write.parquet(source, mode="append")
    transfers_stream.ingest_transfer_stream(spark, source, target, checkpoint)
    out = transfers_stream.ingest_transfer_stream(spark, source, target, checkpoint)
    cols = jobs.TRANSFER_COLUMNS
    distinct = rows.dropDuplicates()
    assert out.count() == distinct.count()
    assert as_set(out, cols) == as_set(distinct, cols)


def test_hourly_stream_matches_batch(spark, table_root, scratch_dir):
    rows, first, second = split_transfers(spark, table_root, scratch_dir)
    source = f"{scratch_dir}/incoming"
    spark.read.parquet(*first).write.parquet(source, mode="append")
    args = (f"{scratch_dir}/rows", f"{scratch_dir}/totals", f"{scratch_dir}/ckpt")
    transfers_stream.hourly_transfer_stream(spark, source, *args)
    spark.read.parquet(*second).write.parquet(source, mode="append")
    out = transfers_stream.hourly_transfer_stream(spark, source, *args)
    batch = transfers_stream.hourly_totals(rows.dropDuplicates().withColumn("day", F.to_date("evt_block_time")))
    cols = ["token", "hour", "transfers", "volume", "senders"]
    assert out.count() == batch.count()
    assert as_set(out, cols) == as_set(batch.select(*cols), cols)


def test_many_waiting_files_make_one_batch(spark, sf001, scratch_dir):
    """Each further batch would read and write the same days again."""
    source, checkpoint = f"{scratch_dir}/incoming", f"{scratch_dir}/ckpt"
    rows = read_table(spark, sf001, "token_transfers")
    rows.repartition(20).write.parquet(source)
    out = transfers_stream.hourly_transfer_stream(spark, source, f"{scratch_dir}/rows", f"{scratch_dir}/totals", checkpoint)
    assert out.agg(F.sum("transfers")).first()[0] == rows.dropDuplicates().count()
    assert len(list(Path(checkpoint, "commits").glob("[0-9]*"))) == 1


def test_issuance_stream_with_late_router_logs(spark, table_root, scratch_dir):
    logs = read_table(spark, table_root, "issuance_logs")
    routers = read_table(spark, table_root, "router_logs")
    products = read_table(spark, table_root, "products")
    logs_dir, routers_dir = f"{scratch_dir}/logs", f"{scratch_dir}/routers"
    logs.write.parquet(logs_dir)
    # Router logs arrive in two batches; the second holds the later half.
    cut = routers.agg(F.expr("percentile_approx(evt_block_time, 0.5)")).first()[0]
    routers.filter(F.col("evt_block_time") < F.lit(cut)).write.parquet(routers_dir, mode="append")
    args = (products, f"{scratch_dir}/state", f"{scratch_dir}/events", f"{scratch_dir}/ckpt")
    issuance_stream.maintain_issuance_events(spark, logs_dir, routers_dir, *args)
    routers.filter(F.col("evt_block_time") >= F.lit(cut)).write.parquet(routers_dir, mode="append")
    out = issuance_stream.maintain_issuance_events(spark, logs_dir, routers_dir, *args)
    batch = issuance_events(logs, products, routers)
    cols = ["evt_tx_hash", "evt_index", "module", "contract_use_type", "evt_type", "amount"]
    assert out.count() == batch.count()
    assert as_set(out, cols) == as_set(batch, cols)


def test_transfers_ingest_reads_only_new_files(spark, table_root, scratch_dir):
    rows, first, second = split_transfers(spark, table_root, scratch_dir)
    # The source folder receives the early file, then the late file (which repeats early rows).
    source = f"{scratch_dir}/source"
    spark.read.parquet(*first).coalesce(1).write.parquet(source)
    target = f"{scratch_dir}/clean"
    jobs.ingest_transfers(spark, source, target)
    spark.read.parquet(*second).coalesce(1).write.mode("append").parquet(source)
    result = jobs.ingest_transfers(spark, source, target)
    again = jobs.ingest_transfers(spark, source, target)
    cols = jobs.TRANSFER_COLUMNS
    good = rows.filter(F.col("value").isNotNull()).dropDuplicates()
    assert result.count() == good.count() == again.count()
    assert as_set(result, cols) == as_set(good, cols)
    logged = spark.read.parquet(f"{target}_files").select("file").collect()
    assert len(logged) == len(spark.read.parquet(source).inputFiles()) == 2


def test_balances_upsert_on_tables_equals_brute_force(spark, table_root, scratch_dir):
    updates = read_table(spark, table_root, "balances_daily")
    target = f"{scratch_dir}/balances"
    jobs.merge_balances(spark, updates, target)
    out = jobs.merge_balances(spark, updates, target)
    best = {}
    for r in updates.collect():
        key = (r.day, bytes(r.wallet_address), bytes(r.token_address))
        rank = (r.amount is not None, r.amount, r.amount_raw is not None, r.amount_raw)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r.amount_raw, r.amount))
    got = {(r.day, bytes(r.wallet_address), bytes(r.token_address)): (r.amount_raw, r.amount) for r in out.collect()}
    assert out.count() == len(got) == len(best)
    assert got == {k: v for k, (_, v) in best.items()}


def test_all_transfer_jobs_store_rows_once(spark, table_root, scratch_dir):
    rows, first, second = split_transfers(spark, table_root, scratch_dir)
    source, target = f"{scratch_dir}/incoming", f"{scratch_dir}/transfers"
    hourly = (target, f"{scratch_dir}/hourly", f"{scratch_dir}/hourly_checkpoint")
    spark.read.parquet(*first).coalesce(1).write.parquet(source)
    jobs.ingest_transfers(spark, source, target)
    transfers_stream.hourly_transfer_stream(spark, source, *hourly)
    spark.read.parquet(*second).coalesce(1).write.mode("append").parquet(source)
    # The later file is loaded by another job than the first one; every job's own result must take it in.
    files = spark.read.parquet(source).inputFiles()
    daily = jobs.update_daily_transfer_totals(spark, files, target, f"{scratch_dir}/daily")
    totals = transfers_stream.hourly_transfer_stream(spark, source, *hourly)
    stream = transfers_stream.ingest_transfer_stream(spark, source, target, f"{scratch_dir}/checkpoint")
    clean = jobs.ingest_transfers(spark, source, target)
    distinct = rows.dropDuplicates()
    count = distinct.count()
    assert spark.read.parquet(target).count() == stream.count() == count
    assert clean.count() == distinct.filter(F.col("value").isNotNull()).count()
    assert daily.agg(F.sum("transfers")).first()[0] == totals.agg(F.sum("transfers")).first()[0] == count
