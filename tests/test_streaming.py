"""Streaming jobs survive stops and replayed micro-batches and end equal to the batch results."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from deliverylens.plans.expected_sql import load_expected_sql
from deliverylens.sources.tables import read_table
from deliverylens.streaming import hourly, ingest, refresh
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SQL = load_expected_sql()
NAMES = ("user_actions", "courier_actions", "delivery_orders")


def split_in_row_order(src_folder: str, name: str, dest: str, parts: int) -> list[str]:
    """Write a table's rows, in order, as ``parts`` files; returns their paths."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(scratch: str, names=NAMES, parts: int = 4) -> tuple[dict, dict]:
    """Chunk files per table, moved into the stream folders in two rounds."""
    src = data_dir("sf0.001")
    chunks, live = {}, {}
    for name in names:
        chunks[name] = split_in_row_order(src, name, os.path.join(scratch, "chunks", name), parts)
        live[name] = os.path.join(scratch, "incoming", name)
        os.makedirs(live[name], exist_ok=True)
    return chunks, live


def release(chunks: dict, live: dict, part_range) -> None:
    for name, paths in chunks.items():
        for i in part_range:
            os.link(paths[i], os.path.join(live[name], os.path.basename(paths[i])))


def forget_last_commit(checkpoint: str) -> None:
    """Drop the last commit marker so the next start replays that micro-batch, as after a crash."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_user_actions_restart_and_replay(spark, scratch):
    chunks, live = staged(scratch, names=("user_actions",))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    release(chunks, live, range(0, 2))
    run(ingest.ingest_log(spark, live["user_actions"], out, "user_actions", ck, max_files_per_trigger=1))
    release(chunks, live, range(2, 4))
    run(ingest.ingest_log(spark, live["user_actions"], out, "user_actions", ck, max_files_per_trigger=1))
    forget_last_commit(ck)
    run(ingest.ingest_log(spark, live["user_actions"], out, "user_actions", ck, max_files_per_trigger=1))
    folder = data_dir("sf0.001")
    assert_same_rows(ingest.read_clean_log(spark, out, "user_actions"), folder, SQL["clean_user_actions"])
    raw = read_table(spark, folder, "user_actions")
    quarantined = spark.read.parquet(os.path.join(out, "user_actions_quarantine"))
    invalid = raw.filter(~raw.action.isin("create_order", "cancel_order")).count()
    assert quarantined.count() == invalid


def test_upsert_orders_restart_and_replay(spark, scratch):
    chunks, live = staged(scratch, names=("delivery_orders",))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    release(chunks, live, range(0, 3))
    run(ingest.upsert_orders(spark, live["delivery_orders"], out, ck, max_files_per_trigger=1))
    release(chunks, live, range(3, 4))
    forget_last_commit(ck)
    run(ingest.upsert_orders(spark, live["delivery_orders"], out, ck, max_files_per_trigger=1))
    assert_same_rows(ingest.read_order_table(spark, out), data_dir("sf0.001"), SQL["clean_delivery_orders"])


def test_live_hourly_cancel_rate_restart_and_replay(spark, scratch):
    chunks, live = staged(scratch)
    root, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    release(chunks, live, range(0, 1))
    run(hourly.live_hourly_cancel_rate(spark, live, root, ck, max_files_per_trigger=1))
    release(chunks, live, range(1, 4))
    run(hourly.live_hourly_cancel_rate(spark, live, root, ck, max_files_per_trigger=1))
    forget_last_commit(ck)
    run(hourly.live_hourly_cancel_rate(spark, live, root, ck, max_files_per_trigger=1))
    assert_same_rows(hourly.read_report(spark, root), data_dir("sf0.001"), SQL["hourly_cancel_rate"])


def test_incremental_refresh_handles_late_cancel_and_repeated_batch(spark, scratch):
    from deliverylens.plans import reports as rep
    from tests.fixture import rows, tables, ts
    ua, ca, o = rows()
    late_cancel = (1, 7, "cancel_order", ts("09-05", "09:00"))
    full = tables(spark, ua=ua + [late_cancel], ca=ca, o=o)
    early = [r for r in o if r[0] <= 4]
    first = tables(spark, ua=[r for r in ua if r[1] <= 4], ca=[r for r in ca if r[1] <= 4], o=early)
    rest = tables(spark, ua=[r for r in ua if r[1] > 4], ca=[r for r in ca if r[1] > 4],
                  o=[r for r in o if r[0] > 4])
    cancel_only = tables(spark, ua=[late_cancel], ca=[], o=[])
    p = full.products
    refresh.apply_batch(spark, scratch, p, 0, first.user_actions, first.courier_actions, first.orders)
    refresh.apply_batch(spark, scratch, p, 1, rest.user_actions, rest.courier_actions, rest.orders)
    refresh.apply_batch(spark, scratch, p, 1, rest.user_actions, rest.courier_actions, rest.orders)
    got = refresh.apply_batch(spark, scratch, p, 2, cancel_only.user_actions, cancel_only.courier_actions,
                              cancel_only.orders)
    assert got.collect() == rep.gross_profit(full).collect()


def test_catalog_tables_read_like_folders(spark):
    from deliverylens.plans import reports as rep
    from deliverylens.sources.tables import load_catalog_tables, load_tables
    folder_tables = load_tables(spark, data_dir("sf0.001"))
    for name, df in (("user_actions", folder_tables.user_actions), ("courier_actions", folder_tables.courier_actions),
                     ("delivery_orders", folder_tables.orders), ("products", folder_tables.products)):
        df.createOrReplaceTempView(name)
    assert rep.courier_load(load_catalog_tables(spark)).collect() == rep.courier_load(folder_tables).collect()


def test_compacted_order_table_equals_merged_log(spark, scratch):
    chunks, live = staged(scratch, names=("delivery_orders",))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    release(chunks, live, range(0, 2))
    run(ingest.upsert_orders(spark, live["delivery_orders"], out, ck, max_files_per_trigger=1))
    assert ingest.compact_orders(spark, out) == ingest.compact_orders(spark, out)
    release(chunks, live, range(2, 4))
    run(ingest.upsert_orders(spark, live["delivery_orders"], out, ck, max_files_per_trigger=1))
    assert_same_rows(ingest.read_order_table(spark, out), data_dir("sf0.001"), SQL["clean_delivery_orders"])
    ingest.compact_orders(spark, out)
    assert_same_rows(ingest.read_order_table(spark, out), data_dir("sf0.001"), SQL["clean_delivery_orders"])
