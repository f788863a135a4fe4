"""Streams give the batch result for any batching, restart, replay and arrival order."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from strata.jobs import changes as ch
from strata.jobs.layers import Layers
from strata.plans.incremental import conformed_orders_table
from strata.sources.raw import RAW_SCHEMAS, RawTables, raw_path
from strata.streaming import facts, mirror
from strata.streaming.state import read_stream
from tests.conftest import data_dir

DATASET = "odd"


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def multiset(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def split_feed(src: str, out_dir: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the rows of ``src`` into ``parts`` files, in order (or reversed)."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_feed(scratch_dir: str, table: str, parts: int, reverse: bool = False):
    staged = os.path.join(scratch_dir, "staged")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(staged)
    os.makedirs(feed)
    return split_feed(raw_path(data_dir(DATASET), table), staged, parts, reverse), feed


def land(files, feed):
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))


def test_mirror_survives_batching_restart_and_replay(spark, scratch_dir):
    raw = RawTables(spark, data_dir(DATASET))
    files, feed = staged_feed(scratch_dir, "customer_changes", 4)
    root, ckpt = os.path.join(scratch_dir, "mirror"), os.path.join(scratch_dir, "ckpt")
    land(files[:2], feed)
    stream = read_stream(spark, feed, RAW_SCHEMAS["customer_changes"], max_files_per_trigger=1)
    mirror.mirror_customers(spark, raw.customers, stream, root, ckpt)
    land(files[2:], feed)
    stream = read_stream(spark, feed, RAW_SCHEMAS["customer_changes"], max_files_per_trigger=1)
    state = mirror.mirror_customers(spark, raw.customers, stream, root, ckpt)
    expected = multiset(ch.customers_after_changes(spark, data_dir(DATASET)))
    assert multiset(mirror.mirror_table(spark, root)) == expected
    # Replaying a batch (the second one) leaves the mirror unchanged.
    replay = spark.read.schema(RAW_SCHEMAS["customer_changes"]).parquet(files[1])
    mirror.apply_batch(state, replay, 1)
    mirror.apply_batch(state, spark.read.schema(RAW_SCHEMAS["customer_changes"]).parquet(files[3]), 3)
    assert multiset(mirror.mirror_table(spark, root)) == expected


def test_mirror_loads_a_snapshot_that_was_never_committed(spark, scratch_dir):
    raw = RawTables(spark, data_dir(DATASET))
    files, feed = staged_feed(scratch_dir, "customer_changes", 1)
    land(files, feed)
    root = os.path.join(scratch_dir, "mirror")
    os.makedirs(os.path.join(root, "mirror", "customers", f"v={0:020d}", "_temporary", "0"))
    stream = read_stream(spark, feed, RAW_SCHEMAS["customer_changes"])
    mirror.mirror_customers(spark, raw.customers, stream, root, os.path.join(scratch_dir, "ckpt"))
    assert multiset(mirror.mirror_table(spark, root)) == multiset(ch.customers_after_changes(spark, data_dir(DATASET)))


def test_mirror_ignores_arrival_order(spark, scratch_dir):
    raw = RawTables(spark, data_dir(DATASET))
    files, feed = staged_feed(scratch_dir, "customer_changes", 3, reverse=True)
    land(files, feed)
    root = os.path.join(scratch_dir, "mirror")
    stream = read_stream(spark, feed, RAW_SCHEMAS["customer_changes"], max_files_per_trigger=1)
    mirror.mirror_customers(spark, raw.customers, stream, root, os.path.join(scratch_dir, "ckpt"))
    assert multiset(mirror.mirror_table(spark, root)) == multiset(ch.customers_after_changes(spark, data_dir(DATASET)))


def test_order_streams_with_restart_match_batch(spark, scratch_dir):
    lay = Layers(spark, data_dir(DATASET))
    files, feed = staged_feed(scratch_dir, "sales_orders", 3)
    for f in files:
        land([f], feed)
        stream = read_stream(spark, feed, RAW_SCHEMAS["sales_orders"], max_files_per_trigger=1)
        orders = facts.stream_conformed_orders(spark, stream, os.path.join(scratch_dir, "orders"),
                                               os.path.join(scratch_dir, "ckpt_orders"))
        stream = read_stream(spark, feed, RAW_SCHEMAS["sales_orders"], max_files_per_trigger=1)
        summary = facts.stream_sales_summary(spark, stream, os.path.join(scratch_dir, "summary"),
                                             os.path.join(scratch_dir, "ckpt_summary"), lay.customers, lay.products)
    assert multiset(orders) == multiset(lay.orders)
    assert multiset(summary) == multiset(lay.sales_summary)
    # Replaying the last file changes nothing.
    target = conformed_orders_table(spark, os.path.join(scratch_dir, "orders"))
    target.apply(spark.read.schema(RAW_SCHEMAS["sales_orders"]).parquet(files[-1]), len(files) - 1)
    assert multiset(target.read().drop("sales_year", "sales_month")) == multiset(lay.orders)


def test_ticket_stream_counts_repeats_once(spark, scratch_dir):
    lay = Layers(spark, data_dir(DATASET))
    files, feed = staged_feed(scratch_dir, "support_tickets", 3, reverse=True)
    land(files, feed)
    stream = read_stream(spark, feed, RAW_SCHEMAS["support_tickets"], max_files_per_trigger=1)
    got = facts.stream_ticket_summary(spark, stream, os.path.join(scratch_dir, "tickets"),
                                      os.path.join(scratch_dir, "ckpt"))
    assert multiset(got) == multiset(lay.ticket_summary)
