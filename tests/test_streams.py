"""Streams equal their batch results, also when the input arrives in several
files and the job is stopped and restarted from its checkpoint."""

import os
import re
import shutil
import tempfile

import pandas as pd
import pytest

from bahikhata.plans import streams
from bahikhata.streaming import cart_intake, daily_activity, live_feed

from .conftest import assert_matches_sql


@pytest.mark.parametrize("name", ["stream_daily_activity", "stream_cart_intake", "stream_activity_feed"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(streams, name)(spark, folder), folder, getattr(streams, name.upper() + "_SQL"))


def _split(src, dst, names, parts, order_by=None):
    """Copy tables into folders of several files, in table order or by ``order_by``."""
    import pyarrow.parquet as pq
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if order_by:
            table = table.sort_by(order_by)
        os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
        step = max(1, table.num_rows // parts + 1)
        for n, i in enumerate(range(0, table.num_rows, step)):
            path = os.path.join(dst, f"{name}.parquet", f"part-{i:08d}.parquet")
            pq.write_table(table.slice(i, step), path)
            # The file source takes files in modification-time order: arrival order.
            os.utime(path, (1_700_000_000 + n * 60, 1_700_000_000 + n * 60))


def _files(folder, name):
    d = os.path.join(folder, f"{name}.parquet")
    return sorted(os.listdir(d))


def _stage(all_dir, live_dir, names, upto):
    """Expose the first ``upto`` files of each table to the live folder."""
    for name in names:
        os.makedirs(os.path.join(live_dir, f"{name}.parquet"), exist_ok=True)
        for f in _files(all_dir, name)[:upto]:
            target = os.path.join(live_dir, f"{name}.parquet", f)
            if not os.path.exists(target):
                os.link(os.path.join(all_dir, f"{name}.parquet", f), target)


def test_daily_activity_restart(spark, small_dir):
    names = ["bills", "purchases", "expenses"]
    root = tempfile.mkdtemp(prefix="stream-")
    all_dir, live = os.path.join(root, "all"), os.path.join(root, "live")
    _split(small_dir, all_dir, names, 4)
    out, ck = os.path.join(root, "log"), os.path.join(root, "ck")
    snaps = os.path.join(root, "snapshots")
    _stage(all_dir, live, names, 2)
    daily_activity.start(spark, live, out, ck, max_files=1).awaitTermination()
    daily_activity.compact_log(spark, out, snaps)
    _stage(all_dir, live, names, 10)
    daily_activity.start(spark, live, out, ck, max_files=1).awaitTermination()
    assert_matches_sql(daily_activity.result(spark, out, snaps), small_dir, streams.STREAM_DAILY_ACTIVITY_SQL)


@pytest.mark.parametrize("order_by", ["bill_date", "id"])
def test_activity_feed_follows_documents_in_any_order(spark, small_dir, order_by):
    days = {"bills": "bill_date", "purchases": "purchase_date", "expenses": "expense_date"}
    root = tempfile.mkdtemp(prefix="stream-")
    all_dir, live = os.path.join(root, "all"), os.path.join(root, "live")
    for name, day in days.items():
        _split(small_dir, all_dir, [name], 3, day if order_by == "bill_date" else "id")
    for name in ("tenants", "suppliers", "products"):
        os.makedirs(live, exist_ok=True)
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), live)
    out, ck = os.path.join(root, "feed"), os.path.join(root, "ck")
    assert live_feed.result(spark, out).count() == 0
    for upto in (1, 10):
        _stage(all_dir, live, days, upto)
        live_feed.start(spark, live, out, ck, max_files=1).awaitTermination()
    assert_matches_sql(live_feed.result(spark, out), small_dir, streams.STREAM_ACTIVITY_FEED_SQL)
    totals = {(r.tenant_id, r.position): r.amount for r in live_feed.result(spark, out).where("section = 'totals'").collect()}
    above = live_feed.headings(spark, out).collect()
    assert {(r.tenant_id, i): v for r in above for i, v in enumerate(r[3:], 1)} == {k: f"₹ {v:,.2f}" for k, v in totals.items()}
    assert all(re.fullmatch(r"Last synced: \d\d-[A-Z][a-z]{2}-\d{4} \d\d:\d\d [AP]M", r.synced) for r in above)


def test_cart_intake_restart(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    all_dir, live = os.path.join(root, "all"), os.path.join(root, "live")
    _split(odd_dir, all_dir, ["carts"], 5)
    out, ck, snaps = os.path.join(root, "log"), os.path.join(root, "ck"), os.path.join(root, "snapshots")
    _stage(all_dir, live, ["carts"], 2)
    cart_intake.start(spark, live, out, ck, max_files=1).awaitTermination()
    cart_intake.compact_log(spark, out, snaps)
    _stage(all_dir, live, ["carts"], 10)
    cart_intake.start(spark, live, out, ck, max_files=1).awaitTermination()
    assert_matches_sql(cart_intake.result(spark, out, snaps), odd_dir, streams.STREAM_CART_INTAKE_SQL)
    assert_matches_sql(cart_intake.result(spark, out), odd_dir, streams.STREAM_CART_INTAKE_SQL)
