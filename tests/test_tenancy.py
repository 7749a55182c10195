"""Subscription, licence and shop changes on made-up requests."""

import datetime as dt


from bahikhata.operators import tenancy as T
from bahikhata.sources.tables import SCHEMAS

SUB_REQ = ("tenant_id string, request_id string, seq long, ts timestamp, op string, plan string, days int, "
           "status string")
TS = dt.datetime(2024, 12, 31, 10)


def _subs(spark):
    return spark.createDataFrame([
        ("s1", "t1", "monthly", "active", dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.datetime(2024, 11, 1),
         dt.datetime(2024, 11, 1)),
        ("s2", "t1", "monthly", "expired", dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.datetime(2024, 10, 1),
         dt.datetime(2024, 10, 1))], SCHEMAS["subscriptions"])


def test_status_change_hits_newest_row_including_renewals(spark):
    req = spark.createDataFrame([
        ("t1", "a", 1, TS, "set_status", None, None, "suspended"),
        ("t1", "b", 2, TS, "renew", "yearly", 365, None),
        ("t1", "c", 3, TS, "set_status", None, None, "cancelled"),
        ("t2", "d", 1, TS, "set_status", None, None, "active"),
        ("t1", "e", 4, TS, "set_status", None, None, "paused")], SUB_REQ)
    out, nxt = T.subscription_changes(req, _subs(spark))
    got = {r.request_id: (r.status, r.reason) for r in out.collect()}
    assert got == {"a": ("applied", None), "b": ("applied", None), "c": ("applied", None),
                   "d": ("rejected", "no_subscription"), "e": ("rejected", "bad_status")}
    rows = {r.id: (r.status, r.current_period_end) for r in nxt.collect()}
    assert rows["s1"] == ("suspended", dt.date(2024, 12, 1))
    new = [v for k, v in rows.items() if k not in ("s1", "s2")]
    assert new == [("cancelled", dt.date(2025, 12, 31))]


def test_licence_first_claim_wins(spark):
    keys = spark.createDataFrame([("k1", "ABCD-1234", "monthly", 30, None, None, TS),
                                  ("k2", "USED-0000", "yearly", 365, "t9", TS, TS)],
                                 "id string, code string, plan string, days int, used_by_tenant_id string, "
                                 "used_at timestamp, created_at timestamp")
    claims = spark.createDataFrame([("t1", "c1", 1, TS, " abcd-1234 "), ("t2", "c2", 2, TS, "ABCD-1234"),
                                    ("t3", "c3", 3, TS, "used-0000"), ("t4", "c4", 4, TS, "nope")],
                                   "tenant_id string, request_id string, seq long, ts timestamp, code string")
    check = {r.request_id: (r.result, r.plan, r.days) for r in T.license_check(claims, keys).collect()}
    assert check == {"c1": ("valid", "monthly", 30), "c2": ("valid", "monthly", 30), "c3": ("used", None, None),
                     "c4": ("unknown", None, None)}
    out, next_keys, next_subs = T.license_redeem(claims, keys, _subs(spark))
    assert {r.request_id: r.outcome for r in out.collect()} == {"c1": "redeemed", "c2": "already_used",
                                                                 "c3": "already_used", "c4": "unknown"}
    assert {r.code: r.used_by_tenant_id for r in next_keys.collect()} == {"ABCD-1234": "t1", "USED-0000": "t9"}
    assert next_subs.where("tenant_id = 't1' AND status = 'active' AND plan = 'monthly'").count() == 2


def test_register_setup_and_feed(spark):
    tenants = spark.createDataFrame([("t1", "Shop", "abc", False, None, TS, None, None, None, None, None, None,
                                      None, None)], SCHEMAS["tenants"])
    req = spark.createDataFrame([
        ("r1", 1, TS, "register", None, " New Shop ", None, None, None, None, None, None),
        ("r2", 2, TS, "setup", "t1", None, "Addr", "99", "GST", "Thanks", "No returns", None),
        ("r3", 3, TS, "feed", "t1", None, None, None, None, None, None, True),
        ("r4", 4, TS, "setup", "t9", None, "X", None, None, None, None, None)],
        "request_id string, seq long, ts timestamp, op string, tenant_id string, shop_name string, address string, "
        "mobile string, gst_number string, footer_message string, terms string, feed_enabled boolean")
    out, nxt = T.tenant_changes(req, tenants)
    assert {r.request_id: r.status for r in out.collect()} == {"r1": "applied", "r2": "applied", "r3": "applied",
                                                              "r4": "rejected"}
    rows = {r.shop_name: r for r in nxt.collect()}
    assert rows["Shop"].configured and rows["Shop"].feed_enabled and rows["Shop"].terms == "No returns"
    code = rows["New Shop"].installation_id
    assert len(code) == 12 and all(c in "0123456789abcdef" for c in code)
    assert rows["New Shop"].configured is False and rows["New Shop"].feed_enabled is False

