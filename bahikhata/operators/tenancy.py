"""Shops, their subscriptions and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ustrip

SUB_FIELDS = ["plan", "status", "current_period_start", "current_period_end"]


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Each shop's newest subscription row by creation time, then id.

    A max over a struct led by (created_at, id) is an ordinary aggregate, so
    shops with long histories are reduced before the shuffle.
    """
    newest = subscriptions.groupBy("tenant_id").agg(
        F.max(F.struct("created_at", "id", *SUB_FIELDS)).alias("s"))
    return newest.select("tenant_id", F.col("s.id").alias("subscription_id"),
                         *[F.col(f"s.{c}").alias(c) for c in SUB_FIELDS], F.col("s.created_at").alias("created_at"))


def subscription_status(tenants: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    """Each shop's standing on ``as_of`` from its newest subscription row."""
    latest = latest_subscription(subscriptions)
    shops = tenants.select(F.col("id").alias("tenant_id")).distinct()
    j = shops.join(latest, "tenant_id", "left")
    st = F.col("status")
    state = (F.when(F.col("subscription_id").isNull(), "none")
             .when(st == "demo", "demo")
             .when(st.isin("suspended", "cancelled"), st)
             .when(F.col("current_period_end") < F.lit(as_of).cast("date"), "expired")
             .when(st != "active", st)
             .otherwise("active"))
    out = j.select("tenant_id", state.alias("state"), F.col("current_period_end").alias("period_end"))
    return out.select("tenant_id", "state", F.col("state").isin("active", "demo").alias("is_active"),
                      "period_end")


def tenant_profile(tenants: DataFrame) -> DataFrame:
    """Every shop's profile for documents and feeds; unset flags read false."""
    return tenants.select(
        F.col("id").alias("tenant_id"), ustrip("installation_id").alias("shop_code"), "shop_name", "address",
        "mobile", "gst_number", "footer_message", "terms", "barcode_disclaimer",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("configured", "is_demo", "feed_enabled")])


# -- changes -------------------------------------------------------------------

# Period length in days of each paid plan.
PLAN_DAYS = {"monthly": 30, "yearly": 365}
STATUSES = ["active", "expired", "suspended", "cancelled", "demo"]


def _hash_id(*cols) -> Column:
    h = F.sha2(F.concat_ws("|", *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def subscription_changes(requests: DataFrame, subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renewals, demo periods and status changes.

    ``requests``: tenant_id, request_id, seq, ts, op (renew, demo,
    set_status), plan, days, status. A renewal appends an active period from
    the request's date to date + days (unused days are not carried over); a
    demo appends a demo row; a status change hits the shop's newest row at
    that point, counting rows appended by earlier requests. Returns
    (outcomes, next subscriptions).
    """
    r = requests.withColumn("day", F.to_date("ts"))
    appends = F.col("op").isin("renew", "demo")
    reason = (F.when(~F.col("op").isin("renew", "demo", "set_status"), "bad_op")
              .when((F.col("op") == "renew") & F.coalesce(F.col("days") <= 0, F.lit(True)), "bad_days")
              .when((F.col("op") == "set_status") & ~F.coalesce(F.col("status").isin(STATUSES), F.lit(False)),
                    "bad_status"))
    r = r.withColumn("reason", reason).withColumn(
        "new_id", F.when(appends & F.col("reason").isNull(), _hash_id(F.col("tenant_id"), F.col("request_id"))))
    earlier = Window.partitionBy("tenant_id").orderBy("seq", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    newest_existing = latest_subscription(subscriptions).select("tenant_id", F.col("subscription_id").alias("_old"))
    r = r.withColumn("_prev_new", F.last("new_id", ignorenulls=True).over(earlier)).join(
        newest_existing, "tenant_id", "left")
    target = F.when(F.col("op") == "set_status", F.coalesce("_prev_new", "_old")).otherwise(F.col("new_id"))
    r = r.withColumn("target", target).withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("target").isNull(), F.lit("no_subscription"))))
    outcomes = r.select("request_id", "tenant_id", "op", F.col("target").alias("subscription_id"),
                        F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
    ok = r.where(F.col("reason").isNull())
    new_rows = ok.where(appends).select(
        F.col("new_id").alias("id"), "tenant_id",
        F.when(F.col("op") == "renew", F.col("plan")).otherwise(F.lit("monthly")).alias("plan"),
        F.when(F.col("op") == "renew", F.lit("active")).otherwise(F.lit("demo")).alias("status"),
        F.col("day").alias("current_period_start"),
        F.when(F.col("op") == "renew", F.date_add("day", F.col("days").cast("int"))).otherwise(F.col("day"))
        .alias("current_period_end"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    last_status = ok.where(F.col("op") == "set_status").groupBy(F.col("target").alias("id")).agg(
        F.max(F.struct("seq", "request_id", F.col("status").alias("new_status"), "ts")).alias("s"))
    rows = subscriptions.unionByName(new_rows).join(last_status, "id", "left")
    nxt = rows.select(*[F.coalesce(F.col("s.new_status"), F.col("status")).alias("status") if c == "status" else
                        F.coalesce(F.col("s.ts"), F.col("updated_at")).alias("updated_at") if c == "updated_at" else
                        F.col(c) for c in subscriptions.columns])
    return outcomes, nxt


def _code(c: Column) -> Column:
    return F.upper(ustrip(c))


def license_check(claims: DataFrame, keys: DataFrame) -> DataFrame:
    """Each claimed code, trimmed and upper-cased: unknown, used, or valid
    with its plan and days. ``claims``: tenant_id, request_id, code;
    ``keys``: code, plan, days, used_by_tenant_id."""
    k = keys.select(F.col("code").alias("norm"), "plan", "days", "used_by_tenant_id", F.lit(True).alias("_k"))
    j = claims.withColumn("norm", _code(F.col("code"))).join(k, "norm", "left")
    result = (F.when(F.col("_k").isNull(), "unknown").when(F.col("used_by_tenant_id").isNotNull(), "used")
              .otherwise("valid"))
    return j.select("request_id", "tenant_id", F.col("norm").alias("code"), result.alias("result"),
                    F.when(result == "valid", F.col("plan")).alias("plan"),
                    F.when(result == "valid", F.col("days")).cast("int").alias("days"))


def license_redeem(claims: DataFrame, keys: DataFrame, subscriptions: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Redeem claims: on an unused code the first claim by ``seq`` wins and
    starts that plan's period; later claims fail. ``claims``: tenant_id,
    request_id, seq, ts, code. Returns (outcomes, next keys, next subscriptions)."""
    checked = license_check(claims, keys).join(claims.select("request_id", "seq", "ts"), "request_id")
    first = checked.where(F.col("result") == "valid").groupBy("code").agg(
        F.min(F.struct("seq", "request_id")).alias("f"))
    j = checked.join(first, "code", "left")
    won = (F.col("result") == "valid") & (F.col("f.request_id") == F.col("request_id"))
    outcome = F.when(won, "redeemed").when(F.col("result") == "unknown", "unknown").otherwise("already_used")
    outcomes = j.select("request_id", "tenant_id", "code", outcome.alias("outcome"), "plan", "days")
    winners = j.where(won)
    used = winners.select(F.col("code").alias("_c"), F.col("tenant_id").alias("_t"), F.col("ts").alias("_at"))
    next_keys = keys.join(used, keys["code"] == used["_c"], "left").select(
        *[F.coalesce(F.col("_t"), F.col(c)).alias(c) if c == "used_by_tenant_id" else
          F.coalesce(F.col("_at"), F.col(c)).alias(c) if c == "used_at" else F.col(c) for c in keys.columns])
    renewals = winners.select("tenant_id", F.concat(F.lit("licence#"), F.col("request_id")).alias("request_id"),
                              "seq", "ts", F.lit("renew").alias("op"), "plan", "days",
                              F.lit(None).cast("string").alias("status"))
    _, next_subs = subscription_changes(renewals, subscriptions)
    return outcomes, next_keys, next_subs


def tenant_changes(requests: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register shops, save shop setup and switch the activity feed.

    ``requests``: request_id, seq, ts, op (register, setup, feed),
    tenant_id (setup, feed), shop_name, address, mobile, gst_number,
    footer_message, terms, feed_enabled. A new shop gets a twelve-hex shop
    code derived from its request and unconfigured, feed-off settings;
    saving setup sets the invoice fields and ``configured``. The last change
    of each kind per shop wins. Returns (outcomes, next tenants).
    """
    known = tenants.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_k"))
    r = requests.join(known, "tenant_id", "left")
    reg = F.col("op") == "register"
    reason = (F.when(~F.col("op").isin("register", "setup", "feed"), "bad_op")
              .when(reg & (F.coalesce(ustrip("shop_name"), F.lit("")) == ""), "name_required")
              .when(~reg & F.col("_k").isNull(), "not_found"))
    r = r.withColumn("reason", reason).withColumn(
        "target", F.when(reg, _hash_id(F.lit("shop"), F.col("request_id"))).otherwise(F.col("tenant_id")))
    outcomes = r.select("request_id", F.col("target").alias("tenant_id"), "op",
                        F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
    ok = r.where(F.col("reason").isNull())
    new = ok.where(reg).select(
        F.col("target").alias("id"), ustrip("shop_name").alias("shop_name"),
        F.substring(F.sha2(F.col("request_id"), 256), 1, 12).alias("installation_id"), F.lit(False).alias("is_demo"),
        F.lit(None).cast("timestamp").alias("demo_reset_at"), F.col("ts").alias("created_at"),
        *[F.lit(None).cast("string").alias(c) for c in ("address", "mobile", "gst_number", "footer_message",
                                                        "terms", "barcode_disclaimer")],
        F.lit(False).alias("feed_enabled"), F.lit(False).alias("configured"))
    setup_cols = ["address", "mobile", "gst_number", "footer_message", "terms"]
    setup = ok.where(F.col("op") == "setup").groupBy(F.col("target").alias("id")).agg(
        F.max(F.struct("seq", "request_id", *setup_cols)).alias("s"))
    feed = ok.where(F.col("op") == "feed").groupBy(F.col("target").alias("id")).agg(
        F.max(F.struct("seq", "request_id", "feed_enabled")).alias("f"))
    j = tenants.unionByName(new).join(setup, "id", "left").join(feed, "id", "left")
    has_setup = F.col("s").isNotNull()
    cols = []
    for c in tenants.columns:
        if c in setup_cols:
            cols.append(F.when(has_setup, F.col(f"s.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "configured":
            cols.append(F.when(has_setup, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "feed_enabled":
            cols.append(F.when(F.col("f").isNotNull(), F.col("f.feed_enabled")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return outcomes, j.select(*cols)
