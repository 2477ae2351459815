"""A/B experiment operators: event validation, assignment, attribution and funnels.

Event payloads are parsed once with ``from_json`` into a typed struct: an id
sent as a number and one sent as a digit string are both accepted, while
``null``, objects, fractions and text are not. All rules are native
expressions, so validation runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.expressions import normalize_token, round_half_even, safe_div

EVENT_TYPES = ["view", "click", "cart_add", "purchase"]
GROUPS = ["control", "margin_boost"]
# Ranking weights (relevance, margin, inventory) per experiment group.
GROUP_WEIGHTS = {"control": (0.92, 0.05, 0.03), "margin_boost": (0.86, 0.10, 0.04)}
VARIANT_LABELS = {"control": "A (Control)", "margin_boost": "B (Margin Boost)"}
DEFAULT_EXPERIMENT = "rerank_weights_v1"
ASSIGNMENT_TTL_SECONDS = 7 * 24 * 3600

_ID_TEXT = r"\A-?[0-9]+\z"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# Ids and enums are read as JSON text: numbers keep their literal text (so 12.0 or
# 1e3 fail the digit check) and strings their content. Amounts are read as
# VARIANT so that an absent key, a JSON null and a quoted number differ.
PAYLOAD_SCHEMA = ("struct<user_id:string, product_id:string, event_type:string, experiment_group:string, "
                  "revenue:variant, margin:variant>")


def _parsed_id(text: F.Column) -> F.Column:
    """The id as bigint when it is a JSON integer or a string of ASCII digits fitting 64 bits."""
    return F.when(text.rlike(_ID_TEXT), text.try_cast("bigint"))


def _amount(v: F.Column) -> tuple[F.Column, F.Column]:
    """(value, ok): a JSON number, or absent (0.0). An explicit null or any other type is not ok."""
    t = F.call_function("schema_of_variant", v)
    is_number = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    value = F.when(v.isNull(), F.lit(0.0)).when(
        is_number, F.call_function("try_variant_get", v, F.lit("$"), F.lit("double")))
    ok = v.isNull() | (is_number & value.isNotNull())
    return value, ok


def _is_one_value(payload: F.Column) -> F.Column:
    """Whether nothing follows the JSON value.

    As an array's only element the value counts 1, with another after it 2. Text
    that closes the array early would give the same count both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


# Amounts from here on are summed apart from the rest, as doubles.
LARGE_AMOUNT = 1e15


def revenue_sums() -> list[F.Column]:
    """Exact decimal sum of ordinary amounts, which no order changes, and the sum of very large ones.

    No single amount can overflow the decimal total.
    """
    large = F.abs("revenue") >= LARGE_AMOUNT
    return [F.sum(F.when(~large, F.col("revenue")).cast("decimal(38,10)")).alias("revenue"),
            F.sum(F.when(large, F.col("revenue"))).alias("large_revenue")]


def total_revenue() -> F.Column:
    """The total over rows made with :func:`revenue_sums`."""
    return (F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0))
            + F.coalesce(F.sum("large_revenue"), F.lit(0.0))).alias("revenue")


def validate_events(raw: DataFrame) -> DataFrame:
    """Every raw row with parsed columns and a ``reject_reason`` (null when valid).

    Checks run in order and the first failure wins: bad_json, bad_user_id,
    bad_product_id, bad_event_type, bad_group, bad_revenue, bad_margin.
    Rejected rows carry nulls in the parsed columns. The payload is parsed once
    into a typed struct (plus a key listing that tells objects from other JSON).
    """
    payload = F.col("payload")
    staged = raw.select("arrived_at", "file_seq",
                        F.from_json(payload, PAYLOAD_SCHEMA).alias("_j"),
                        (F.json_object_keys(payload).isNotNull() & _is_one_value(payload)).alias("_obj"))
    revenue, revenue_ok = _amount(F.col("_j.revenue"))
    margin, margin_ok = _amount(F.col("_j.margin"))
    parsed = staged.select(
        "arrived_at", "file_seq",
        _parsed_id(F.col("_j.user_id")).alias("user_id"), _parsed_id(F.col("_j.product_id")).alias("product_id"),
        normalize_token(F.col("_j.event_type")).alias("event_type"),
        normalize_token(F.col("_j.experiment_group")).alias("experiment_group"),
        revenue.alias("revenue"), margin.alias("margin"),
        "_obj", revenue_ok.alias("_rev_ok"), margin_ok.alias("_mar_ok"))
    reason = (F.when(~F.col("_obj"), "bad_json")
              .when(F.col("user_id").isNull(), "bad_user_id")
              .when(F.col("product_id").isNull(), "bad_product_id")
              .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), "bad_event_type")
              .when(~F.coalesce(F.col("experiment_group").isin(*GROUPS), F.lit(False)), "bad_group")
              .when(~F.col("_rev_ok"), "bad_revenue")
              .when(~F.col("_mar_ok"), "bad_margin"))
    checked = parsed.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()
    return checked.select(
        "arrived_at", "file_seq",
        *[F.when(valid, F.col(c)).alias(c) for c in
          ("user_id", "product_id", "event_type", "experiment_group", "revenue", "margin")],
        "reject_reason")


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull()).drop("reject_reason")


def funnel_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct users, per-type counts and revenue per key.

    Distinct users are counted from a (key, user) pre-aggregate: each
    (key, user) pair is reduced map-side first, so a hot user or hot group
    never ships all its rows to one task, and no per-group set is built.
    Revenue is summed as a decimal so the total does not depend on order.
    """
    per_user = (events.groupBy(*keys, "user_id")
                .agg(*[F.count(F.when(F.col("event_type") == t, 1)).alias(t) for t in EVENT_TYPES],
                     *revenue_sums()))
    return (per_user.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("view").alias("views"), F.sum("click").alias("clicks"),
                 F.sum("cart_add").alias("cart_adds"), F.sum("purchase").alias("purchases"),
                 total_revenue()))


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Derived funnel rates; a zero denominator gives 0 and rates may exceed 100."""
    def pct(n: str, d: str) -> F.Column:
        return round_half_even(safe_div(F.col(n), F.col(d)) * F.lit(100.0), 2)

    return (counts
            .withColumn("revenue", round_half_even(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)), 2))
            .withColumn("ctr_percent", pct("clicks", "views"))
            .withColumn("click_to_cart_percent", pct("cart_adds", "clicks"))
            .withColumn("view_to_purchase_percent", pct("purchases", "views"))
            .withColumn("conversion_rate", round_half_even(safe_div(F.col("purchases"), F.col("users")), 4)))


def experiment_results(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["experiment_group"]
    return funnel_rates(funnel_counts(events, keys)).select(
        *keys, "users", "views", "clicks", "cart_adds", "purchases", "revenue",
        "ctr_percent", "click_to_cart_percent", "view_to_purchase_percent", "conversion_rate")


def parity_group(user_id: F.Column | str) -> F.Column:
    """``control`` for even ids, ``margin_boost`` for odd ids (non-negative modulo)."""
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.element_at(F.array(*[F.lit(g) for g in GROUPS]), (F.pmod(uid, F.lit(len(GROUPS))) + 1).cast("int"))


def group_weights(group: F.Column | str) -> list[F.Column]:
    """Relevance, margin and inventory weights; any group other than margin_boost gets control's."""
    g = F.col(group) if isinstance(group, str) else group
    boost, ctrl = GROUP_WEIGHTS["margin_boost"], GROUP_WEIGHTS["control"]
    names = ("w_relevance", "w_margin", "w_inventory")
    return [F.when(g == "margin_boost", F.lit(b)).otherwise(F.lit(c)).alias(n)
            for n, b, c in zip(names, boost, ctrl)]


def assign_groups(users: DataFrame) -> DataFrame:
    """Deterministic group, display label and ranking weights per distinct user."""
    base = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    g = parity_group("user_id")
    return base.select(
        "user_id", g.alias("group_name"),
        F.when(g == "margin_boost", F.lit(VARIANT_LABELS["margin_boost"]))
         .otherwise(F.lit(VARIANT_LABELS["control"])).alias("variant_label"),
        *group_weights(g))


def sticky_assignments(users: DataFrame, stored: DataFrame, as_of: str,
                       experiment_id: str = DEFAULT_EXPERIMENT,
                       ttl_seconds: int = ASSIGNMENT_TTL_SECONDS) -> DataFrame:
    """A live stored assignment wins; otherwise the parity rule assigns one at ``as_of``.

    Reading does not extend expiry. ``stored`` has at most one row per
    (user, experiment); the join is an equi-join on user with the expiry
    predicate applied to the stored side first.
    """
    ts = F.lit(as_of).cast("timestamp")
    live = (stored.where((F.col("experiment_id") == experiment_id)
                         & (F.col("assigned_at") <= ts)
                         & (ts < F.col("assigned_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))))
            .select("user_id", F.col("group_name").alias("_g"), F.col("assigned_at").alias("_at")))
    base = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    joined = base.join(live, "user_id", "left")
    is_stored = F.col("_g").isNotNull()
    return joined.select(
        "user_id", F.lit(experiment_id).alias("experiment_id"),
        F.when(is_stored, F.col("_g")).otherwise(parity_group("user_id")).alias("group_name"),
        F.when(is_stored, F.col("_at")).otherwise(ts).alias("assigned_at"),
        F.when(is_stored, F.lit("stored")).otherwise(F.lit("new")).alias("source"))


def assignment_balance(resolved: DataFrame) -> DataFrame:
    off = F.col("group_name") != parity_group("user_id")
    return (resolved.groupBy("group_name", "source")
            .agg(F.count(F.lit(1)).alias("n_users"), F.count(F.when(off, 1)).alias("n_off_rule")))


def attribute_events(events: DataFrame, products: DataFrame, assignments: DataFrame,
                     experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Valid events with catalog-priced revenue, catalog margin and the stored group."""
    catalog = products.select("product_id", "price", "margin").dropDuplicates(["product_id"])
    stored = (assignments.where(F.col("experiment_id") == experiment_id)
              .select("user_id", F.col("group_name").alias("_stored_group"))
              .dropDuplicates(["user_id"]))
    joined = (events.select("arrived_at", "user_id", "product_id", "event_type", "experiment_group")
              .join(catalog.withColumnRenamed("margin", "_cat_margin"), "product_id", "left")
              .join(stored, "user_id", "left"))
    group = F.coalesce(F.col("_stored_group"), parity_group("user_id"))
    return joined.select(
        "arrived_at", "user_id", "product_id", "event_type",
        group.alias("group_name"),
        F.col("experiment_group").alias("reported_group"),
        (group != F.col("experiment_group")).alias("group_mismatch"),
        F.when(F.col("event_type") == "purchase", F.col("price"))
         .otherwise(F.when(F.col("price").isNotNull(), F.lit(0.0)))
         .alias("revenue"),
        F.col("_cat_margin").alias("margin"))


def funnel_by_department(attributed: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    dept = (products.select("product_id", "department_id").dropDuplicates(["product_id"])
            .where(F.col("department_id").isNotNull()))
    names = departments.select("department_id", "department").dropDuplicates(["department_id"])
    rows = attributed.join(dept, "product_id")
    agg = (rows.groupBy("department_id", "group_name")
           .agg(*[F.count(F.when(F.col("event_type") == t, 1)).alias(a) for t, a in
                  zip(EVENT_TYPES, ("views", "clicks", "cart_adds", "purchases"))],
                F.sum("revenue").alias("revenue"),
                F.sum(F.when(F.col("event_type") == "purchase", F.col("margin"))).alias("margin_total")))
    return (agg.join(names, "department_id", "left")
            .select("department_id", "group_name", "department", "views", "clicks", "cart_adds",
                    "purchases", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("margin_total", F.lit(0.0)).alias("margin_total")))


def hour_start_of_file(file_seq: F.Column, epoch: str) -> F.Column:
    return F.lit(epoch).cast("timestamp") + F.make_dt_interval(hours=file_seq)


def reject_summary(validated: DataFrame, epoch: str) -> DataFrame:
    """Rows per drop file and reason ('valid' for accepted rows), with late-arrival counts."""
    reason = F.coalesce(F.col("reject_reason"), F.lit("valid"))
    late = F.col("arrived_at") < hour_start_of_file(F.col("file_seq"), epoch)
    return (validated.groupBy("file_seq", reason.alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")))


def revenue_reconciliation(events: DataFrame, attributed_revenue: DataFrame) -> DataFrame:
    """Client-reported purchase revenue against catalog-priced revenue per reported group."""
    diff = F.abs(F.col("revenue") - F.col("catalog_revenue"))
    return (attributed_revenue.groupBy("experiment_group")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("revenue").alias("reported_revenue"),
                 F.coalesce(F.sum("catalog_revenue"), F.lit(0.0)).alias("catalog_revenue"),
                 F.count(F.when(F.col("catalog_revenue").isNull(), 1)).alias("n_unpriced"),
                 F.count(F.when(F.col("catalog_revenue").isNotNull() & (diff > 0.005), 1)).alias("n_mismatch")))
