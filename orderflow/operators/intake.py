"""Order intake: parse and validate raw placement requests, deduplicate by idempotency key,
resolve customers, number new orders and build every row a batch of placements adds.

Request bodies are parsed once into Spark's VARIANT type, which keeps each JSON
value's type and decimal scale, so "70" (text), 1.005 (three decimals) and 2
(an integer) are told apart without any Python code. All decisions are made
with joins and aggregates keyed on the idempotency key, the customer id or the
stripped phone; each of these aggregates is partial-then-final, so a key or a
phone shared by a large share of requests does not concentrate them in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import money
from orderflow.functions import rules as R
from orderflow.functions.text import UUID_PATTERN, chars, is_valid_email, strip_ws
from orderflow.operators import views as V
from orderflow.operators.common import attach_scalar
from orderflow.operators.quality import uuid_text
from orderflow.session import materialize

# ---------------------------------------------------------------- parsing


# A price whose last written decimal, the third or a later one, is 0. A quote inside a JSON string has a backslash
# before it, so this never matches there.
LONG_PRICE = r'("unitPrice"[ \t\r\n]*:[ \t\r\n]*-?[0-9]+\.[0-9]{2,})0([ \t\r\n]*[,}])'


def parsed_json(text: Column) -> Column:
    """JSON text as a variant; null when it is none. An object may repeat a key: the last value counts."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def json_value(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(x: Column) -> Column:
    """The JSON type of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID."""
    return F.schema_of_variant(x)


def json_string(x: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add bytes, the parsed body ``_v`` (null unless a JSON object within the size limit) and ``parsed``.

    The JSON parser stops at the end of the first value. So the body is read as the first element of an array, with
    its own digest as the second: anything after the object breaks one or the other. ``_prices`` holds the items'
    prices as written, since parsed numbers lose their trailing zeros.
    """
    # A body that repeats a key is valid JSON; the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    size = F.octet_length("body")
    within = size <= config.MAX_BODY_BYTES
    looks_object = F.col("body").rlike(r"^[ \t\n\r]*\{")
    digest = F.sha2("body", 256)
    text = F.regexp_replace("body", LONG_PRICE, "$11$2")
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    ended = F.try_variant_get(whole, "$[1]", "string") == digest
    parsed_v = F.when(within & looks_object & ended, F.try_variant_get(whole, "$[0]", "variant"))
    return requests.withColumn("bytes", size.cast("int")).withColumn("_v", parsed_v).withColumn(
        "parsed", F.col("_v").isNotNull()
    )


def read_order_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies and expose the customer fields and item count of well-formed ones."""
    p = parse_bodies(requests)
    v = F.col("_v")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    return p.select(
        "request_id", "seq", "bytes", "parsed",
        F.when(~F.col("parsed"), F.lit(config.VALIDATION_FAILED)).alias("error_code"),
        json_string(json_value(v, "$.customer.id")).alias("customer_id"),
        json_string(json_value(v, "$.customer.name")).alias("customer_name"),
        json_string(json_value(v, "$.customer.phone")).alias("customer_phone"),
        json_string(json_value(v, "$.customer.email")).alias("customer_email"),
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("item_count"),
    )


# ---------------------------------------------------------------- validation


def _text_ok(x: Column, max_chars: int) -> Column:
    s = strip_ws(json_string(x))
    return F.coalesce(chars(s).between(1, max_chars), F.lit(False))


def _item_issues(e: Column, i: Column) -> Column:
    prefix = F.concat(F.lit("items."), i.cast("string"), F.lit("."))
    name, q, p = json_value(e, "$.itemName"), json_value(e, "$.quantity"), json_value(e, "$.unitPrice")
    qt, pt = json_type(q), json_type(p)
    qd = F.try_variant_get(q, "$", "double")
    pd = F.try_variant_get(p, "$", "double")
    q_ok = F.coalesce(_is_number(qt) & (qd == F.floor(qd)) & qd.between(1, config.MAX_QUANTITY), F.lit(False))
    scale = (
        F.when(pt == "BIGINT", F.lit(0))
        .when(pt.startswith("DECIMAL"), F.regexp_extract(pt, r",\s*(\d+)\)", 1).cast("int"))
        .when(_is_number(pt) & ((pd >= 1e15) | (pd * 100 == F.floor(pd * 100))), F.lit(0))
        .otherwise(F.lit(99))
    )
    p_ok = F.coalesce(_is_number(pt) & (pd >= 0) & (scale <= 2), F.lit(False))
    total = F.try_multiply(F.try_variant_get(q, "$", "decimal(20,6)"), F.try_variant_get(p, "$", "decimal(20,6)"))
    limit = F.lit(config.MAX_LINE_TOTAL).cast("decimal(10,2)")
    # Amounts beyond the decimal type are compared as floating-point numbers.
    too_big = F.coalesce(_is_number(qt) & _is_number(pt) & F.coalesce(total > limit, qd * pd > limit), F.lit(False))
    return F.filter(
        F.array(
            F.when(~_text_ok(name, config.MAX_NAME_CHARS), F.concat(prefix, F.lit("itemName"))),
            F.when(~q_ok, F.concat(prefix, F.lit("quantity"))),
            F.when(~p_ok, F.concat(prefix, F.lit("unitPrice"))),
            F.when(too_big, F.concat(F.lit("items."), i.cast("string"))),
        ),
        lambda x: x.isNotNull(),
    )


def request_issues(v: Column) -> Column:
    """The failing paths of a parsed body, in rule order; ["body"] when it did not parse."""
    c = json_value(v, "$.customer")
    c_is_obj = F.coalesce(json_type(c).startswith("OBJECT"), F.lit(False))
    cid, cname, cphone, cemail = (json_value(v, "$.customer.id"), json_value(v, "$.customer.name"),
                                  json_value(v, "$.customer.phone"), json_value(v, "$.customer.email"))

    def non_null(x):
        return x.isNotNull() & F.coalesce(json_type(x) != "VOID", F.lit(False))

    def non_empty(x):
        return F.coalesce(chars(strip_ws(json_string(x))) >= 1, F.lit(False))

    has_identity = non_null(cid) | (non_empty(cname) & non_empty(cphone))
    customer_bad = ~c_is_obj | ~has_identity
    id_bad = non_null(cid) & ~F.coalesce(json_string(cid).rlike(UUID_PATTERN), F.lit(False))
    name_bad = cname.isNotNull() & ~_text_ok(cname, config.MAX_NAME_CHARS)
    phone_bad = cphone.isNotNull() & ~_text_ok(cphone, config.MAX_PHONE_CHARS)
    email_bad = non_null(cemail) & ~F.coalesce(is_valid_email(json_string(cemail)), F.lit(False))
    items = F.try_variant_get(v, "$.items", "array<variant>")
    items_bad = F.coalesce(~F.size(items).between(1, config.MAX_ITEMS_PER_ORDER), F.lit(True))
    top = F.filter(
        F.array(
            F.when(customer_bad, F.lit("customer")),
            F.when(id_bad, F.lit("customer.id")),
            F.when(name_bad, F.lit("customer.name")),
            F.when(phone_bad, F.lit("customer.phone")),
            F.when(email_bad, F.lit("customer.email")),
            F.when(items_bad, F.lit("items")),
        ),
        lambda x: x.isNotNull(),
    )
    per_item = F.flatten(F.transform(F.coalesce(items, F.array().cast("array<variant>")), _item_issues))
    return F.when(v.isNull(), F.array(F.lit("body"))).otherwise(F.concat(top, per_item))


def validate_order_requests(requests: DataFrame) -> DataFrame:
    """Each request with the failing field paths of its body; valid when there are none."""
    p = parse_bodies(requests).withColumn("issues", request_issues(F.col("_v")))
    return p.select("request_id", (F.size("issues") == 0).alias("valid"), "issues")


# ---------------------------------------------------------------- shared request facts


def customer_keys(customers: DataFrame) -> DataFrame:
    """The customers under each ``key`` by which a request can name them: their id and their stripped phone."""
    keys = F.array(F.concat(F.lit("id:"), F.col("id")), F.concat(F.lit("phone:"), strip_ws(F.col("phone"))))
    return customers.select(F.explode(F.array_compact(keys)).alias("key"), *customers.columns)


def named_customers(requests: DataFrame) -> DataFrame:
    """The distinct ``key`` of every customer that the requests may mean (see ``customer_keys``)."""
    v = F.col("_v")
    keys = F.array(F.concat(F.lit("id:"), json_string(json_value(v, "$.customer.id"))),
                   F.concat(F.lit("phone:"), strip_ws(json_string(json_value(v, "$.customer.phone")))))
    return parse_bodies(requests).select(F.explode(F.array_compact(keys)).alias("key")).distinct()


def request_facts(requests: DataFrame, staff: DataFrame, customers: DataFrame) -> DataFrame:
    """Per request: role, validation, usable key, body hash, customer fields and whether a given id exists."""
    p = parse_bodies(requests).withColumn("issues", request_issues(F.col("_v")))
    v = F.col("_v")
    roles = staff.select(F.col("id").alias("_sid"), F.col("role"))
    p = p.join(roles, p["staff_id"] == roles["_sid"], "left")
    cid = F.when(F.size("issues") == 0, json_string(json_value(v, "$.customer.id")))
    p = p.select(
        "request_id", "seq", "idempotency_key", "body", "staff_id", "created_at", "_v", "role",
        F.col("_sid").isNotNull().alias("_known"),
        (F.size("issues") == 0).alias("valid"),
        cid.alias("given_id"),
        strip_ws(json_string(json_value(v, "$.customer.name"))).alias("c_name"),
        strip_ws(json_string(json_value(v, "$.customer.phone"))).alias("c_phone"),
        json_string(json_value(v, "$.customer.email")).alias("c_email"),
        F.when(F.char_length("idempotency_key").between(1, config.MAX_KEY_CHARS), F.col("idempotency_key")).alias("_key"),
        F.sha2(F.col("body"), 256).alias("body_hash"),
    )
    # Several lookups start from these facts; the bodies are parsed for them once.
    p = materialize(p)
    asked = p.select(F.col("given_id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    ids = customers.select(F.col("id").alias("_pid")).join(asked, "_pid", "left_semi").distinct()
    p = p.join(ids, p["given_id"] == ids["_pid"], "left")
    return p.withColumn("customer_ok", F.col("given_id").isNull() | F.col("_pid").isNotNull()).drop("_pid")


def _stage_one(facts: DataFrame) -> Column:
    """Role and validation checks: the first failing one's error code, else null."""
    return (
        F.when(~F.col("_known"), F.lit(config.UNAUTHORIZED))
        .when(~R.may_write_orders("role"), F.lit(config.FORBIDDEN))
        .when(~F.col("valid"), F.lit(config.VALIDATION_FAILED))
    )


def decide_requests(requests: DataFrame, customers: DataFrame, staff: DataFrame, keys: DataFrame) -> DataFrame:
    """The outcome of each request under the placement rules.

    Columns: the request facts plus ``outcome`` (NEW, REPLAY or REJECTED),
    ``error_code``, ``dedupe`` (NEW, REPLAY, CONFLICT, FAILED or UNKEYED) and
    ``original_request_id``. The claimer of a key is the lowest-seq request
    that passes every check; it is found by a min aggregate per key. ``keys`` may
    have a column ``expires_at``: requests after that time find the key free.
    """
    f = request_facts(requests, staff, customers)
    f = f.withColumn("_stage1", _stage_one(f))
    f = f.withColumn("_key", F.when(F.col("_stage1").isNull(), F.col("_key")))
    expires = F.col("expires_at") if "expires_at" in keys.columns else F.lit(None).cast("timestamp")
    stored = keys.select(
        F.col("key").alias("_skey"),
        F.coalesce(F.unix_micros(expires), F.lit(2 ** 63 - 1)).alias("_s_until"),
        ((F.col("endpoint") == config.ORDER_ENDPOINT) & F.col("request_hash").isNotNull()).alias("_s_ok"),
        F.col("request_hash").alias("_s_hash"),
    ).groupBy("_skey").agg(F.max(F.struct("_s_until", "_s_ok", "_s_hash")).alias("_s"))
    f = f.join(stored, f["_key"] == stored["_skey"], "left")
    is_stored = F.col("_skey").isNotNull() & (F.unix_micros("created_at") <= F.col("_s._s_until"))
    eligible = F.col("_key").isNotNull() & ~is_stored & F.col("customer_ok")
    claims = (
        f.where(eligible)
        .groupBy(F.col("_key").alias("_ckey"))
        .agg(F.min(F.struct("seq", "request_id", "body_hash")).alias("_claim"))
    )
    f = f.join(claims, f["_key"] == claims["_ckey"], "left")
    claim_seq = F.col("_claim.seq")
    stored_match = F.coalesce(F.col("_s._s_ok") & (F.col("_s._s_hash") == F.col("body_hash")), F.lit(False))
    later = F.col("_key").isNotNull() & ~is_stored & claim_seq.isNotNull() & (F.col("seq") > claim_seq)
    same_body = F.col("body_hash") == F.col("_claim.body_hash")

    dedupe = (
        F.when(F.col("_stage1").isNotNull(), F.lit("FAILED"))
        .when(F.col("_key").isNotNull() & is_stored, F.when(stored_match, "REPLAY").otherwise("CONFLICT"))
        .when(later, F.when(same_body, "REPLAY").otherwise("CONFLICT"))
        .when(~F.col("customer_ok"), F.lit("FAILED"))
        .when(F.col("_key").isNull(), F.lit("UNKEYED"))
        .otherwise(F.lit("NEW"))
    )
    f = f.withColumn("dedupe", dedupe)
    f = f.withColumn(
        "original_request_id",
        F.when(later & F.col("dedupe").isin("REPLAY", "CONFLICT"), F.col("_claim.request_id")),
    )
    outcome = (
        F.when(F.col("dedupe") == "FAILED", F.lit("REJECTED"))
        .when(F.col("dedupe") == "CONFLICT", F.lit("REJECTED"))
        .when(F.col("dedupe") == "REPLAY", F.lit("REPLAY"))
        .otherwise(F.lit("NEW"))
    )
    error = (
        F.when(F.col("_stage1").isNotNull(), F.col("_stage1"))
        .when(F.col("dedupe") == "CONFLICT", F.lit(config.VALIDATION_FAILED))
        .when(F.col("dedupe") == "FAILED", F.lit(config.RESOURCE_NOT_FOUND))
    )
    return f.withColumn("outcome", outcome).withColumn("error_code", error)


def dedupe_requests(requests: DataFrame, keys: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Classify requests by idempotency key: NEW, REPLAY, CONFLICT, FAILED or UNKEYED."""
    d = decide_requests(requests, customers, staff, keys)
    return d.select("request_id", F.col("dedupe").alias("outcome"), "original_request_id")


# ---------------------------------------------------------------- customers


def _patron_phones(customers: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per stripped phone, the patron with the earliest created_at, then smallest id.

    With ``wanted`` (a ``_phone`` column of the phones a batch mentions), patrons
    are first narrowed to those phones, so the aggregate is as large as the
    batch rather than the customer table.
    """
    c = customers.select(strip_ws(F.col("phone")).alias("_phone"), "created_at", "id", "phone", "name", "email",
                         "updated_at")
    if wanted is not None:
        c = c.join(wanted.select("_phone").where(F.col("_phone").isNotNull()).distinct(), "_phone", "left_semi")
    return c.groupBy("_phone").agg(F.min(
        F.struct("created_at", "id", "phone", "name", "email", "updated_at")).alias("_match"))


def resolve_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """For each valid request: EXISTING_ID, NOT_FOUND, EXISTING_PHONE or NEW (sharing a new customer per phone)."""
    p = parse_bodies(requests).withColumn("issues", request_issues(F.col("_v"))).where(F.size("issues") == 0)
    v = F.col("_v")
    p = p.select("request_id", "seq", json_string(json_value(v, "$.customer.id")).alias("given_id"),
                 strip_ws(json_string(json_value(v, "$.customer.phone"))).alias("_phone"))
    ids = customers.select(F.col("id").alias("_pid")).distinct()
    p = p.join(ids, p["given_id"] == ids["_pid"], "left")
    phones = _patron_phones(customers, p)
    p = p.join(phones, "_phone", "left")
    by_phone = p.where(F.col("given_id").isNull() & F.col("_match").isNull()).groupBy(
        F.col("_phone").alias("_gphone")).agg(F.min("seq").alias("new_group"))
    p = p.join(by_phone, p["_phone"] == by_phone["_gphone"], "left")
    resolution = (
        F.when(F.col("given_id").isNotNull(), F.when(F.col("_pid").isNotNull(), "EXISTING_ID").otherwise("NOT_FOUND"))
        .when(F.col("_match").isNotNull(), F.lit("EXISTING_PHONE"))
        .otherwise(F.lit("NEW"))
    )
    customer_id = (
        F.when(F.col("given_id").isNotNull(), F.when(F.col("_pid").isNotNull(), F.col("given_id")))
        .when(F.col("_match").isNotNull(), F.col("_match.id"))
    )
    return p.select(
        "request_id", resolution.alias("resolution"), customer_id.alias("customer_id"),
        F.when(F.col("given_id").isNull() & F.col("_match").isNull(), F.col("new_group")).cast("bigint").alias("new_group"),
    )


# ---------------------------------------------------------------- numbering


def last_order_number(orders: DataFrame) -> DataFrame:
    """One row: the largest number after 'ORD-' among existing order numbers (0 when none)."""
    digits = F.regexp_extract(F.col("order_number"), r"^ORD-([0-9]+)$", 1)
    return orders.agg(
        F.coalesce(F.max(F.when(digits != "", digits.try_cast("decimal(38,0)"))), F.lit(0)).cast("decimal(38,0)")
        .alias("_last")
    )


def assign_order_numbers(new_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Number new orders above every existing number, increasing with seq.

    The number is last + 1 + (seq − lowest new seq): distinct because seq is
    unique, increasing with seq, and computed without any global ranking.
    Gaps appear where requests were not placed.
    """
    j = attach_scalar(attach_scalar(new_orders, last_order_number(orders)), new_orders.agg(F.min("seq").alias("_first")))
    number = (F.col("_last") + F.lit(1) + (F.col("seq") - F.col("_first")).cast("decimal(38,0)")).cast("string")
    padded = F.when(F.length(number) >= 6, number).otherwise(F.lpad(number, 6, "0"))
    return j.withColumn("order_number", F.concat(F.lit("ORD-"), padded)).drop("_last", "_first")


# ---------------------------------------------------------------- placement


@dataclass
class Placement:
    """Everything one batch of placement requests produces."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    events: DataFrame
    messages: DataFrame
    patrons: DataFrame
    keys: DataFrame
    answers: DataFrame


def derived_id(kind: str, *parts: Column) -> Column:
    """A deterministic UUID-shaped id, so re-running a batch yields the same rows."""
    return uuid_text(F.sha2(F.concat_ws("|", F.lit(kind), *[p.cast("string") for p in parts]), 256))


def _with_customer(new: DataFrame, customers: DataFrame) -> DataFrame:
    """``new`` with the order's ``customer``, as on file, and whether the request ``creates`` it.

    A given id names the customer; else the stripped phone finds one, or the lowest-seq request with it creates one.
    """
    fields = ("id", "name", "email", "phone", "created_at", "updated_at")
    asked = new.select(F.col("given_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    given = customers.join(asked, "id", "left_semi").dropDuplicates(["id"]).select(
        F.col("id").alias("_gid"), F.struct(*fields).alias("_given"))
    anon = new.where(F.col("given_id").isNull())
    phones = _patron_phones(customers, anon.select(F.col("c_phone").alias("_phone")))
    firsts = anon.groupBy(F.col("c_phone").alias("_fphone")).agg(
        F.min(F.struct("seq", "request_id", "c_name", "c_email", "created_at")).alias("_first"))
    by_phone = firsts.join(phones, firsts["_fphone"] == phones["_phone"], "left")
    first = F.col("_first")
    created = F.struct(derived_id("customer", first["request_id"]).alias("id"), first["c_name"].alias("name"),
                       first["c_email"].alias("email"), F.col("c_phone").alias("phone"),
                       first["created_at"].alias("created_at"), first["created_at"].alias("updated_at"))
    found = F.struct(*[F.col("_match")[f].alias(f) for f in fields])
    new = new.join(given, new["given_id"] == given["_gid"], "left")
    new = new.join(by_phone, new["given_id"].isNull() & (new["c_phone"] == by_phone["_fphone"]), "left")
    is_created = F.col("given_id").isNull() & F.col("_match").isNull()
    return new.select(
        *[c for c in new.columns if not c.startswith("_") or c == "_key"],
        F.when(F.col("given_id").isNotNull(), F.col("_given")).when(is_created, created).otherwise(found).alias("customer"),
        (is_created & (first["request_id"] == F.col("request_id"))).alias("creates"))


def _placed_orders(decided: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """A row for each NEW request with the order it places, in the columns of ``order_details``."""
    items = F.transform(F.try_variant_get(F.col("_v"), "$.items", "array<variant>"), lambda item, i: F.struct(
        derived_id("line", F.col("request_id"), i).alias("id"), (i + 1).cast("int").alias("line_no"),
        strip_ws(F.try_variant_get(item, F.lit("$.itemName"), "string")).alias("item_name"),
        F.try_variant_get(item, F.lit("$.quantity"), "int").alias("quantity"),
        F.try_variant_get(item, F.lit("$.unitPrice"), "decimal(10,2)").alias("unit_price")))
    new = decided.where(F.col("outcome") == "NEW").select(
        "request_id", "seq", "created_at", "given_id", "c_phone", "c_name", "c_email", "_key", "body_hash",
        items.alias("items"))
    new = assign_order_numbers(_with_customer(new, customers), orders)
    priced = F.transform("items", lambda i: F.struct(
        i["id"].alias("id"), i["line_no"].alias("line_no"), i["item_name"].alias("item_name"),
        i["quantity"].alias("quantity"), i["unit_price"].alias("unit_price"),
        money.line_total(i["quantity"], i["unit_price"]).alias("total_price")))
    zero = F.lit(0).cast(money.SUM_TYPE)
    return new.withColumn("items", priced).select(
        "request_id", "_key", "body_hash", "creates", "customer", derived_id("order", F.col("request_id")).alias("id"),
        "order_number", F.col("customer")["id"].alias("customer_id"), F.lit("CONFIRMED").alias("status"), "created_at",
        F.col("created_at").alias("updated_at"), "items",
        F.aggregate("items", zero, lambda a, i: (a + i["total_price"]).cast(money.SUM_TYPE)).alias("total_amount"),
        F.aggregate("items", F.lit(0).cast("bigint"), lambda a, i: a + i["quantity"]).alias("item_count"))


def place_orders(requests: DataFrame, customers: DataFrame, staff: DataFrame, keys: DataFrame,
                 orders: DataFrame, channel: str = "whatsapp") -> Placement:
    """Decide every request and build the rows the NEW ones add to each table, and every request's answer."""
    # All results come from the decisions and the orders placed, so both are worked out once.
    d = materialize(decide_requests(requests, customers, staff, keys))
    placed = _placed_orders(d, customers, orders)
    response = F.to_json(F.struct(V.order_document().alias("data")), V.DOCUMENT_OPTIONS)
    placed = materialize(placed.withColumn("response_body", response))

    outcomes = d.join(placed.select("request_id", "item_count", "total_amount", "creates"), "request_id", "left").select(
        "request_id", "outcome", "error_code", "item_count", "total_amount", F.col("creates").alias("customer_created"))
    new_orders = placed.select("id", "order_number", "customer_id", "status", "created_at", "updated_at")
    line = F.col("_item")
    new_lines = placed.select(F.col("id").alias("order_id"), "created_at", F.explode("items").alias("_item")).select(
        line["id"].alias("id"), "order_id", line["line_no"].alias("line_no"), line["item_name"].alias("item_name"),
        line["quantity"].alias("quantity"), line["unit_price"].alias("unit_price"), "created_at")
    new_events = new_orders.select(
        derived_id("event", F.col("id"), F.lit("CONFIRMED")).alias("id"),
        F.col("id").alias("order_id"), F.lit(None).cast("string").alias("from_status"),
        F.lit("CONFIRMED").alias("to_status"), F.lit(None).cast("string").alias("staff_id"), "created_at",
    )
    template = config.MESSAGE_TEMPLATES["CONFIRMED"]
    new_messages = placed.select(
        derived_id("message", F.col("id"), F.lit("CONFIRMED")).alias("id"),
        F.col("id").alias("order_id"), F.lit(channel).alias("channel"),
        F.col("customer")["phone"].alias("recipient"),
        F.replace(F.lit(template), F.lit("{order}"), F.col("order_number")).alias("body"),
        F.lit("PENDING").alias("status"), F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("last_error"),
        "created_at", F.lit(None).cast("timestamp").alias("claimed_at"), F.lit(None).cast("timestamp").alias("sent_at"),
    )
    new_keys = placed.where(F.col("_key").isNotNull()).select(
        F.col("_key").alias("key"), F.lit(config.ORDER_ENDPOINT).alias("endpoint"),
        F.col("body_hash").alias("request_hash"), F.lit(201).alias("status_code"), "response_body", "created_at",
    )
    return Placement(outcomes=outcomes, orders=new_orders, lines=new_lines, events=new_events, messages=new_messages,
                     patrons=placed.where("creates").select("customer.*"), keys=new_keys,
                     answers=_answers(d, placed, keys))


def _answers(decided: DataFrame, placed: DataFrame, keys: DataFrame) -> DataFrame:
    """What each request's sender gets: ``replayed``, ``error_code``, ``status_code`` and the JSON ``response_body``.

    A retry gets the stored response of its key or that of the request it repeats, as it was written.
    """
    replayed = F.col("outcome") == "REPLAY"
    d = decided.select(
        "request_id", "error_code", replayed.alias("replayed"),
        F.when(replayed, F.col("original_request_id")).otherwise(F.col("request_id")).alias("_source"),
        F.when(replayed & F.col("original_request_id").isNull(), F.col("_key")).alias("_stored_key"))
    asked = d.select(F.col("_stored_key").alias("key")).where(F.col("key").isNotNull()).distinct()
    stored = keys.join(asked, "key", "left_semi").groupBy(F.col("key").alias("_skey")).agg(
        F.max_by(F.struct("status_code", "response_body"), "created_at").alias("_stored"))
    own = placed.select(F.col("request_id").alias("_rid"), F.col("response_body").alias("_response"))
    messages = F.create_map(*[F.lit(x) for code, (_, text) in config.ERROR_RESPONSES.items() for x in (code, text)])
    statuses = F.create_map(*[F.lit(x) for code, (status, _) in config.ERROR_RESPONSES.items() for x in (code, status)])
    code = F.col("error_code")
    error = F.to_json(F.struct(F.struct(code.alias("code"), messages[code].alias("message")).alias("error")))
    return d.join(stored, d["_stored_key"] == stored["_skey"], "left").join(own, d["_source"] == own["_rid"], "left").select(
        "request_id", "replayed", "error_code",
        F.when(code.isNotNull(), statuses[code]).otherwise(F.coalesce("_stored.status_code", F.lit(201)))
        .cast("int").alias("status_code"),
        F.when(code.isNotNull(), error).otherwise(F.coalesce("_stored.response_body", "_response")).alias("response_body"))


# ---------------------------------------------------------------- menu and carts


def price_from_menu(line_commands: DataFrame, menu: DataFrame) -> DataFrame:
    """Price each ADD command from the current menu by exact name; unknown dishes cost 0.00."""
    adds = line_commands.where(F.col("action") == "ADD")
    m = menu.select(F.col("item_name").alias("_mname"), F.col("unit_price").alias("_mprice"), F.col("diet"))
    j = adds.join(m, adds["item_name"] == m["_mname"], "left")
    menu_price = F.coalesce(F.col("_mprice"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
    return j.select(
        "seq", "item_name", menu_price.alias("menu_price"), "diet",
        F.coalesce(F.col("unit_price") != menu_price, F.lit(True)).alias("differs"),
    )


def consolidate_carts(cart_events: DataFrame) -> DataFrame:
    """Fold add and set events per (cart, dish) into the final cart lines, with their position in the cart.

    ``cart_events`` has cart_id, seq, action (ADD or SET), item_name, unit_price
    and quantity. An add creates the line at quantity 1 with its price, or
    raises an existing line by one and keeps the first price. A set replaces
    the quantity of an existing line, and 0 or less removes it; a set without
    a quantity (an emptied field) means 1; a set on a missing line changes
    nothing. Lines stand in the order in which they were last started.

    The fold is three aggregates instead of a sequential scan: the last
    removing set resets the line; the first add after it starts the line and
    fixes its price; the last positive set after that start, plus the adds
    after that set, gives the quantity.
    """
    keys = ["cart_id", "item_name"]
    e = cart_events.select("cart_id", "seq", F.upper("action").alias("action"), "item_name", "unit_price",
                           F.coalesce("quantity", F.lit(1)).alias("quantity"))
    is_add, is_set = F.col("action") == "ADD", F.col("action") == "SET"
    resets = e.groupBy(*keys).agg(F.max(F.when(is_set & (F.col("quantity") <= 0), F.col("seq"))).alias("_reset"))
    e = e.join(resets, keys, "left")
    after_reset = F.col("_reset").isNull() | (F.col("seq") > F.col("_reset"))
    starts = e.where(is_add & after_reset).groupBy(*keys).agg(
        F.min(F.struct("seq", "unit_price")).alias("_start"))
    e = e.join(starts, keys, "inner")
    in_line = F.col("seq") > F.col("_start.seq")
    sets = e.groupBy(*keys).agg(
        F.first("_start").alias("_start"),
        F.max(F.when(is_set & in_line & (F.col("quantity") > 0), F.struct("seq", "quantity"))).alias("_set"),
    )
    e = e.join(sets.select(*keys, "_set"), keys, "inner")
    counted = F.when(F.col("_set").isNull(), is_add & (F.col("seq") >= F.col("_start.seq"))).otherwise(
        is_add & (F.col("seq") > F.col("_set.seq")))
    folded = e.groupBy(*keys).agg(
        F.first("_start").alias("_start"), F.first("_set").alias("_set"), F.count_if(counted).alias("_adds"))
    quantity = F.coalesce(F.col("_set.quantity").cast("bigint"), F.lit(0)) + F.col("_adds")
    return folded.select(
        "cart_id", "item_name", F.col("_start.unit_price").alias("unit_price"), quantity.cast("int").alias("quantity"),
        F.col("_start.seq").alias("started_seq"),
    )


def cart_requests(submits: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Submitted carts as order requests without idempotency key; ``request_id`` is the cart's id.

    A chosen customer is named by id alone; typed details are stripped of white space at both ends.
    """
    def typed(column: str) -> Column:
        return F.coalesce(strip_ws(F.col(column)), F.lit(""))

    line = F.struct("started_seq", F.col("item_name").alias("itemName"), "quantity",
                    F.col("unit_price").alias("unitPrice"))
    items = cart_lines.groupBy(F.col("cart_id").alias("_cart")).agg(F.sort_array(F.collect_list(line)).alias("_lines"))
    email = typed("email")
    keep_nulls = {"ignoreNullFields": "false"}
    customer = F.when(
        F.col("customer_id").isNotNull(), F.to_json(F.struct(F.col("customer_id").alias("id")))
    ).otherwise(F.to_json(F.struct(typed("name").alias("name"), typed("phone").alias("phone"),
                                   F.when(email != "", email).alias("email")), keep_nulls))
    lines = F.transform(F.col("_lines"), lambda x: F.struct(x["itemName"], x["quantity"], x["unitPrice"]))
    lines = lines.cast("array<struct<itemName: string, quantity: int, unitPrice: decimal(10,2)>>")
    body = F.concat(F.lit('{"customer":'), customer, F.lit(',"items":'),
                    F.coalesce(F.to_json(lines, keep_nulls), F.lit("[]")), F.lit("}"))
    return submits.join(items, submits["cart_id"] == items["_cart"], "left").select(
        F.col("cart_id").alias("request_id"), "seq", F.lit(None).cast("string").alias("idempotency_key"),
        body.alias("body"), "staff_id", "created_at")
