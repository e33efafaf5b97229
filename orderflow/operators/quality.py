"""Data quality: row validation, lifecycle checks, authorization, integrity findings and repairs.

Each check returns rejected rows as data with an error code instead of raising,
so a whole table can be audited in one pass and the offending rows quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import money
from orderflow.functions import rules as R
from orderflow.functions.text import chars, is_valid_email, problems, strip_ws
from orderflow.operators.common import bounded_broadcast, union_all

# ---------------------------------------------------------------- row rules


def name_invalid(col: Column, max_chars: int = config.MAX_NAME_CHARS) -> Column:
    """True when the text, stripped of white space, is empty or longer than the limit (null counts as empty)."""
    s = strip_ws(col)
    return F.coalesce((chars(s) < 1) | (chars(s) > max_chars), F.lit(True))


def quantity_invalid(col: Column) -> Column:
    return F.coalesce(~col.between(1, config.MAX_QUANTITY), F.lit(True))


def price_invalid(col: Column) -> Column:
    return F.coalesce(col < 0, F.lit(True))


def validate_items(lines: DataFrame) -> DataFrame:
    """Check each stored line against the item rules: name, quantity, price and line total."""
    total = money.line_total()
    checks = problems(
        ("name", name_invalid(F.col("item_name"))),
        ("quantity", quantity_invalid(F.col("quantity"))),
        ("unit_price", price_invalid(F.col("unit_price"))),
        ("total", F.coalesce(money.exceeds_line_limit(total), F.lit(False))),
    )
    return lines.select("id", checks.alias("problems")).select(
        "id", (F.size("problems") == 0).alias("valid"), "problems"
    )


def customer_problems(name: Column, phone: Column, email: Column) -> Column:
    return problems(
        ("name", name_invalid(name)),
        ("phone", name_invalid(phone, config.MAX_PHONE_CHARS)),
        ("email", email.isNotNull() & F.coalesce(~is_valid_email(email), F.lit(True))),
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    """Check each customer's name, phone and optional email."""
    checks = customer_problems(F.col("name"), F.col("phone"), F.col("email"))
    return customers.select("id", checks.alias("problems")).select(
        "id", (F.size("problems") == 0).alias("valid"), "problems"
    )


def validate_staff(staff: DataFrame) -> DataFrame:
    """Check each staff record's name, email and role; give the normalised email."""
    checks = problems(
        ("name", F.coalesce(chars(strip_ws(F.col("name"))) < 1, F.lit(True))),
        ("email", F.coalesce(~is_valid_email(F.col("email")), F.lit(True))),
        ("role", ~F.coalesce(F.col("role").isin(*config.ROLES), F.lit(False))),
    )
    return staff.select(
        "id", checks.alias("problems"), F.lower(strip_ws(F.col("email"))).alias("email_normalized")
    ).select("id", (F.size("problems") == 0).alias("valid"), "problems", "email_normalized")


# ---------------------------------------------------------------- lifecycle and permissions


def classify_transitions(events: DataFrame) -> DataFrame:
    """Label each logged change as NOOP, LEGAL or ILLEGAL and list the legal moves from its start."""
    frm, to = F.col("from_status"), F.col("to_status")
    verdict = (
        F.when(to == frm, "NOOP").when(R.is_legal_move(frm, to), "LEGAL").otherwise("ILLEGAL")
    )
    return events.where(frm.isNotNull()).select(
        "id", "from_status", "to_status", verdict.alias("verdict"), R.legal_moves(frm).alias("allowed")
    )


def with_role(commands: DataFrame, staff: DataFrame) -> DataFrame:
    roles = staff.select(F.col("id").alias("_sid"), F.col("role").alias("role"))
    return commands.join(roles, commands["staff_id"] == roles["_sid"], "left")


def authorization_error(role: Column, known: Column, allowed: Column) -> Column:
    """UNAUTHORIZED for an unknown actor, FORBIDDEN when not allowed, else null."""
    return F.when(~known, F.lit(config.UNAUTHORIZED)).when(~F.coalesce(allowed, F.lit(False)), F.lit(config.FORBIDDEN))


def status_command_error() -> Column:
    """The authorization error of a status command joined with its actor's role; unknown statuses are judged later."""
    allowed = F.when(~R.is_status("to_status"), F.lit(True)).otherwise(
        R.role_may_set(F.col("role"), F.col("to_status")))
    return authorization_error(F.col("role"), F.col("_sid").isNotNull(), allowed)


def authorize_commands(status_commands: DataFrame, line_commands: DataFrame, order_requests: DataFrame,
                       staff: DataFrame) -> DataFrame:
    """Mark each command whose actor is unknown or whose role may not perform it."""
    sc = with_role(status_commands.select("seq", "staff_id", "to_status"), staff)
    known = F.col("_sid").isNotNull()
    parts = [
        sc.select(F.lit("status_commands").alias("source"), "seq", "staff_id", "role",
                  status_command_error().alias("error_code")),
    ]
    for name, df in (("line_commands", line_commands), ("order_requests", order_requests)):
        j = with_role(df.select("seq", "staff_id"), staff)
        parts.append(j.select(F.lit(name).alias("source"), "seq", "staff_id", "role",
                              authorization_error(F.col("role"), known, R.may_write_orders("role")).alias("error_code")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- integrity

# (child table, child column, parent table, parent column)
REFERENCES = (
    ("food_orders", "customer_id", "patrons", "id"),
    ("order_lines", "order_id", "food_orders", "id"),
    ("status_log", "order_id", "food_orders", "id"),
    ("outbox", "order_id", "food_orders", "id"),
    ("status_log", "staff_id", "staff_members", "id"),
)

# (table, column) pairs whose values must be unique.
UNIQUE_KEYS = (
    ("patrons", "id"),
    ("food_orders", "id"),
    ("order_lines", "id"),
    ("status_log", "id"),
    ("staff_members", "id"),
    ("outbox", "id"),
    ("request_keys", "key"),
    ("patrons", "phone"),
    ("food_orders", "order_number"),
    ("staff_members", "email"),
)


def check_references(tables) -> DataFrame:
    """Rows whose non-null reference matches no parent id, as RESOURCE_NOT_FOUND.

    ``tables`` maps table names to DataFrames; exact repeats make no difference.
    Each reference is an anti-join of the child against the parent's ids.
    """
    parts = []
    for child, column, parent, key in REFERENCES:
        c = tables[child].where(F.col(column).isNotNull()).select(
            F.col("id"), F.col(column).alias("value")
        )
        p = tables[parent].select(F.col(key).alias("value"))
        missing = c.join(p, "value", "left_anti")
        parts.append(missing.select(
            F.lit(child).alias("table_name"), "id", F.lit(column).alias("column_name"), "value",
            F.lit(config.RESOURCE_NOT_FOUND).alias("error_code"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["table_name", "id", "column_name"])


def check_unique(tables) -> DataFrame:
    """Key values held by two or more distinct rows, as RESOURCE_ALREADY_EXISTS."""
    parts = []
    for table, column in UNIQUE_KEYS:
        counts = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("copies")
        )
        parts.append(counts.where(F.col("copies") > 1).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "copies",
            F.lit(config.RESOURCE_ALREADY_EXISTS).alias("error_code"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def counted_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row with ``_copies``, how often it is stored."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def audit_findings(collapsed) -> DataFrame:
    """Every integrity and validity finding with the number of stored rows carrying the value.

    ``collapsed`` maps names to the tables as ``counted_rows`` gives them. The values of a key are counted together with
    those of the columns that refer to it. So one pass over each table and one aggregate tell repeated keys (several
    distinct rows) and dangling references (no row with that key).
    """
    uses = {key: [key] for key in UNIQUE_KEYS}
    for child, column, parent, key in REFERENCES:
        uses[(parent, key)].append((child, column))
    keys = list(uses)
    checked: dict[str, list[Column]] = {}
    for number, columns in enumerate(uses.values()):
        for use, (table, column) in enumerate(columns):
            checked.setdefault(table, []).append(F.struct(
                F.lit(number).alias("_key"), F.lit(use).alias("_use"), F.col(column).alias("value")))
    parts = [collapsed[table].select("_copies", F.inline(F.array(*values))) for table, values in checked.items()]
    invalid = -1
    for table, checker in (("patrons", validate_customers), ("staff_members", validate_staff)):
        parts.append(checker(collapsed[table]).where(~F.col("valid")).select(
            F.lit(1).cast("bigint").alias("_copies"), F.lit(keys.index((table, "id"))).alias("_key"),
            F.lit(invalid).alias("_use"), F.col("id").alias("value")))

    most = max(map(len, uses.values()))
    counts = union_all(parts).where(F.col("value").isNotNull()).groupBy("_key", "value").agg(
        F.count_if(F.col("_use") == 0).alias("_distinct"), F.count_if(F.col("_use") == invalid).alias("_invalid"),
        *[F.sum(F.when(F.col("_use") == use, F.col("_copies"))).alias(f"_rows{use}") for use in range(most)])
    names = F.array(*[F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
                                for table, column in columns]) for columns in uses.values()])

    def finding(use: int, code: str, found: Column) -> Column:
        return F.when(found, F.struct(F.get(F.get(names, F.col("_key")), F.lit(use)).alias("_column"),
                                      F.lit(code).alias("error_code"), F.col(f"_rows{use}").alias("row_count")))

    findings = F.array(
        finding(0, config.RESOURCE_ALREADY_EXISTS, F.col("_distinct") > 1),
        finding(0, config.VALIDATION_FAILED, F.col("_invalid") > 0),
        *[finding(use, config.RESOURCE_NOT_FOUND, (F.col("_distinct") == 0) & F.col(f"_rows{use}").isNotNull())
          for use in range(1, most)])
    return counts.where((F.col("_distinct") != 1) | (F.col("_invalid") > 0)).select(
        "value", F.inline(F.array_compact(findings))).select("_column.*", "value", "error_code", "row_count")


def with_error_codes(rows: DataFrame, table: str, findings: DataFrame, counts: dict) -> DataFrame:
    """``rows`` of ``table`` with ``_codes``, the error codes of the findings that name one of a row's values.

    ``counts`` has the number of findings by table and column; few of them are sent to the rows, which then stay put.
    """
    none = F.array().cast("array<string>")
    columns = {c for t, c in UNIQUE_KEYS if t == table} | {c for t, c, _, _ in REFERENCES if t == table}
    out = rows.withColumn("_codes", none)
    for column in sorted(columns):
        hits = findings.where((F.col("table_name") == table) & (F.col("column_name") == column)).groupBy(
            F.col("value").alias("_value")).agg(F.collect_set("error_code").alias("_found"))
        out = out.join(bounded_broadcast(hits, counts.get((table, column), 0)), F.col(column) == F.col("_value"), "left").withColumn(
            "_codes", F.array_union("_codes", F.coalesce("_found", none))).drop("_value", "_found")
    return out


# ---------------------------------------------------------------- reconciliation and repairs


def _last_events(events: DataFrame) -> DataFrame:
    """Per order, the event with the latest time; on a tie the later lifecycle status wins."""
    key = F.struct(
        F.col("created_at").alias("t"),
        F.coalesce(R.status_position("to_status"), F.lit(0)).alias("p"),
        F.col("to_status").alias("s"),
    )
    return events.groupBy("order_id").agg(F.max(key).alias("_last")).select(
        F.col("order_id").alias("_oid"),
        F.col("_last.s").alias("logged_status"),
        F.col("_last.t").alias("logged_at"),
    )


def reconcile_order_status(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose stored status or last-update time disagrees with their last logged event."""
    last = _last_events(events)
    j = orders.join(last, orders["id"] == last["_oid"], "inner")
    differs = (~F.col("status").eqNullSafe(F.col("logged_status"))) | (
        ~F.col("updated_at").eqNullSafe(F.col("logged_at"))
    )
    return j.where(differs).select("id", "status", "logged_status", "updated_at", "logged_at")


def last_activity(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Set each order's updated_at to its latest event time; orders without events are unchanged."""
    latest = events.groupBy(F.col("order_id").alias("_oid")).agg(F.max("created_at").alias("_latest"))
    j = orders.join(latest, orders["id"] == latest["_oid"], "left")
    return j.select(
        "id", "order_number", "customer_id", "status", "created_at",
        F.coalesce(F.col("_latest"), F.col("updated_at")).alias("updated_at"),
    )


STATUS_LOG_COLUMNS = ("id", "order_id", "from_status", "to_status", "staff_id", "created_at")


def union_schema_versions(*extracts: DataFrame, columns=STATUS_LOG_COLUMNS) -> DataFrame:
    """Combine extracts of different schema versions by column name; missing columns are null."""
    out = extracts[0]
    for part in extracts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*columns)


def backfill_status_events(orders: DataFrame, events: DataFrame, durations: DataFrame) -> DataFrame:
    """Build the event history of orders that have a status but no logged events.

    ``durations`` has order_id, to_prep, to_ready, to_done and to_cancel in
    seconds. Events follow the forward path up to the current status; a
    cancelled order gets its placement and the cancellation.
    """
    bare = orders.join(events.select(F.col("order_id").alias("id")), "id", "left_anti")
    d = bare.join(durations.withColumnRenamed("order_id", "id"), "id", "inner")
    t = F.unix_micros(F.col("created_at"))

    def at(seconds: Column) -> Column:
        return F.timestamp_micros(t + seconds.cast("bigint") * F.lit(1_000_000))

    prep = F.col("to_prep")
    ready = prep + F.col("to_ready")
    done = ready + F.col("to_done")
    status = F.col("status")

    def ev(frm, to, when_col, keep):
        return F.when(keep, F.struct(F.lit(frm).cast("string").alias("from_status"), F.lit(to).alias("to_status"),
                                     when_col.alias("created_at")))

    steps = F.array(
        ev(None, "CONFIRMED", at(F.lit(0)), F.lit(True)),
        ev("CONFIRMED", "PREPARING", at(prep), status.isin("PREPARING", "READY", "COMPLETED")),
        ev("PREPARING", "READY", at(ready), status.isin("READY", "COMPLETED")),
        ev("READY", "COMPLETED", at(done), status == "COMPLETED"),
        ev("CONFIRMED", "CANCELLED", at(F.col("to_cancel")), status == "CANCELLED"),
    )
    built = d.select(F.col("id").alias("order_id"), F.inline(F.filter(steps, lambda x: x.isNotNull())))
    return built.select("order_id", "from_status", "to_status", F.lit(None).cast("string").alias("staff_id"),
                        "created_at")


def with_event_ids(built: DataFrame) -> DataFrame:
    """Give built events deterministic ids shaped like UUIDs, so a re-run yields the same rows."""
    h = F.sha2(F.concat_ws("|", F.lit("event"), F.col("order_id"), F.col("to_status"),
                           F.unix_micros(F.col("created_at")).cast("string")), 256)
    return built.withColumn("id", uuid_text(h)).select(*STATUS_LOG_COLUMNS)


def uuid_text(hex64: Column) -> Column:
    """Format the first 32 hex digits of a hash as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex64, 1, 8), F.substring(hex64, 9, 4), F.substring(hex64, 13, 4),
                       F.substring(hex64, 17, 4), F.substring(hex64, 21, 12))
