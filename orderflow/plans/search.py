"""A stored index for searching orders and customers by any part of a number, name, phone or email.

The index is a folder of Parquet tables. ``order_pieces`` and ``customer_pieces`` lead from every piece, three successive
characters of a field, to the rows that have it; ``counts`` tells how many these are. ``orders`` and ``customers`` hold
the rows themselves, and ``customer_orders`` leads from customers to their orders. Every table is split into shelves by a
hash of its first key and sorted by it, so that a search opens only the shelves it needs and skips most of these.

New and changed rows are added as another batch. What older batches say of a changed row stays, but every row found is
judged as it is now, by the same conditions as a search without index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import views as V
from orderflow.operators.common import union_all
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import path_exists
from orderflow.sources.tables import Tables

PIECE = 3
SHELVES = 32
# A term's rarest pieces lead to the candidates; common ones would only add to the reading.
PIECES_READ = 3
CUSTOMER = "id string, name string, email string, phone string, created_at timestamp, updated_at timestamp"
ORDER = ("id string, order_number string, customer_id string, status string, created_at timestamp, "
         "updated_at timestamp")
INDEX_SCHEMAS = {
    "order_pieces": "piece string, id string",
    "customer_pieces": "piece string, id string, of_order boolean",
    "counts": "piece string, kind string, n long",
    "orders": ORDER,
    "customers": CUSTOMER,
    "customer_orders": "customer_id string, id string",
}


def pieces(text: Column) -> Column:
    """All pieces of a field in lower case, each once; a field of one or two characters is a piece itself."""
    low = F.lower(text)
    cut = F.transform(F.sequence(F.lit(1), F.length(low) - (PIECE - 1)), lambda i: F.substring(low, i, F.lit(PIECE)))
    return F.array_distinct(F.when(F.length(low) >= PIECE, cut).when(F.length(low) > 0, F.array(low))
                            .otherwise(F.array().cast("array<string>")))


def order_pieces(orders: DataFrame) -> DataFrame:
    return orders.select(F.explode(pieces(F.col("order_number"))).alias("piece"), "id")


def customer_pieces(customers: DataFrame) -> DataFrame:
    """The pieces of each customer; ``of_order`` ones stand in the name or phone, by which orders are found too."""
    shown = F.array_union(pieces(F.col("name")), pieces(F.col("phone")))
    both = customers.select("id", shown.alias("shown"), pieces(F.col("email")).alias("email"))
    return both.select("id", F.explode(F.array_union("shown", "email")).alias("piece"), "shown").select(
        "piece", "id", F.array_contains("shown", F.col("piece")).alias("of_order"))


def add_to_index(spark: SparkSession, index: str, orders: DataFrame, customers: DataFrame) -> None:
    """Take new and changed orders and customers into an index; the first call makes it."""
    batch = 0
    if path_exists(spark, f"{index}/counts"):
        batch = (_read(spark, index, "counts").agg(F.max("batch")).first()[0] or 0) + 1

    def write(name: str, rows: DataFrame) -> None:
        # By range, so that a piece of all orders is spread over many files.
        key = INDEX_SCHEMAS[name].split()[0]
        rows = rows.select(*[field.split()[0] for field in INDEX_SCHEMAS[name].split(", ")])
        shelf, order = _shelf(F.col(key)), dict.fromkeys((key, "id" if "id" in rows.columns else key))
        # The shelf and the batch follow from the rest, so they are added once the rows are in place.
        placed = rows.repartitionByRange(shelf, *order).select("*", shelf.alias("shelf"), F.lit(batch).alias("batch"))
        placed.sortWithinPartitions("shelf", *order).write.mode("append").partitionBy("batch", "shelf").parquet(
            f"{index}/{name}")

    write("orders", orders)
    write("customers", customers)
    # From here on the batch is read as written, and not worked out again for each table.
    orders, customers = (_read(spark, index, name).where(F.col("batch") == batch) for name in ("orders", "customers"))
    write("customer_orders", orders)
    write("order_pieces", order_pieces(orders))
    write("customer_pieces", customer_pieces(customers))
    counted = [_read(spark, index, f"{kind}_pieces").where(F.col("batch") == batch).groupBy("piece").agg(
        F.count("*").alias("n")).withColumn("kind", F.lit(kind)) for kind in ("order", "customer")]
    write("counts", counted[0].unionByName(counted[1]))


def _shelf(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHELVES)).cast("int")


def _read(spark: SparkSession, index: str, name: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMAS[name]}, batch int, shelf int").parquet(f"{index}/{name}")


def _candidates(spark: SparkSession, index: str, kind: str, term: str) -> DataFrame:
    """The ``id`` of every row that may have the term in a field; no other row has it."""
    postings = _read(spark, index, f"{kind}_pieces")
    counts = _read(spark, index, "counts").where(F.col("kind") == kind)
    if len(term) < PIECE:
        holding = counts.where(F.contains("piece", F.lit(term))).select("shelf", "piece").distinct()
        return postings.join(holding, ["shelf", "piece"], "left_semi").select("id").distinct()
    wanted = {term[i:i + PIECE] for i in range(len(term) - PIECE + 1)}
    # At most as many rows as the term has pieces.
    known = counts.where(F.col("piece").isin(*wanted)).groupBy("shelf", "piece").agg(F.sum("n").alias("n")).collect()
    if len(known) < len(wanted):
        return postings.select("id").limit(0)
    rarest = sorted(known, key=lambda r: r.n)[:PIECES_READ]
    met = postings.where(F.col("shelf").isin(*{r.shelf for r in rarest}) & F.col("piece").isin(*[r.piece for r in rarest]))
    return met.select("id", "piece").distinct().groupBy("id").agg(F.count("*").alias("n")).where(
        F.col("n") == len(rarest)).select("id")


def _rows_now(spark: SparkSession, index: str, name: str, ids: DataFrame) -> DataFrame:
    """The newest version of the rows with the given ``id``."""
    rows = _read(spark, index, name)
    found = rows.join(ids.select(_shelf(F.col("id")).alias("shelf"), "id"), ["shelf", "id"], "left_semi")
    columns = [c for c in rows.columns if c not in ("batch", "shelf")]
    return found.groupBy("id").agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")


def find_customers(spark: SparkSession, index: str, term: str) -> DataFrame:
    """The rows of ``search_customers``, from the index."""
    cleaned = V.clean_term(term).lower()
    return V.search_customers(_rows_now(spark, index, "customers", _candidates(spark, index, "customer", cleaned)), term)


def find_orders(spark: SparkSession, index: str, term: str) -> DataFrame:
    """The rows of ``search_orders``, from the index: orders with the term in their number or their customer's fields."""
    cleaned = V.clean_term(term).lower()
    owners = find_customers(spark, index, term).select(F.col("id").alias("customer_id"))
    theirs = _read(spark, index, "customer_orders").join(
        owners.withColumn("shelf", _shelf(F.col("customer_id"))), ["shelf", "customer_id"], "left_semi").select("id")
    ids = theirs.union(_candidates(spark, index, "order", cleaned)).distinct()
    orders = _rows_now(spark, index, "orders", ids)
    customers = _rows_now(spark, index, "customers", orders.select(F.col("customer_id").alias("id")).distinct())
    return V.search_orders(orders, customers, term)


def piece_counts(spark: SparkSession, index: str) -> DataFrame:
    """For each piece of three characters, the ``orders`` and ``customers`` that have it, as they are now.

    An order has the pieces of its number and of its customer's name and phone. Those of the customer are counted with
    the customer, and those that only the number has are told apart within the row, so no pieces are joined.
    """
    def now(name: str, *columns: str) -> DataFrame:
        return _read(spark, index, name).groupBy("id").agg(F.max_by(F.struct(*columns), "batch").alias("row")).select(
            "id", "row.*")

    def whole(text: str) -> Column:
        return F.filter(F.coalesce(pieces(F.col(text)), F.array().cast("array<string>")), lambda p: F.length(p) == PIECE)

    customers = materialize(now("customers", "name", "phone", "email").select(
        "id", F.array_union(whole("name"), whole("phone")).alias("shown"), whole("email").alias("email")))
    # Orders meet their customers with the number as it is, which is shorter than its pieces.
    orders = materialize(now("orders", "customer_id", "order_number").select("customer_id", "order_number"))
    placed = orders.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("placed"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    known = customers.join(placed, "id", "left").withColumn("placed", F.coalesce("placed", none))
    parts = [
        known.select(F.explode("shown").alias("piece"), F.col("placed").alias("orders"), one.alias("customers")),
        known.select(F.explode(F.array_except("email", "shown")).alias("piece"), none.alias("orders"),
                     one.alias("customers")),
        orders.join(customers.select(F.col("id").alias("customer_id"), "shown"), "customer_id").select(
            F.explode(F.array_except(whole("order_number"), "shown")).alias("piece"), one.alias("orders"),
            none.alias("customers"))]
    return union_all(parts).groupBy("piece").agg(F.sum("orders").cast("long").alias("orders"),
                                                 F.sum("customers").cast("long").alias("customers"))


def search_index(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Build the index of all orders and customers (default: in a new shared folder); count what each piece leads to."""
    t = Tables(spark, folder)
    index = index or run_folder(spark, "search-index")
    add_to_index(spark, index, t.food_orders, t.patrons)
    return piece_counts(spark, index)
