"""Reshaping order data: exploding lines, joining them to the catalogue, pivots, collected sets
and set operations.  All are declarative DataFrame plans; Catalyst prunes the columns a caller
does not use and adaptive execution picks the join strategy and splits skewed partitions (the
bestsellers hold a large share of all lines)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_lines(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``books`` as column ``book``; NULL or empty arrays give no row."""
    cols = keep if keep is not None else [c for c in orders.columns]
    return orders.select(*cols, F.explode("books").alias("book"))


def enriched_lines(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Each order line joined to every catalogue row with the same ``book_id`` (inner join:
    lines of unknown books drop).  Columns: the order's, ``book``, then the catalogue's."""
    lines = order_lines(orders)
    return lines.join(books, on=lines["book.book_id"] == books["book_id"], how="inner") \
        .select(*[lines[c] for c in lines.columns], *[books[c] for c in books.columns])


def customer_book_totals(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Copies ordered per customer and book, over the rows that ``enriched_lines`` gives.  Lines are
    summed before the catalogue is joined, so a bestseller brings one row per customer to the join;
    a catalogue with several rows for an id counts a line once for each, as the join would."""
    lines = order_lines(orders, keep=["customer_id"]).select("customer_id", "book.book_id", "book.quantity")
    sums = lines.groupBy("customer_id", "book_id").agg(F.sum("quantity").alias("quantity"))
    entries = books.groupBy("book_id").agg(F.count("*").alias("entries"))
    return sums.join(entries, "book_id").select("customer_id", "book_id", (F.col("quantity") * F.col("entries")).alias("quantity"))


def pivot_book_quantities(totals: DataFrame, book_ids: list[str] | None = None,
                          max_columns: int | None = None) -> DataFrame:
    """The rows of ``customer_book_totals`` as one row per customer and one column per book id (NULL
    when none).

    With ``book_ids`` the columns are exactly those ids, in that order.  Without them the ids
    are discovered first (a distinct over the data; only the id list reaches the driver).  A table
    cannot have any number of columns: for more than ``max_columns`` ids (default
    ``spark.sql.pivotMaxValues``) the one column ``quantities`` maps every id that a customer ordered to
    its copies, so none is left out.
    """
    if book_ids is None:
        limit = max_columns or int(totals.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
        found = totals.select("book_id").distinct().orderBy("book_id").limit(limit + 1).collect()
        if len(found) > limit:
            sums = totals.groupBy("customer_id", "book_id").agg(F.sum("quantity").alias("quantity"))
            return sums.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("book_id", "quantity"))).alias("quantities"))
        book_ids = [r[0] for r in found]
    return totals.groupBy("customer_id").pivot("book_id", book_ids).agg(F.sum("quantity"))


def customer_book_sets(orders: DataFrame) -> DataFrame:
    """Per customer: distinct order ids, all order ids, the distinct per-order book-id arrays
    concatenated, and their distinct book ids.

    Order ids and book-id arrays are first made distinct per customer, each in a shuffle spread over
    their values, and only then gathered: comparing the arrays of a large account with each other takes
    the square of their number.  Arrays are sorted so results are stable; a NULL book id is kept like any other.
    """
    rows = orders.select("customer_id", "order_id", F.col("books.book_id").alias("ids"))
    per_order = rows.groupBy("customer_id", "order_id").agg(F.count("*").cast("int").alias("n"))
    arrays = rows.where("ids IS NOT NULL").select("customer_id", "ids").distinct()
    gathered = per_order.unionByName(arrays, allowMissingColumns=True).groupBy("customer_id").agg(
        F.collect_list("order_id").alias("orders_set"),
        F.flatten(F.collect_list(F.when(F.col("order_id").isNotNull(), F.array_repeat("order_id", F.col("n"))))).alias("orders_list"),
        F.flatten(F.collect_list("ids")).alias("books_set"),
    )

    def nulls_last(ids: Column) -> Column:
        return F.concat(F.sort_array(F.array_compact(ids)), F.filter(ids, lambda x: x.isNull()))

    return gathered.select(
        "customer_id",
        F.sort_array("orders_set").alias("orders_set"),
        nulls_last(F.col("books_set")).alias("books_set"),
        nulls_last(F.array_distinct("books_set")).alias("unique_books_set"),
        F.sort_array("orders_list").alias("orders_list"),
    )


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a UNION b``: rows in either, once each (columns matched by position)."""
    return a.union(b).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a INTERSECT b``: rows in both, once each.  Both sides are made distinct first (with
    map-side partial aggregation), so many copies of one row on either side never meet in a
    single join task."""
    return a.distinct().intersect(b.distinct())


def minus_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a MINUS b``: distinct rows of ``a`` not in ``b``; ``b`` is made distinct first for the
    same reason as in ``intersect_distinct``."""
    return a.distinct().subtract(b.distinct())


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """``LIMIT n``: any ``n`` rows (fewer when the input is smaller)."""
    return df.limit(n)
