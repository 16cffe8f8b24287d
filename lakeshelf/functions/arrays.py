"""Higher-order array functions over order lines (``books``: array of book_id, quantity,
subtotal).  All run inside generated code; no Python per element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lines_with_copies(books: Column | str, min_quantity: int = 2) -> Column:
    """``FILTER(books, b -> b.quantity >= n)``: lines ordering several copies, in order."""
    c = F.col(books) if isinstance(books, str) else books
    return F.filter(c, lambda b: b["quantity"] >= F.lit(min_quantity))


def discounted_subtotals(books: Column | str, keep: float = 0.8) -> Column:
    """``TRANSFORM(books, b -> CAST(b.subtotal * keep AS INT))``: each line's subtotal after the
    discount, truncated toward zero.  The product is computed in double precision."""
    c = F.col(books) if isinstance(books, str) else books
    return F.transform(c, lambda b: (b["subtotal"] * F.lit(keep)).cast("int"))


def int_total(values: Column | str) -> Column:
    """``aggregate(a, 0, (x, y) -> x + y)``: the INT sum of an array; NULL if any element is."""
    c = F.col(values) if isinstance(values, str) else values
    return F.aggregate(c, F.lit(0), lambda acc, x: acc + x)
