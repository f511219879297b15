"""Display labels, text forms and JSON objects used by the documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their display labels.
STATUS_LABELS = {
    1: "waiting for delivery",
    2: "on its way",
    3: "delivered",
}
VALID_STATUSES = tuple(STATUS_LABELS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_label(code) -> Column:
    """Label of a status code; null stays null, other codes show their digits."""
    code = _col(code)
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr.otherwise(code.cast("string"))


def order_date_text(t) -> Column:
    """'yyyy-MM-dd HH:mm:ss', '.ffffff' only when the fraction is not zero, '+00:00'."""
    t = _col(t)
    whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    fraction = F.date_format(t, "SSSSSS")
    return F.concat(
        whole,
        F.when(fraction == "000000", F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
        F.lit("+00:00"),
    )


def money_text(c) -> Column:
    """A decimal(10,2) or decimal(20,2) as its plain two-decimal text."""
    return _col(c).cast("string")


def json_object(*cols: Column) -> Column:
    """A compact JSON object of the given (aliased) columns, nulls kept as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
