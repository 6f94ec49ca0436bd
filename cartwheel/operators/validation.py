"""Validation of the CSV feed lines.

A feed file's first line is its header; every later line, blank ones
included, is a data line.  A line is stripped, split on every comma (quotes
mean nothing in the feeds), each field is stripped, and fields pair with the
feed's header names by position: extra fields are dropped and names without
a field are absent (NULL), which differs from empty ('').

Checks run in a fixed order per feed and the first failing one is reported.
A rejected line never stops the job; accepted and rejected lines together
cover every data line exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions import (
    finite,
    is_integer_text,
    is_number_text,
    strict_calendar_date,
    strip_fraction,
    strip_ws,
)


@dataclass(frozen=True)
class Check:
    """One validation step: the field it names and what it requires."""

    field: str
    kind: str  # "number", "integer", "nonempty", "present", "date"


@dataclass(frozen=True)
class FeedRules:
    """A feed's checks in order, and the values numeric fields take when absent."""
    checks: list[Check]
    # Numeric fields and the value they take when absent (None: required).
    defaults: dict[str, float | int | None] = field(default_factory=dict)


# The checks of each feed, in the order they run.
RULES: dict[str, FeedRules] = {
    "orders": FeedRules(
        [Check("TotalAmount", "number"), Check("OrderID", "nonempty"), Check("CustomerID", "nonempty")],
        {"TotalAmount": 0.0},
    ),
    "order_details": FeedRules(
        [Check("Quantity", "integer"), Check("Subtotal", "number"),
         Check("OrderDetailID", "nonempty"), Check("OrderID", "nonempty")],
        {"Quantity": 0, "Subtotal": 0.0},
    ),
    "order_status_history": FeedRules(
        [Check("OrderStatusID", "nonempty"), Check("OrderID", "nonempty"),
         Check("StatusDate", "nonempty"), Check("StatusDate", "date")],
    ),
    "order_promotions": FeedRules(
        [Check("DiscountApplied", "number"), Check("OrderPromotionID", "nonempty"),
         Check("PromotionID", "nonempty")],
        {"DiscountApplied": 0.0},
    ),
    "payments": FeedRules(
        [Check("Amount", "number"), Check("PaymentID", "nonempty"), Check("OrderID", "nonempty")],
        {"Amount": 0.0},
    ),
    "inventory": FeedRules(
        [Check("StockLevel", "integer"), Check("LastUpdated", "present")],
        {"StockLevel": None},
    ),
}

_MESSAGES = {
    "number": "{f} is not a finite number",
    "integer": "{f} is not an integer",
    "nonempty": "{f} is empty or missing",
    "present": "{f} is missing",
    "date": "{f} is not a real yyyy-M-d date",
}


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after a file's first, with ``header``: the field names of its own file's first line.

    One short row per file is joined to the lines; a file without a first line
    gets the feed's declared names.
    """
    names = F.transform(F.split(strip_ws(F.col("line")), ",", -1), strip_ws)
    headers = lines.filter("line_no = 1").groupBy("feed", "file_name").agg(F.min(names).alias("header"))
    declared = F.create_map(*[x for f in schemas.FEEDS for x in (F.lit(f), F.array(*map(F.lit, schemas.FEED_HEADERS[f])))])
    joined = lines.filter("line_no > 1").join(headers, ["feed", "file_name"], "left")
    return joined.withColumn("header", F.coalesce("header", F.try_element_at(declared, F.col("feed"))))


def with_fields(data: DataFrame) -> DataFrame:
    """Data lines with ``fields``: the stripped fields of each line.

    They are exploded from an array of one element, since a later filter on a field would
    otherwise be moved before the split, and split the line again for every check.
    """
    parts = F.transform(F.split(strip_ws(F.col("line")), ",", -1), strip_ws)
    return data.select("*", F.explode(F.array(parts)).alias("fields"))


def named_fields(fields: Column, header: Column, names: list[str]) -> dict[str, Column]:
    """Fields by header name; NULL for a name that the header or the line lacks."""
    return {n: F.get(fields, (F.array_position(header, n) - 1).cast("int")) for n in names}


def _field_type(feed: str, name: str):
    return dict(schemas.ENTITY_FIELDS[feed])[name]


def _typed(feed: str, name: str, raw: Column, rules: FeedRules) -> Column:
    """The field's validated value: numbers typed (default when absent), text as it is."""
    dtype = _field_type(feed, name)
    if name not in rules.defaults:
        if name == "LastUpdated":
            return strip_fraction(raw)
        return raw
    cast = finite(raw.try_cast("double")) if dtype.typeName() == "double" else raw.try_cast("int")
    default = rules.defaults[name]
    if default is None:
        return cast
    return F.when(raw.isNull(), F.lit(default).cast(dtype)).otherwise(cast)


def _fails(check: Check, raw: Column, typed: Column, absent_allowed: bool) -> Column:
    """Whether a line fails one check.

    A number or integer field that is absent passes when it has a default
    (``absent_allowed``); present text must match the pattern and convert.
    """
    if check.kind in ("number", "integer"):
        pattern = is_number_text(raw) if check.kind == "number" else is_integer_text(raw)
        bad_text = raw.isNotNull() & (~pattern | typed.isNull())
        return bad_text if absent_allowed else raw.isNull() | bad_text
    if check.kind == "nonempty":
        return raw.isNull() | (raw == "")
    if check.kind == "present":
        return raw.isNull()
    if check.kind == "date":
        return strict_calendar_date(raw).isNull()
    raise ValueError(check.kind)


def _line_checks(feed: str) -> tuple[dict[str, Column], Column, Column]:
    """Typed fields, first failed check and message of a line of ``with_fields`` by ``feed``'s rules."""
    rules = RULES[feed]
    names = schemas.FEED_HEADERS[feed]
    raw = named_fields(F.col("fields"), F.col("header"), names)
    typed = {n: _typed(feed, n, raw[n], rules) for n in names}
    failed = None
    message = None
    for chk in rules.checks:
        absent_allowed = rules.defaults.get(chk.field) is not None
        cond = _fails(chk, raw[chk.field], typed[chk.field], absent_allowed)
        text = _MESSAGES[chk.kind].format(f=chk.field)
        failed = F.when(cond, F.lit(chk.field)) if failed is None else failed.when(cond, F.lit(chk.field))
        message = F.when(cond, F.lit(text)) if message is None else message.when(cond, F.lit(text))
    return typed, failed, message


def check_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Every data line of one feed with its typed fields and first failed check.

    Columns: ``feed, file_name, line_no, line``, the feed's fields in header
    order (validated values), ``failed_check`` and ``message`` (both NULL
    for an accepted line).
    """
    names = schemas.FEED_HEADERS[feed]
    data = with_fields(data_lines(lines.filter(F.col("feed") == feed)))
    typed, failed, message = _line_checks(feed)
    return data.select(
        "feed", "file_name", "line_no", "line",
        *[typed[n].alias(n) for n in names],
        failed.alias("failed_check"),
        message.alias("message"),
    )


def check_all(lines: DataFrame) -> DataFrame:
    """Every data line of every feed with its first failed check, in one pass over ``lines``.

    Each line is checked by its own feed's rules (one ``CASE`` on the feed
    name), so the six feeds cost a single scan.  Columns: ``feed, file_name,
    line_no, line, failed_check, message``.
    """
    data = with_fields(data_lines(lines.filter(F.col("feed").isin(*schemas.FEEDS))))
    failed = None
    message = None
    for feed in schemas.FEEDS:
        _, f, m = _line_checks(feed)
        is_feed = F.col("feed") == feed
        failed = F.when(is_feed, f) if failed is None else failed.when(is_feed, f)
        message = F.when(is_feed, m) if message is None else message.when(is_feed, m)
    return data.select("feed", "file_name", "line_no", "line", failed.alias("failed_check"), message.alias("message"))


def accepted(checked: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of one checked feed: ``file_name, line_no`` and the typed fields."""
    names = schemas.FEED_HEADERS[feed]
    return checked.filter(F.col("failed_check").isNull()).select("file_name", "line_no", *names)


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected lines with the raw text and their first failed check."""
    return checked.filter(F.col("failed_check").isNotNull()).select(
        "feed", "file_name", "line_no", "line", "failed_check", "message"
    )


def validated(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of one feed with their typed fields."""
    return accepted(check_feed(lines, feed), feed)


def rejected_records(lines: DataFrame) -> DataFrame:
    """Rejected lines of all six feeds."""
    return rejected(check_all(lines))


def feed_counts(lines: DataFrame) -> DataFrame:
    """Accepted and rejected data lines per feed present in ``lines``."""
    counts = check_all(lines).groupBy("feed").agg(
        F.count(F.when(F.col("failed_check").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("failed_check").isNotNull(), 1)).alias("rejected"),
    )
    # A feed whose files hold only headers still gets its row.
    present = lines.select("feed").filter(F.col("feed").isin(*schemas.FEEDS)).distinct()
    return present.join(counts, "feed", "left").select(
        "feed",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
