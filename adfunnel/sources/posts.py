"""Parsing of the raw JSON bodies posted to the two ingest routes.

``/events`` carries one JSON object, ``/events/batch`` a JSON array of them.  Each
event object is judged field by field, in the order event_id, ts, user_id,
campaign_id, channel, event_type, cost; the first failing field gives the reject
reason ``<field>_invalid``, and a body or element that is not a well-formed JSON
object (including one that repeats a key) is ``bad_json``.

Bodies are parsed with Spark's variant type (``try_parse_json``), which keeps JSON
types, tells an absent field from an explicit null and refuses repeated keys.  That
parser stops after the first JSON value, so a body is parsed inside an array that ends
in a marker: text after the value breaks the array or moves the marker.  Only a batch
that this refuses, as when one of its elements repeats a key, is split into the exact
texts of its elements (``element_texts``), so that a bad element is judged alone.  All rules are Column expressions, usable
on a column or inside a higher-order function over a batch's elements.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from adfunnel.schemas import EVENT_TYPES, PARSED_EVENT_COLUMNS

SINGLE_ROUTE = "/events"
BATCH_ROUTE = "/events/batch"

# An ISO 8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional 'Z' or numeric offset.  \z anchors at the very end (a
# trailing newline does not match).
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|[+-]\d{2}(:?\d{2})?)?\z")
HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

END_OF_BODY = "-- end of the posted body --"

FIELD_ORDER = ["event_id", "ts", "user_id", "campaign_id", "channel", "event_type", "cost"]


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _string_field(v: Column, name: str) -> tuple[Column, Column]:
    f = _field(v, name)
    ok = f.isNotNull() & (_type_of(f) == F.lit("STRING"))
    return ok, F.variant_get(f, "$", "string")


def parse_timestamp_text(text: Column) -> Column:
    """ISO 8601 text to a timestamp; text without a zone is UTC; null if not real."""
    upper = F.upper(text)
    zoned = F.when(upper.rlike(HAS_ZONE), upper).otherwise(F.concat(upper, F.lit("Z")))
    return F.when(upper.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def _ts_field(v: Column) -> tuple[Column, Column]:
    f = _field(v, "ts")
    t = _type_of(f)
    as_text = parse_timestamp_text(F.variant_get(f, "$", "string"))
    seconds = F.try_variant_get(f, "$", "decimal(38,6)")
    micros = F.try_multiply(seconds, F.lit(1_000_000)).try_cast("long")
    as_epoch = F.timestamp_micros(micros)
    value = (F.when(t == F.lit("STRING"), as_text)
             .when(_is_number(t), as_epoch))
    ok = f.isNotNull() & value.isNotNull()
    return ok, value


def _cost_field(v: Column) -> tuple[Column, Column]:
    f = _field(v, "cost")
    t = _type_of(f)
    as_number = F.try_variant_get(f, "$", "decimal(18,6)")
    as_text = F.variant_get(f, "$", "string").try_cast("decimal(18,6)")
    value = (F.when(f.isNull(), F.lit(0).cast("decimal(18,6)"))
             .when(_is_number(t), as_number)
             .when(t == F.lit("STRING"), as_text))
    return value.isNotNull(), value


def judge_event(v: Column) -> tuple[Column, dict[str, Column]]:
    """Reject reason (null when accepted) and typed values of one event variant.

    The values are not yet nulled on rejected rows; callers project the reason
    first and then mask the values by it (see ``typed_events``), so the reason
    expression is evaluated once per row.
    """
    is_object = v.isNotNull() & _type_of(v).startswith("OBJECT")
    checks: dict[str, tuple[Column, Column]] = {
        "event_id": _string_field(v, "event_id"),
        "ts": _ts_field(v),
        "user_id": _string_field(v, "user_id"),
        "campaign_id": _string_field(v, "campaign_id"),
        "channel": _string_field(v, "channel"),
    }
    et_ok, et = _string_field(v, "event_type")
    checks["event_type"] = (et_ok & et.isin(*EVENT_TYPES), et)
    checks["cost"] = _cost_field(v)
    reason = F.when(~is_object, F.lit("bad_json"))
    for name in FIELD_ORDER:
        reason = reason.when(~checks[name][0], F.lit(f"{name}_invalid"))
    return reason, {name: checks[name][1] for name in FIELD_ORDER}


def typed_events(df: DataFrame, variant_col: str, keep: list[str]) -> DataFrame:
    """Judge the variant column of ``df``: keep columns, typed values, reject_reason.

    Two projections: the judged values and reason, then the values masked by
    the reason.  Each field is extracted once per row.
    """
    reason, values = judge_event(F.col(variant_col))
    judged = df.select(*keep, reason.alias("reject_reason"),
                       *[values[c].alias(f"_v_{c}") for c in PARSED_EVENT_COLUMNS])
    return judged.select(
        *judged.columns[:len(keep)],
        *[F.when(F.col("reject_reason").isNull(), F.col(f"_v_{c}")).alias(c)
          for c in PARSED_EVENT_COLUMNS],
        "reject_reason")


def whole_value(body: Column) -> Column:
    """The JSON value that is all of a body, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))
    marked = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_OF_BODY)
    last = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(marked & last, F.variant_get(wrapped, "$[0]", "variant"))


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers are only checked, never converted: their digits stay as posted.
_JSON = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_not_json)
_SPACE = re.compile(r"[ \t\n\r]*")


def split_array(body: str) -> list[str] | None:
    """The text of each element of a JSON array, exactly as posted; None for anything else."""
    def past_space(at: int) -> int:
        return _SPACE.match(body, at).end()

    texts: list[str] = []
    at = past_space(0)
    if body[at:at + 1] != "[":
        return None
    at = past_space(at + 1)
    closed = body[at:at + 1] == "]"
    while not closed:
        try:
            _, end = _JSON.raw_decode(body, at)
        except (ValueError, RecursionError):
            return None
        texts.append(body[at:end])
        at = past_space(end)
        if body[at:at + 1] not in (",", "]"):
            return None
        closed = body[at] == "]"
        if not closed:
            at = past_space(at + 1)
    return texts if past_space(at + 1) == len(body) else None


@F.pandas_udf(ArrayType(StringType()))
def element_texts(bodies: pd.Series) -> pd.Series:
    """``split_array`` of each body; null bodies cost nothing."""
    return bodies.map(lambda body: None if body is None else split_array(body))


def parse_single_events(posts: DataFrame) -> DataFrame:
    """One typed-or-rejected row per post to the single-event route."""
    single = (posts.filter(F.col("route") == F.lit(SINGLE_ROUTE))
              .select("post_id", whole_value(F.col("body")).alias("_v")))
    return typed_events(single, "_v", ["post_id"])


def batch_elements(body: Column) -> Column:
    """The elements of a well-formed JSON array body as variants, else null."""
    whole = whole_value(body)
    split = element_texts(F.when(whole.isNull(), body))
    return F.when(whole.isNotNull(), F.try_variant_get(whole, "$", "array<variant>")).otherwise(
        F.transform(split, lambda text: F.try_parse_json(text)))


def element_reasons(elements: Column) -> Column:
    """The reject reason of every element of a batch, as an array."""
    return F.transform(elements, lambda v: judge_event(v)[0])


def parse_event_batches(posts: DataFrame) -> DataFrame:
    """One row per element of each batch body, keeping post_id and position.

    A body that is not a JSON array gives one bad_json row with a null position;
    an empty array gives no rows.
    """
    batch = (posts.filter(F.col("route") == F.lit(BATCH_ROUTE))
             .select("post_id", batch_elements(F.col("body")).alias("_elems")))
    exploded = batch.select(
        "post_id", F.col("_elems").isNotNull().alias("_is_array"),
        F.posexplode(F.coalesce("_elems", F.array(F.try_parse_json(F.lit(None).cast("string")))))
        .alias("_pos", "_element"))
    parsed = exploded.select(
        "post_id", F.when(F.col("_is_array"), F.col("_pos")).cast("int").alias("position"),
        F.col("_element").alias("_v"))
    return typed_events(parsed, "_v", ["post_id", "position"])


def batch_receipts(posts: DataFrame) -> DataFrame:
    """Whole-batch verdict and receipt count per batch post.

    Computed row by row with higher-order functions over the element array, so no
    shuffle is needed however the posts are distributed.
    """
    batch = (posts.filter(F.col("route") == F.lit(BATCH_ROUTE))
             .select("post_id", "received_at", batch_elements(F.col("body")).alias("_elems")))
    judged = batch.select("post_id", "received_at", "_elems",
                          element_reasons(F.col("_elems")).alias("_reasons"))
    invalid = F.size(F.filter("_reasons", lambda r: r.isNotNull()))
    verdict = judged.select("post_id", "received_at", "_elems", invalid.alias("_invalid"))
    accepted = F.col("_elems").isNotNull() & (F.col("_invalid") == 0)
    return verdict.select(
        "post_id", "received_at", accepted.alias("accepted"),
        F.when(accepted, F.size("_elems")).cast("long").alias("ingested"),
        F.when(F.col("_elems").isNotNull(), F.col("_invalid")).cast("long")
        .alias("invalid_events"))


def accepted_batch_events(posts: DataFrame) -> DataFrame:
    """Every element of every wholly accepted batch, with post_id and position.

    The batch verdict is computed on the post's own row before exploding, so
    refused batches are dropped without a join.
    """
    batch = (posts.filter(F.col("route") == F.lit(BATCH_ROUTE))
             .select("post_id", batch_elements(F.col("body")).alias("_elems")))
    judged = batch.select("post_id", "_elems", element_reasons(F.col("_elems")).alias("_r"))
    accepted = judged.filter(F.col("_elems").isNotNull()
                             & (F.size(F.filter("_r", lambda r: r.isNotNull())) == 0))
    exploded = accepted.select("post_id", F.posexplode("_elems").alias("_pos", "_v"))
    parsed = exploded.select("post_id", F.col("_pos").cast("int").alias("position"),
                             "_v")
    return typed_events(parsed, "_v", ["post_id", "position"]).drop("reject_reason")


def judged_posts(posts: DataFrame) -> DataFrame:
    """Every posted event of both routes, typed or with its reject reason, beside its post's verdict.

    ``events`` and ``invalid`` count the events of the post; a post counts as ``readable``
    when its body had the shape of its route.  Each post has a row at position 0, which is
    empty for a batch without events.
    """
    body = F.col("body")
    elements = F.when(F.col("route") == F.lit(SINGLE_ROUTE), F.array(whole_value(body))).otherwise(
        batch_elements(body))
    read = (posts.where(F.col("route").isin(SINGLE_ROUTE, BATCH_ROUTE))
            .select("post_id", "received_at", "route", elements.alias("_elems")))
    counted = read.select(
        "post_id", "received_at", "route", F.col("_elems").isNotNull().alias("readable"),
        F.coalesce(F.size(F.filter(element_reasons(F.col("_elems")), lambda r: r.isNotNull())), F.lit(1))
        .alias("invalid"),
        F.coalesce("_elems", F.array(F.lit(None).cast("variant"))).alias("_elems"))
    rows = counted.select("post_id", "received_at", "route", "readable", "invalid",
                          F.size("_elems").alias("events"), F.posexplode_outer("_elems").alias("_at", "_v"))
    return typed_events(rows.withColumn("position", F.coalesce("_at", F.lit(0))), "_v",
                        ["post_id", "position", "received_at", "route", "readable", "invalid", "events"])


def post_rejections(single: DataFrame, batches: DataFrame) -> DataFrame:
    """Rejected posted events per route and reason, with distinct posts."""
    rows = (single.select(F.lit(SINGLE_ROUTE).alias("route"), "post_id", "reject_reason")
            .unionByName(batches.select(F.lit(BATCH_ROUTE).alias("route"), "post_id",
                                        "reject_reason")))
    return (rows.filter(F.col("reject_reason").isNotNull())
            .groupBy("route", "reject_reason")
            .agg(F.count("*").alias("rejected"), F.count_distinct("post_id").alias("posts")))
