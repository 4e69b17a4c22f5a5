"""Records from the message topic: decode JSON envelopes, judge them against
the record specs, type them, and reduce redeliveries.

Judging is a narrow projection (no shuffle). Reducing to one record per id
is a hash aggregate with a partial, map-side step, so an id or a device that
holds a large share of the rows is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import (
    INTEGER_PATTERN,
    event_seconds,
    is_decimal_number,
    sql_item,
    sql_parse_value,
    sql_string,
    sql_string_array,
)
from ..functions.time import local_date
from ..spec import EVENT_TIME_FIELD, RecordSpec, union_columns

# Reasons a topic message is rejected, in the order they are tested.
MESSAGE_REJECT_REASONS = (
    "bad_json", "unknown_type", "unknown_field", "missing_field", "bad_value", "bad_event_time",
)

# A flat JSON object whose values are strings or numbers, and nothing after it.
# Repetitions are possessive, so long texts need no backtracking.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MEMBER = f"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}){_SPACE}"
FLAT_OBJECT_PATTERN = rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?\}}{_SPACE}\z"

# The next number outside strings, after the end of the last match.
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp")


def is_flat_object(value: Column) -> Column:
    """Whether a value is exactly one JSON object of strings and numbers."""
    return F.coalesce(value.cast("string").rlike(FLAT_OBJECT_PATTERN), F.lit(False))


def is_one_object(value: Column) -> Column:
    """Whether a value is exactly one JSON object, nested or not. Text after
    the object may close an array or an object around it early, but not both."""
    text = value.cast("string")
    items = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    members = F.size(F.json_object_keys(F.concat(F.lit('{"item":'), text, F.lit("}"))))
    return F.coalesce(text.rlike(r"\A\s*\{") & (items == 1) & (members == 1), F.lit(False))


def object_texts(value: Column) -> Column:
    """The members of a JSON object as map<string,string>. Numbers are put in
    quotes first, so that their text stays as it is written."""
    text = value.cast("string")
    quoted = F.when(text.rlike(r":\s*-?[0-9]"), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)
    return F.from_json(quoted, "map<string,string>", _STRICT_JSON)


def decode_envelope(value: Column) -> tuple[Column, Column]:
    """(map of text values, well-formed flag) from a binary or string JSON
    envelope. A JSON number counts as its text. The map is null unless the value
    is exactly one JSON object; the flag is false as well if a member is neither
    a string nor a number."""
    flat = is_flat_object(value)
    return F.when(flat | is_one_object(value), object_texts(value)), flat


def _by_type(record_type: Column, specs: dict[str, RecordSpec], make) -> Column:
    out = None
    for name, spec in specs.items():
        b = make(spec)
        out = F.when(record_type == name, b) if out is None else out.when(record_type == name, b)
    return out


def _evaluate_once(df: DataFrame, keep: list, computed: list) -> DataFrame:
    """Keep the `keep` columns and add `computed` ones, evaluated once per row.

    Catalyst pushes a filter through a projection by inlining the projected
    expressions into it, so a later `reject_reason IS NULL` would re-run the
    JSON decode and the checks once per reference. Columns produced by a
    generator (inline over a one-element array) are outputs of that node;
    filters on them stay above it, and the work is done once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def judge_messages(messages: DataFrame, specs: dict[str, RecordSpec]) -> DataFrame:
    """Add env (struct of every declared field's text, null when absent),
    keys (the envelope's keys), claimed_type, record_type, id,
    reject_reason, collect_time and collect_date to topic messages.

    The envelope is parsed once; each declared field's text is taken out of
    it once, and every check reads those columns. Only a value that is no flat
    object is parsed again, to tell a nested object from broken text. claimed_type is the
    envelope's `table` as given (any case); record_type is it when
    registered. collect_time and collect_date are null on reject.
    """
    base = [F.col(c) for c in messages.columns]
    names = [f.name for f in union_columns(specs)]
    value = F.col("value")
    checked = _evaluate_once(messages, base, [is_flat_object(value).alias("_ok")])
    raw = _evaluate_once(checked, [*base, "_ok"], [
        F.when(F.col("_ok") | is_one_object(value), object_texts(value)).alias("_raw")])
    r = F.col("_raw")
    text = F.expr("named_struct(" + ", ".join(f"{sql_string(n)}, {sql_item('_raw', n)}" for n in names) + ")")
    decoded = _evaluate_once(raw, [*base, "_ok"], [
        F.when(r.isNotNull(), text).alias("env"),
        F.map_keys(r).alias("keys"),
        r["table"].alias("_table"),
        r["id"].alias("_id"),
    ])
    e = F.col("env")
    claimed = F.col("_table")
    known = F.coalesce(claimed.isin(list(specs)), F.lit(False))
    keys = F.col("keys")
    extra = _by_type(claimed, specs, lambda s: F.expr(f"size(array_except(keys, {sql_string_array(s.names)})) > 0"))

    def any_missing(spec: RecordSpec) -> Column:
        return F.expr(" OR ".join(f"{sql_item('env', n)} IS NULL" for n in spec.required_names))

    def numbers_ok(spec: RecordSpec) -> Column:
        ok = F.lit(True)
        for f in spec.fields:
            if f.type_name == "double":
                ok = ok & is_decimal_number(e[f.name])
            elif f.type_name == "int":
                ok = ok & F.coalesce(e[f.name].rlike(INTEGER_PATTERN), F.lit(False))
        return ok

    event = event_seconds(e[EVENT_TIME_FIELD])
    reason = (
        F.when(~F.col("_ok"), "bad_json")
        .when(~known, "unknown_type")
        .when(extra, "unknown_field")
        .when(_by_type(claimed, specs, any_missing), "missing_field")
        .when(~_by_type(claimed, specs, numbers_ok), "bad_value")
        .when(event.isNull(), "bad_event_time")
    )
    judged = _evaluate_once(decoded, [*base, e, keys], [
        F.when(e.isNotNull(), claimed).alias("claimed_type"),
        F.when(known, claimed).alias("record_type"),
        F.col("_id").alias("id"),
        reason.alias("reject_reason"),
        event.alias("_event"),
    ])
    ok = F.col("reject_reason").isNull()
    return judged.select(
        *base, "env", "keys", "claimed_type", "record_type", "id", "reject_reason",
        F.when(ok, F.col("_event")).alias(EVENT_TIME_FIELD),
        F.when(ok, local_date(F.col("_event"))).alias("collect_date"),
    )


def typed_fields(specs: dict[str, RecordSpec]) -> list[Column]:
    """Every stored field of every type, typed, from the `env` map. Fields a
    record's type lacks are null for it."""
    cols = []
    for f in union_columns(specs):
        if f.name in ("id", EVENT_TIME_FIELD):
            continue
        cols.append(F.expr(sql_parse_value(sql_item("env", f.name), f.type_name)).alias(f.name))
    return cols


def accepted_records(judged: DataFrame, specs: dict[str, RecordSpec], keep_env: bool = False) -> DataFrame:
    """Accepted messages as typed records: topic position, record_type, id,
    collect_time, collect_date and every stored field."""
    acc = judged.where(F.col("reject_reason").isNull())
    cols = [*TOPIC_COLUMNS, "record_type", "id", EVENT_TIME_FIELD, "collect_date", *typed_fields(specs)]
    if keep_env:
        cols.append("env")
    return acc.select(*cols)


def first_delivery(records: DataFrame, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One record per id: the one with the smallest (partition, offset).

    A min over a struct led by the order columns is an ordinary aggregate,
    so each task combines its rows per id before the shuffle."""
    payload = [c for c in records.columns if c != "id"]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    return records.groupBy("id").agg(F.min(key).alias("r"), F.count(F.lit(1)).alias("copies")).select(
        "id", "r.*", "copies"
    ).select("id", *payload, "copies")


def first_delivery_by_column(records: DataFrame) -> DataFrame:
    """What first_delivery returns, with one aggregate for each column, so
    that a report's plan shuffles only the columns the report reads."""
    position = F.struct("partition", "offset", "topic")
    payload = [c for c in records.columns if c != "id"]
    return records.groupBy("id").agg(*[F.min_by(c, position).alias(c) for c in payload], F.count(F.lit(1)).alias("copies"))


def select_topics(messages: DataFrame, topics) -> DataFrame:
    if topics is None:
        return messages
    if isinstance(topics, str):
        topics = [t for t in topics.split(",") if t]
    return messages.where(F.col("topic").isin(list(topics)))
