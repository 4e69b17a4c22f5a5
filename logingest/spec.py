"""Record specs: one declaration per record type drives parsing, typing,
table layout and search mappings.

A spec is small configuration (a few dozen rows), so it is read once on the
driver and turned into literal column expressions; no operator looks up
configuration per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared type names and the Spark SQL type each one is stored as.
FIELD_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
}

# SQL spelling of the stored types, as shown by DESCRIBE.
SQL_TYPE_NAMES = {"string": "string", "long": "bigint", "double": "double", "int": "int"}

# Search field kinds a mapping may declare.
SEARCH_KINDS = ("keyword", "text", "long", "double")

# Exact-match copies of `text` fields are kept up to this many UTF-16 units.
KEYWORD_COPY_LIMIT = 256

# Columns the loader adds to every record; they are not read from the line.
ADDED_FIELDS = ("rksj", "id", "table", "filename", "absolute_filename")

# Field that carries the event time in epoch seconds.
EVENT_TIME_FIELD = "collect_time"

# Partition columns of every stored table, derived from the event date.
PARTITION_COLUMNS = ("year", "month", "day")


class SpecError(ValueError):
    """A record spec that cannot be used (unknown type name, bad layout)."""


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type_name: str
    input_position: int | None
    search_kind: str
    # An optional field may be absent from a message, and is then null.
    optional: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return FIELD_TYPES[self.type_name]

    @property
    def sql_type(self) -> str:
        return SQL_TYPE_NAMES[self.type_name]


@dataclass(frozen=True)
class RecordSpec:
    """Layout of one record type: stored columns in order."""

    name: str
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [f.name for f in self.fields if not f.optional]

    @property
    def input_fields(self) -> list[FieldSpec]:
        """Fields read from a drop line, in line order."""
        got = [f for f in self.fields if f.input_position is not None]
        return sorted(got, key=lambda f: f.input_position)

    @property
    def input_names(self) -> list[str]:
        return [f.name for f in self.input_fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self, with_partitions: bool = False) -> T.StructType:
        cols = [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        if with_partitions:
            cols += [T.StructField(p, T.IntegerType(), True) for p in PARTITION_COLUMNS]
        return T.StructType(cols)


def _normalise_type(record_type: str, name: str, type_name: str) -> str:
    t = (type_name or "").strip().lower()
    if t not in FIELD_TYPES:
        raise SpecError(f"{record_type}.{name}: unknown field type {type_name!r}")
    return t


def build_spec(record_type: str, rows) -> RecordSpec:
    """Build one spec from (position, field_name, field_type, input_position,
    search_kind) tuples. Type names ignore case; an unknown one refuses the
    whole spec."""
    fields = []
    positions = set()
    for position, name, type_name, input_position, search_kind in sorted(rows, key=lambda r: r[0]):
        if position in positions:
            raise SpecError(f"{record_type}: position {position} declared twice")
        positions.add(position)
        t = _normalise_type(record_type, name, type_name)
        kind = (search_kind or "").strip().lower()
        if kind not in SEARCH_KINDS:
            raise SpecError(f"{record_type}.{name}: unknown search kind {search_kind!r}")
        fields.append(FieldSpec(name, t, input_position, kind))
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise SpecError(f"{record_type}: duplicate field names")
    if EVENT_TIME_FIELD not in names:
        raise SpecError(f"{record_type}: no {EVENT_TIME_FIELD} field")
    return RecordSpec(record_type, tuple(fields))


def specs_from_rows(rows) -> dict[str, RecordSpec]:
    """Specs from rows shaped like the record_fields table."""
    by_type: dict[str, list] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        by_type.setdefault(d["record_type"], []).append(
            (d["position"], d["field_name"], d["field_type"], d.get("input_position"), d["search_kind"])
        )
    return {t: build_spec(t, rs) for t, rs in sorted(by_type.items())}


def specs_from_table(record_fields: DataFrame) -> dict[str, RecordSpec]:
    """Read the (small, fixed) record_fields table once on the driver."""
    rows = record_fields.select(
        "record_type", "position", "field_name", "field_type", "input_position", "search_kind"
    ).collect()
    return specs_from_rows(rows)


def with_optional_fields(specs: dict[str, RecordSpec], names) -> dict[str, RecordSpec]:
    """Specs that also declare the named text fields, last and optional, in
    every type that lacks them."""
    return {t: RecordSpec(t, spec.fields + tuple(FieldSpec(n, "string", None, "text", optional=True)
                                                 for n in names if n not in spec.names))
            for t, spec in specs.items()}


def _preset(record_type: str, middle: list[tuple[str, str, str]]) -> RecordSpec:
    # Stored order: rksj, the 8 common input fields, 6 type-specific input
    # fields, then id, table, filename, absolute_filename.
    common = [
        ("imei", "string", "keyword"),
        ("imsi", "string", "keyword"),
        ("longitude", "double", "double"),
        ("latitude", "double", "double"),
        ("phone_mac", "string", "text"),
        ("device_mac", "string", "text"),
        ("device_number", "string", "text"),
        ("collect_time", "long", "long"),
    ]
    rows = [(1, "rksj", "long", None, "long")]
    for i, (n, t, k) in enumerate(common + middle):
        rows.append((i + 2, n, t, i + 1, k))
    tail = [("id", "string", "keyword"), ("table", "string", "keyword"),
            ("filename", "string", "text"), ("absolute_filename", "string", "text")]
    for j, (n, t, k) in enumerate(tail):
        rows.append((16 + j, n, t, None, k))
    return build_spec(record_type, rows)


# The three shipped record types. Chat types share one layout; mail differs in
# input positions 9-14.
_CHAT = [
    ("username", "string", "text"),
    ("phone", "string", "text"),
    ("object_username", "string", "text"),
    ("send_message", "string", "text"),
    ("accept_message", "string", "text"),
    ("message_time", "long", "long"),
]
_MAIL = [
    ("send_mail", "string", "text"),
    ("send_time", "long", "long"),
    ("accept_mail", "string", "text"),
    ("accept_time", "long", "long"),
    ("mail_content", "string", "text"),
    ("mail_type", "string", "keyword"),
]

PRESETS: dict[str, RecordSpec] = {
    "wechat": _preset("wechat", _CHAT),
    "mail": _preset("mail", _MAIL),
    "qq": _preset("qq", _CHAT),
}


def union_columns(specs: dict[str, RecordSpec]) -> list[FieldSpec]:
    """All stored fields across specs, first declaration order kept. A name
    declared with two different types is an error."""
    seen: dict[str, FieldSpec] = {}
    order: list[str] = []
    for spec in specs.values():
        for f in spec.fields:
            if f.name in seen:
                if seen[f.name].type_name != f.type_name:
                    raise SpecError(f"field {f.name} has conflicting types across record types")
            else:
                seen[f.name] = f
                order.append(f.name)
    return [seen[n] for n in order]
