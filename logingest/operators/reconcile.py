"""Comparing two deliveries of the same records, field by field."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_long
from ..functions.time import local_date
from ..spec import RecordSpec, union_columns


def first_envelopes(judged: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per id, the first accepted message by (topic, partition, offset), if it was
    ingested on a UTC+8 date from `from_date` to `to_date`: id, record_type, env."""
    position = F.struct("topic", "partition", "offset")
    first = (judged.where("reject_reason IS NULL").groupBy("id")
             .agg(F.min_by(F.struct("record_type", "env"), position).alias("first")).select("id", "first.*"))
    return first.where(local_date(parse_long(F.col("env.rksj"))).between(from_date, to_date))


def compare_envelopes(first: DataFrame, second: DataFrame, specs: dict[str, RecordSpec]) -> DataFrame:
    """One row per id on either side: record_type, status (missing: only in
    `first`; extra: only in `second`; changed; same) and changed_fields, the names
    of the fields whose text differs, in order."""
    a, b = (side.select("id", F.col("record_type").alias(f"type_{name}"), F.col("env").alias(name))
            for side, name in ((first, "a"), (second, "b")))
    names = sorted(f.name for f in union_columns(specs))
    differing = F.array_compact(F.array(*[F.when(~F.col("a")[n].eqNullSafe(F.col("b")[n]), n) for n in names]))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    none = F.array().cast("array<string>")
    return (a.join(b, "id", "full")
            .select("id", F.coalesce("type_a", "type_b").alias("record_type"), F.col("a").isNull().alias("extra"),
                    F.col("b").isNull().alias("missing"), F.when(both, differing).otherwise(none).alias("changed_fields"))
            .select("id", "record_type",
                    F.when(F.col("extra"), "extra").when(F.col("missing"), "missing")
                    .when(F.size("changed_fields") > 0, "changed").otherwise("same").alias("status"), "changed_fields"))
