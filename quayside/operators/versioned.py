"""Registry-encoded messages: decode by writer schema, resolve to a reader schema, register schemas.

Messages carry ``(schema_id, payload)``. The registry is a small table of
record schemas (Avro-style JSON definitions) keyed by ``schema_id``. Decoding
builds one branch per registered writer version with ``when(schema_id == i)``:
every branch is a column expression, so decoding stays inside the JVM. The
registry itself is metadata (one row per schema version) and is read on the
driver to build those branches; the messages never leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from quayside.functions.json import with_object

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: object
    default: object = None
    has_default: bool = False


def parse_definition(definition: str) -> list[FieldSpec]:
    """Fields of an Avro-style record schema given as JSON text."""
    doc = json.loads(definition)
    out = []
    for f in doc["fields"]:
        out.append(FieldSpec(f["name"], f["type"], f.get("default"), "default" in f))
    return out


def _kind(sub: Column) -> Column:
    return F.schema_of_variant(sub)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _is_integral(kind: Column, sub: Column) -> Column:
    dec_integral = kind.startswith("DECIMAL") & kind.endswith(",0)")
    return kind.isin(*_INTEGRAL) | dec_integral


def field_columns(df: DataFrame, payload: str, names: list[str]) -> DataFrame:
    """Parse the payload once and expose each named field's value and JSON type as columns.

    ``from_json`` with one variant field per name keeps each field's exact
    JSON value while skipping all other fields. Every version branch then
    reads these columns, which keeps the generated code small. Adds ``_obj``:
    the payload is a JSON object.
    """
    df = with_object(df, "_fields", F.col(payload), StructType([StructField(n, VariantType()) for n in names]))
    for name in names:
        df = df.withColumn(f"_s_{name}", F.col("_fields")[name])
        df = df.withColumn(f"_k_{name}", _kind(F.col(f"_s_{name}")))
    return df.withColumn("_obj", F.col("_fields").isNotNull())


def decode_field(spec: FieldSpec) -> tuple[Column, Column]:
    """(value, valid) of one field under its writer type, from :func:`field_columns`."""
    sub = F.col(f"_s_{spec.name}")
    kind = F.col(f"_k_{spec.name}")
    absent = sub.isNull() | (kind == "NULL")
    t = spec.type
    nullable = isinstance(t, list) and "null" in t
    if isinstance(t, list):
        inner = [x for x in t if x != "null"]
        t = inner[0] if len(inner) == 1 else inner
    if isinstance(t, dict) and t.get("logicalType") == "timestamp-millis":
        value = F.timestamp_millis(F.try_variant_get(sub, "$", "bigint"))
        ok = _is_integral(kind, sub) & value.isNotNull()
    elif isinstance(t, dict) and t.get("logicalType") == "decimal":
        value = F.try_variant_get(sub, "$", f"decimal({t['precision']},{t.get('scale', 0)})")
        ok = _is_number(kind) & value.isNotNull()
    elif isinstance(t, dict) and t.get("type") == "enum":
        value = F.try_variant_get(sub, "$", "string")
        ok = (kind == "STRING") & value.isin(*t["symbols"])
    elif t == "string":
        value = F.try_variant_get(sub, "$", "string")
        ok = kind == "STRING"
    elif t in ("int", "long"):
        value = F.try_variant_get(sub, "$", "int" if t == "int" else "bigint")
        ok = _is_integral(kind, sub) & value.isNotNull()
    elif t in ("double", "float"):
        value = F.try_variant_get(sub, "$", t)
        ok = _is_number(kind) & value.isNotNull()
    elif t == "boolean":
        value = F.try_variant_get(sub, "$", "boolean")
        ok = kind == "BOOLEAN"
    else:
        raise ValueError(f"unsupported field type {spec.type!r}")
    if nullable:
        return F.when(absent, F.lit(None)).otherwise(value), absent | F.coalesce(ok, F.lit(False))
    if spec.has_default:
        return F.when(absent, F.lit(spec.default)).otherwise(value), absent | F.coalesce(ok, F.lit(False))
    return value, F.coalesce(ok & ~absent, F.lit(False))


def resolve(writer: list[FieldSpec], reader: list[FieldSpec], rename: dict[str, str]) -> Column:
    """A struct in the reader's shape, plus ``_valid``, from a record written with ``writer``.

    Fields match by name; writer-only fields are dropped; reader-only fields
    take the reader's default.
    """
    written = {f.name: f for f in writer}
    cols, valid = [], F.lit(True)
    for f in reader:
        out = rename.get(f.name, f.name)
        if f.name in written:
            value, ok = decode_field(written[f.name])
            valid = valid & ok
        else:
            value = F.lit(f.default)
        cols.append(value.alias(out))
    return F.struct(*cols, valid.alias("_valid"))


def registry_versions(registry: DataFrame, subject: str) -> dict[int, list[FieldSpec]]:
    """Writer schemas of ``subject`` by schema id (the registry is a small metadata table)."""
    rows = registry.where(F.col("subject") == subject).select("schema_id", "definition").collect()
    return {int(r.schema_id): parse_definition(r.definition) for r in rows}


def decode_versioned(df: DataFrame, registry: DataFrame, subject: str, reader_version: int,
                     rename: dict[str, str], keep: list[str]) -> DataFrame:
    """Decode every message with its writer schema and resolve it to the reader version.

    Adds the reader fields (renamed) and ``_valid``: false for an unknown or
    null schema id, a payload that is not a valid record of its schema, or a
    value outside an enum.
    """
    versions = registry_versions(registry, subject)
    by_version = registry.where(F.col("subject") == subject).select("schema_id", "version").collect()
    id_of_version = {int(r.version): int(r.schema_id) for r in by_version}
    reader = versions[id_of_version[reader_version]]
    names = sorted({f.name for fields in versions.values() for f in fields})
    d = field_columns(df, "payload", names)
    decoded = None
    for sid, writer in sorted(versions.items()):
        branch = resolve(writer, reader, rename)
        decoded = (F.when(F.col("schema_id") == sid, branch) if decoded is None
                   else decoded.when(F.col("schema_id") == sid, branch))
    d = d.select(*keep, decoded.alias("_rec"), "_obj")
    fields = [rename.get(f.name, f.name) for f in reader]
    return d.select(
        *keep, *[F.col(f"_rec.{f}").alias(f) for f in fields],
        F.coalesce(F.col("_rec._valid") & F.col("_obj"), F.lit(False)).alias("_valid"),
    )


def register_schema(spark: SparkSession, registry: DataFrame, subject: str, definition: str) -> tuple[int, DataFrame]:
    """Look up ``definition`` under ``subject``; register it when new.

    Returns the schema id and the registry rows to add (empty when the schema
    is already registered). New ids are one more than the largest id; the
    version is one more than the subject's latest.
    """
    canon = json.dumps(json.loads(definition), sort_keys=True)
    rows = registry.select("schema_id", "subject", "version", "definition").collect()
    for r in rows:
        if r.subject == subject and json.dumps(json.loads(r.definition), sort_keys=True) == canon:
            return int(r.schema_id), registry.where(F.lit(False))
    new_id = max([int(r.schema_id) for r in rows], default=0) + 1
    version = max([int(r.version) for r in rows if r.subject == subject], default=0) + 1
    added = spark.createDataFrame(
        [(new_id, subject, version, definition)],
        StructType([StructField("schema_id", registry.schema["schema_id"].dataType),
                     StructField("subject", registry.schema["subject"].dataType),
                     StructField("version", registry.schema["version"].dataType),
                     StructField("definition", registry.schema["definition"].dataType)]),
    ).withColumn("registered_at", F.current_timestamp())
    return new_id, added
