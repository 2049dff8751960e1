"""Schema registry lookups and registry-conformed records.

The registry is a table of (subject, version, id, schema, deleted).  A
subject's current schema is its non-deleted row with the greatest version; the
id is never used to order versions.  The registry job fills two fields of that
schema, ``Name`` (the message text) and ``Job`` (a label), and leaves every
other field null, so a schema is usable only when:

* it is a record;
* it has fields ``Name`` and ``Job`` (exact case) whose type is string or a
  union of only null and string;
* every other field's type is a union containing null (a default does not
  help: defaults are not applied).

The check is a Spark expression over the schema text, so the same rule serves
the per-subject report and the job's pre-start validation.  The job resolves
its subject once, on the driver, before it starts; the field list of that one
schema then becomes constant parts of the encoding expression.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.avro import (
    avro_long_literal,
    avro_string,
    avro_string_literal,
    require_non_null,
)
from tidewire.functions.json import json_string, record_json

_RECORD_SHAPE = "struct<type:string, fields:array<struct<name:string, type:string>>>"


class SchemaError(ValueError):
    """The subject is unknown, or its current schema is unusable."""


def current_schemas(registry: DataFrame) -> DataFrame:
    """One row per subject with a non-deleted version: its greatest such
    version with that row's id and schema text."""
    live = registry.filter(~F.col("deleted"))
    return (live.groupBy("subject")
            .agg(F.max_by(F.struct("version", "id", "schema"), F.col("version")).alias("cur"))
            .select("subject", "cur.version", "cur.id", "cur.schema"))


def _type_name(t: Column) -> Column:
    """Primitive name of a type given as JSON text: 'string', or the
    ``type`` of an object form such as {"type": "string"}."""
    return F.when(F.ltrim(t).startswith("{"), F.get_json_object(t, "$.type")).otherwise(t)


def _branches(t: Column) -> Column:
    """Branch type names of a union given as JSON text; null if not a union."""
    return F.when(
        F.ltrim(t).startswith("["),
        F.transform(F.from_json(t, "array<string>"), _type_name))


def _string_like(f: Column) -> Column:
    """A normalised field's type is string or a union of only null and string."""
    branches = f["branches"]
    union_ok = (F.size(branches) > 0) \
        & F.forall(branches, lambda b: b.isin("null", "string")) \
        & F.exists(branches, lambda b: b == "string")
    return F.coalesce((f["tname"] == "string") | union_ok, F.lit(False))


def _nullable_union(f: Column) -> Column:
    return F.coalesce(F.exists(f["branches"], lambda b: b == "null"), F.lit(False))


def with_unfit_reason(df: DataFrame, schema: str = "schema", out: str = "reason") -> DataFrame:
    """``df`` plus ``out``: why the registry job cannot use the schema in
    column ``schema`` (JSON text), or null.

    The first that applies of: not_a_record, no_Name, no_Job,
    Name_not_string, Job_not_string, required_field.  The schema is parsed
    once and its fields normalised once (name, type name, union branches);
    the checks then read that list.
    """
    text = F.col(schema)
    parsed = df.withColumn("_parsed", F.from_json(text, _RECORD_SHAPE))
    normal = parsed.withColumn("_fields", F.transform(
        F.col("_parsed.fields"),
        lambda f: F.struct(f["name"].alias("name"), _type_name(f["type"]).alias("tname"),
                           _branches(f["type"]).alias("branches"))))
    fields = F.col("_fields")
    is_record = F.coalesce(F.ltrim(text).startswith("{") & (F.col("_parsed.type") == "record")
                           & fields.isNotNull(), F.lit(False))

    def field(name: str) -> Column:
        return F.element_at(F.filter(fields, lambda f: f["name"] == name), 1)

    def has(name: str) -> Column:
        return F.exists(fields, lambda f: f["name"] == name)

    required_other = F.exists(
        fields, lambda f: ~f["name"].isin("Name", "Job") & ~_nullable_union(f))
    reason = (F.when(~is_record, "not_a_record")
              .when(~has("Name"), "no_Name")
              .when(~has("Job"), "no_Job")
              .when(~_string_like(field("Name")), "Name_not_string")
              .when(~_string_like(field("Job")), "Job_not_string")
              .when(required_other, "required_field"))
    return normal.withColumn(out, reason).drop("_parsed", "_fields")


def schema_check(registry: DataFrame) -> DataFrame:
    """Per subject: current version and id, whether the job can use it, and why not."""
    checked = with_unfit_reason(current_schemas(registry))
    return checked.select("subject", "version", "id", F.col("reason").isNull().alias("usable"),
                          "reason")


def field_position(schema: Column, name: str) -> Column:
    """1-based position of a field in a record schema given as JSON text; null when absent."""
    names = F.transform(F.from_json(schema, _RECORD_SHAPE)["fields"], lambda f: f["name"])
    pos = F.array_position(names, name).cast("int")
    return F.when(pos > 0, pos)


def field_order_changes(registry: DataFrame) -> DataFrame:
    """Per subject and non-deleted version: the positions of Name and Job
    (1-based, null when absent) and whether either moved since the
    subject's previous non-deleted version.

    Avro writes fields by position, so a producer still using the older
    layout would put the text where a reader expects the label.  Versions
    are ordered by number, never by id.
    """
    live = registry.filter(~F.col("deleted")).select("subject", "version", "id", "schema").distinct()
    placed = live.select("subject", "version", "id", field_position(F.col("schema"), "Name").alias("name_pos"),
                         field_position(F.col("schema"), "Job").alias("job_pos"))
    prev = Window.partitionBy("subject").orderBy("version")
    return (placed
            .withColumn("prev_version", F.lag("version").over(prev))
            .withColumn("prev_name_pos", F.lag("name_pos").over(prev))
            .withColumn("prev_job_pos", F.lag("job_pos").over(prev))
            .withColumn("moved", F.col("prev_version").isNotNull()
                        & (~F.col("name_pos").eqNullSafe(F.col("prev_name_pos"))
                           | ~F.col("job_pos").eqNullSafe(F.col("prev_job_pos")))))


@dataclass(frozen=True)
class FieldSpec:
    """One record field: its name and, for unions, where null and string sit."""
    name: str
    null_index: int | None    # branch index of null; None when not a union
    string_index: int | None  # branch index of string; None for a plain string or no string

    @property
    def is_union(self) -> bool:
        return self.null_index is not None or self.string_index is not None


@dataclass(frozen=True)
class RegistrySchema:
    """A subject's current schema, resolved and checked."""
    subject: str
    version: int
    id: int
    schema: str
    fields: tuple[FieldSpec, ...]

    @property
    def holds_null(self) -> bool:
        """Whether a message without a value fits the record."""
        return next(f for f in self.fields if f.name == "Name").null_index is not None


def _type_name_py(t) -> str | None:
    if isinstance(t, str):
        return t
    if isinstance(t, dict):
        inner = t.get("type")
        return inner if isinstance(inner, str) else None
    return None


def _field_spec(field: dict) -> FieldSpec:
    t = field.get("type")
    if isinstance(t, list):
        names = [_type_name_py(b) for b in t]
        return FieldSpec(field["name"],
                         names.index("null") if "null" in names else None,
                         names.index("string") if "string" in names else None)
    return FieldSpec(field["name"], None, None)


def _registry_schema(row) -> RegistrySchema:
    fields = tuple(_field_spec(f) for f in json.loads(row["schema"])["fields"])
    return RegistrySchema(row["subject"], row["version"], row["id"], row["schema"], fields)


def resolve_subject(registry: DataFrame, subject: str) -> RegistrySchema:
    """The current schema of ``subject``, or :class:`SchemaError`.

    Runs one small job over the registry table and brings back a single row.
    """
    cur = current_schemas(registry.filter(F.col("subject") == F.lit(subject)))
    rows = with_unfit_reason(cur).select("subject", "version", "id", "schema", "reason").take(2)
    if not rows:
        raise SchemaError(f"no current schema for subject {subject!r}")
    row = rows[0]
    if row["reason"] is not None:
        raise SchemaError(f"subject {subject!r} version {row['version']} is unusable: {row['reason']}")
    return _registry_schema(row)


def first_versions(history: DataFrame) -> list[RegistrySchema]:
    """The first version of every subject whose first version is usable, deleted ones included."""
    first = history.groupBy("subject").agg(F.min_by(F.struct("version", "id", "schema"), "version").alias("v"))
    return [_registry_schema(r) for r in with_unfit_reason(first.select("subject", "v.*")).filter("reason is null").collect()]


def usable_versions(registry: DataFrame) -> list[RegistrySchema]:
    """Every usable version of every subject, deleted ones included, in ascending order."""
    rows = with_unfit_reason(registry.select("subject", "version", "id", "schema").distinct()).filter("reason is null")
    return [_registry_schema(r) for r in rows.orderBy("subject", "version").collect()]


def _string_field_datum(spec: FieldSpec, text: Column) -> Column:
    if not spec.is_union:
        return require_non_null(text, avro_string(text), f"null in a required field: {spec.name}")
    null_branch = F.lit(avro_long_literal(spec.null_index)) if spec.null_index is not None \
        else F.raise_error(F.lit(f"null in a required field: {spec.name}")).cast("binary")
    return F.when(text.isNull(), null_branch).otherwise(
        F.concat(F.lit(avro_long_literal(spec.string_index)), avro_string(text)))


def _label_datum(spec: FieldSpec, label: str) -> Column:
    encoded = avro_string_literal(label)
    if spec.is_union:
        encoded = avro_long_literal(spec.string_index) + encoded
    return F.lit(encoded)


def registry_datum(schema: RegistrySchema, text: Column, label: str) -> Column:
    """Avro datum of the record in ``schema``: Name = text, Job = label,
    every other field null (its null branch)."""
    parts = []
    for spec in schema.fields:
        if spec.name == "Name":
            parts.append(_string_field_datum(spec, text))
        elif spec.name == "Job":
            parts.append(_label_datum(spec, label))
        else:
            parts.append(F.lit(avro_long_literal(spec.null_index)))
    return F.concat(*parts)


def registry_record_json(schema: RegistrySchema, text: Column, label: str) -> Column:
    """The conformed record as one-line JSON text, fields in schema order."""
    rendered = []
    for spec in schema.fields:
        if spec.name == "Name":
            value = json_string(text)
            if not spec.is_union or spec.null_index is None:
                value = F.when(text.isNull(), F.raise_error(
                    F.lit("null in a required field: Name"))).otherwise(value)
            rendered.append((spec.name, value))
        elif spec.name == "Job":
            rendered.append((spec.name, json_string(F.lit(label))))
        else:
            rendered.append((spec.name, F.lit("null")))
    return record_json(rendered)
