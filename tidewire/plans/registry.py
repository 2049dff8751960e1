"""Jobs over the schema registry table (``registry_schemas``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.messages import distinct_values
from tidewire.operators.registry import (
    current_schemas,
    field_order_changes,
    registry_record_json,
    resolve_subject,
    schema_check,
)
from tidewire.functions.text import decode_utf8
from tidewire.plans.topics import capture
from tidewire.sources.tables import read_table

REGISTRY = "registry_schemas"


def registry_latest_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's current schema: greatest non-deleted version, its id and text."""
    return current_schemas(read_table(spark, tables_dir, REGISTRY))


REGISTRY_LATEST_SCHEMA_SQL = """
SELECT subject, max(version) AS version, arg_max(id, version) AS id, arg_max(schema, version) AS schema
FROM registry_schemas WHERE NOT deleted GROUP BY subject
"""


def registry_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each subject's current schema: can the registry job use it, and if not, why."""
    return schema_check(read_table(spark, tables_dir, REGISTRY))


def wrap_registry_record(spark: SparkSession, tables_dir: str, in_topic: str = "chat-lines",
                         subject: str = "chat-lines-out-value", label: str = "j") -> DataFrame:
    """Each message of ``in_topic`` conformed to the subject's current schema,
    shown as one-line JSON.  The schema is resolved and checked up front."""
    schema = resolve_subject(read_table(spark, tables_dir, REGISTRY), subject)
    msgs = distinct_values(capture(spark, tables_dir, in_topic))
    text = decode_utf8("value")
    return msgs.select(F.col("partition").alias("src_partition"),
                       F.col("offset").alias("src_offset"),
                       registry_record_json(schema, text, label).alias("record"))


# A JSON type's primitive name: "string", or the "type" of {"type": "string"}.
_TYPE_NAME_SQL = ("CASE json_type({t}) WHEN 'VARCHAR' THEN ({t})->>'$' "
                  "WHEN 'OBJECT' THEN ({t})->>'type' END")
_BRANCHES_SQL = ("CASE WHEN json_type({t}) = 'ARRAY' THEN list_transform(from_json({t}, '[\"JSON\"]'), "
                 "lambda b: " + _TYPE_NAME_SQL.format(t="b") + ") END")


def _string_like_sql(t: str) -> str:
    br = _BRANCHES_SQL.format(t=t)
    return (f"coalesce({_TYPE_NAME_SQL.format(t=t)} = 'string' OR (len({br}) > 0 "
            f"AND list_bool_and(list_transform({br}, lambda x: x IN ('null', 'string'))) "
            f"AND list_contains({br}, 'string')), false)")


REGISTRY_SCHEMA_CHECK_SQL = f"""
WITH cur AS (
  SELECT subject, max(version) AS version, arg_max(id, version) AS id,
         TRY_CAST(arg_max(schema, version) AS JSON) AS j
  FROM registry_schemas WHERE NOT deleted GROUP BY subject),
parsed AS (
  SELECT subject, version, id,
         coalesce(json_type(j) = 'OBJECT' AND j->>'type' = 'record'
                  AND json_type(j->'fields') = 'ARRAY', false) AS is_record,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'fields') = 'ARRAY'
              THEN from_json(j->'fields', '[{{"name": "VARCHAR", "type": "JSON"}}]') END AS fields
  FROM cur),
typed AS (
  SELECT *, list_filter(fields, lambda f: f.name = 'Name')[1].type AS name_type,
            list_filter(fields, lambda f: f.name = 'Job')[1].type AS job_type,
            len(list_filter(fields, lambda f: f.name NOT IN ('Name', 'Job') AND NOT coalesce(
                list_contains({_BRANCHES_SQL.format(t="f.type")}, 'null'), false))) AS required_others
  FROM parsed),
reasons AS (
  SELECT subject, version, id,
         CASE WHEN NOT is_record THEN 'not_a_record'
              WHEN NOT list_contains(list_transform(fields, lambda f: f.name), 'Name') THEN 'no_Name'
              WHEN NOT list_contains(list_transform(fields, lambda f: f.name), 'Job') THEN 'no_Job'
              WHEN NOT {_string_like_sql("name_type")} THEN 'Name_not_string'
              WHEN NOT {_string_like_sql("job_type")} THEN 'Job_not_string'
              WHEN required_others > 0 THEN 'required_field' END AS reason
  FROM typed)
SELECT subject, version, id, reason IS NULL AS usable, reason FROM reasons
"""


def registry_field_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject version: where Name and Job sit, and whether they moved
    since the previous version (a silent swap for producers on the old layout)."""
    return field_order_changes(read_table(spark, tables_dir, REGISTRY))


REGISTRY_FIELD_ORDER_CHANGES_SQL = """
WITH live AS (SELECT DISTINCT subject, version, id, schema FROM registry_schemas WHERE NOT deleted),
named AS (
  SELECT subject, version, id,
         CASE WHEN json_type(TRY_CAST(schema AS JSON)) = 'OBJECT'
              AND json_type(TRY_CAST(schema AS JSON)->'fields') = 'ARRAY'
              THEN list_transform(from_json(TRY_CAST(schema AS JSON)->'fields', '[{"name": "VARCHAR"}]'),
                                  lambda f: f.name) END AS names
  FROM live),
placed AS (
  SELECT subject, version, id,
         CAST(nullif(list_position(names, 'Name'), 0) AS INTEGER) AS name_pos,
         CAST(nullif(list_position(names, 'Job'), 0) AS INTEGER) AS job_pos
  FROM named)
SELECT *, prev_version IS NOT NULL AND (name_pos IS DISTINCT FROM prev_name_pos
                                       OR job_pos IS DISTINCT FROM prev_job_pos) AS moved
FROM (SELECT *, lag(version) OVER w AS prev_version, lag(name_pos) OVER w AS prev_name_pos,
             lag(job_pos) OVER w AS prev_job_pos
      FROM placed WINDOW w AS (PARTITION BY subject ORDER BY version))
"""
