"""Jobs over the operations tables: submitted runs, offset commits and the
delivery log, cross-checked against the capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.json import json_string, record_json
from tidewire.functions.text import decode_utf8
from tidewire.operators import delivery, offsets
from tidewire.operators.messages import message_keys, message_texts
from tidewire.operators.progress import DeliveryProgress
from tidewire.operators.settings import (
    ENTRY_DEFAULTS,
    NO_VALUE,
    REGISTRY_SUBJECT,
    parse_args,
    setting,
)
from tidewire.operators.settings import run_settings as resolve_settings
from tidewire.plans import sql_text as S
from tidewire.plans.topics import capture
from tidewire.session import new_work_dir
from tidewire.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_log")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs published more than once to the same output topic."""
    return delivery.duplicate_deliveries(_log(spark, tables_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT out_topic, src_topic, src_partition, src_offset, count(*) AS acks,
       count(DISTINCT run_id) AS runs, min(acked_at) AS first_acked_at, max(acked_at) AS last_acked_at
FROM (SELECT DISTINCT * FROM delivery_log) GROUP BY ALL HAVING count(*) >= 2
"""


def first_delivery_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once view of the delivery log: the first acknowledgement per
    input message and output topic."""
    return delivery.first_deliveries(_log(spark, tables_dir))


FIRST_DELIVERY_VIEW_SQL = """
SELECT out_topic, src_topic, src_partition, src_offset, run_id, out_partition, out_offset, acked_at
FROM (SELECT *, row_number() OVER (PARTITION BY out_topic, src_topic, src_partition, src_offset
                                   ORDER BY acked_at, out_partition, out_offset) AS rn
      FROM (SELECT DISTINCT * FROM delivery_log)) WHERE rn = 1
"""


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages no run acknowledged inside an output's span."""
    msgs = message_keys(capture(spark, tables_dir), ["timestamp"])
    return delivery.lost_messages(_log(spark, tables_dir), msgs)


LOST_MESSAGES_SQL = """
WITH spans AS (SELECT out_topic, src_topic, src_partition, min(src_offset) AS lo, max(src_offset) AS hi
               FROM delivery_log GROUP BY ALL),
     msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
SELECT s.out_topic, s.src_topic, s.src_partition, m."offset" AS src_offset, m."timestamp"
FROM spans s JOIN msgs m ON m.topic = s.src_topic AND m."partition" = s.src_partition
     AND m."offset" BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM delivery_log d WHERE d.out_topic = s.out_topic
                  AND d.src_topic = s.src_topic AND d.src_partition = s.src_partition
                  AND d.src_offset = m."offset")
"""


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: messages in range delivered once, repeatedly or never."""
    return delivery.delivery_audit(_log(spark, tables_dir), message_keys(capture(spark, tables_dir)))


DELIVERY_AUDIT_SQL = """
WITH log AS (SELECT DISTINCT * FROM delivery_log),
     msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
     ranges AS (SELECT run_id, src_topic, src_partition, min(src_offset) lo, max(src_offset) hi
                FROM log GROUP BY ALL),
     expected AS (SELECT r.run_id, m.topic, m."partition", m."offset"
                  FROM ranges r JOIN msgs m ON m.topic = r.src_topic AND m."partition" = r.src_partition
                  AND m."offset" BETWEEN r.lo AND r.hi),
     acks AS (SELECT l.run_id, l.src_topic, l.src_partition, l.src_offset, count(*) AS n
              FROM log l JOIN msgs m ON m.topic = l.src_topic AND m."partition" = l.src_partition
              AND m."offset" = l.src_offset GROUP BY ALL),
     per AS (SELECT e.run_id, coalesce(a.n, 0) AS n FROM expected e LEFT JOIN acks a
             ON a.run_id = e.run_id AND a.src_topic = e.topic AND a.src_partition = e."partition"
             AND a.src_offset = e."offset")
SELECT r.run_id, count(p.run_id) AS expected,
       CAST(coalesce(sum(CASE WHEN p.n = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS once,
       CAST(coalesce(sum(CASE WHEN p.n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated,
       CAST(coalesce(sum(CASE WHEN p.n = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(CASE WHEN p.n >= 1 THEN p.n - 1 ELSE 0 END), 0) AS BIGINT) AS extra_acks
FROM (SELECT DISTINCT run_id FROM log) r LEFT JOIN per p ON p.run_id = r.run_id
GROUP BY r.run_id
"""


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and input partition: where a restart of that run resumes."""
    return offsets.resume_positions(_commits(spark, tables_dir))


RESUME_POSITIONS_SQL = """
SELECT run_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
       max(committed_at) AS committed_at
FROM offset_commits GROUP BY ALL
"""


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stopped run and partition: the resume position and what a restart re-reads."""
    return offsets.resume_after_stop(read_table(spark, tables_dir, "job_runs"),
                                     _commits(spark, tables_dir),
                                     message_keys(capture(spark, tables_dir)))


RESUME_AFTER_STOP_SQL = """
WITH pos AS (SELECT run_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS resume_offset
             FROM offset_commits GROUP BY ALL),
     msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT p.run_id, r.end_state, p.topic, p."partition", p.resume_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = p.topic AND m."partition" = p."partition"
        AND m."offset" >= p.resume_offset) AS pending
FROM pos p JOIN job_runs r ON r.run_id = p.run_id WHERE r.end_state IN ('FAILED', 'CANCELED')
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured partition: how far the latest committed position trails its end."""
    return offsets.consumer_lag(message_keys(capture(spark, tables_dir)), _commits(spark, tables_dir))


CONSUMER_LAG_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
     ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM msgs GROUP BY ALL),
     latest AS (SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
                FROM offset_commits GROUP BY ALL)
SELECT e.topic, e."partition", e.end_offset, l.committed_offset, e.end_offset - l.committed_offset AS lag,
       (SELECT count(*) FROM msgs m WHERE m.topic = e.topic AND m."partition" = e."partition"
        AND (l.committed_offset IS NULL OR m."offset" >= l.committed_offset)) AS pending
FROM ends e LEFT JOIN latest l ON l.topic = e.topic AND l."partition" = e."partition"
"""


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a partition's position backwards."""
    return offsets.commit_regressions(_commits(spark, tables_dir))


COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT run_id, topic, "partition", next_offset, committed_at FROM offset_commits)
SELECT *, previous_max - next_offset AS rewound FROM (
  SELECT run_id, topic, "partition", next_offset, committed_at,
         (SELECT max(p.next_offset) FROM c p WHERE p.topic = c.topic AND p."partition" = c."partition"
          AND p.committed_at < c.committed_at) AS previous_max
  FROM c) WHERE next_offset < previous_max
"""


REGISTRY_JOB_NAME = "ConfluentAvroPubSubJob"


def run_settings(spark: SparkSession, tables_dir: str,
                 registry_job_name: str = REGISTRY_JOB_NAME) -> DataFrame:
    """Effective settings of every submitted run."""
    return resolve_settings(read_table(spark, tables_dir, "job_runs"), registry_job_name)


def _run_settings_sql() -> str:
    """The argument rules as a recursive fold over each run's arguments."""
    number = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
    is_value = f"(NOT starts_with(tok, '-') OR regexp_full_match(tok, '{number}'))"
    key = "regexp_replace(tok, '^--?', '')"

    def setting(name: str, default: str | None) -> str:
        d = "NULL" if default is None else S.sql_quote(default)
        hits = f"list_filter(pairs, lambda p: p.k = '{name}')"
        return f"CASE WHEN len({hits}) > 0 THEN {hits}[-1].v ELSE {d} END"

    def per_entry(values: dict[str, str]) -> str:
        return "CASE entry " + " ".join(f"WHEN '{e}' THEN {v}" for e, v in values.items()) + " END"

    def topic_setting(name: str, index: int) -> str:
        return per_entry({e: setting(name, d[index]) for e, d in ENTRY_DEFAULTS.items()})

    job_name = per_entry({
        "ModifyKafkaMessageJob": setting("jobName", ENTRY_DEFAULTS["ModifyKafkaMessageJob"][3]),
        "PublishJsonJob": setting("jobName", ENTRY_DEFAULTS["PublishJsonJob"][3]),
        "PublishGenericAvroJob": S.sql_quote(ENTRY_DEFAULTS["PublishGenericAvroJob"][3]),
        "ConfluentAvroPubSubJob": S.sql_quote(REGISTRY_JOB_NAME)})
    return f"""
WITH RECURSIVE runs AS (SELECT run_id, entry, coalesce(args, []::VARCHAR[]) AS args FROM job_runs),
fold(run_id, i, pending, pairs) AS (
  SELECT run_id, 0, NULL::VARCHAR, []::STRUCT(k VARCHAR, v VARCHAR)[] FROM runs
  UNION ALL
  SELECT run_id, i + 1,
         CASE WHEN pending IS NOT NULL AND {is_value} THEN NULL
              WHEN starts_with(tok, '-') AND length({key}) > 0 THEN {key} END,
         CASE WHEN pending IS NOT NULL AND {is_value} THEN list_append(pairs, {{'k': pending, 'v': tok}})
              WHEN pending IS NOT NULL THEN list_append(pairs, {{'k': pending, 'v': NULL::VARCHAR}})
              ELSE pairs END
  FROM (SELECT f.run_id, f.i, f.pending, f.pairs, r.args[f.i + 1] AS tok
        FROM fold f JOIN runs r ON r.run_id = f.run_id WHERE f.i < len(r.args))),
parsed AS (
  SELECT r.run_id, r.entry,
         CASE WHEN f.pending IS NOT NULL THEN list_append(f.pairs, {{'k': f.pending, 'v': NULL::VARCHAR}})
              ELSE f.pairs END AS pairs
  FROM fold f JOIN runs r ON r.run_id = f.run_id AND f.i = len(r.args)),
resolved AS (
  SELECT run_id, entry, {topic_setting("inputTopic", 0)} AS input_topic,
         {topic_setting("outputTopic", 1)} AS output_topic, {topic_setting("broker", 2)} AS broker,
         {job_name} AS job_name
  FROM parsed)
SELECT run_id, entry, input_topic, output_topic, broker, job_name,
       CASE WHEN entry = 'ModifyKafkaMessageJob' THEN NULL ELSE job_name END AS label,
       CASE WHEN entry = 'ConfluentAvroPubSubJob' THEN {S.sql_quote(REGISTRY_SUBJECT)} END AS subject
FROM resolved
"""


RUN_SETTINGS_SQL = _run_settings_sql()


def json_republish_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each JSON run published: its acknowledged messages rendered with
    the run's own job-name label."""
    runs = read_table(spark, tables_dir, "job_runs").filter(F.col("entry") == "PublishJsonJob")
    labels = runs.select("run_id", F.coalesce(setting(parse_args(F.col("args")), "jobName", "PublishJsonJob"),
                                              F.lit(NO_VALUE)).alias("label"))
    acks = delivery.acknowledgements(_log(spark, tables_dir))
    published = (acks.join(labels, "run_id")
                 .select("run_id", "label", "src_topic", "src_partition", "src_offset").distinct())
    texts = message_texts(capture(spark, tables_dir))
    joined = published.join(texts, ["src_topic", "src_partition", "src_offset"])
    value = record_json([("Name", json_string("text")), ("Job", json_string("label"))])
    return joined.select("run_id", "src_topic", "src_partition", "src_offset", value.alias("value"))


JSON_REPUBLISH_BY_RUN_SQL = f"""
WITH named AS (
       SELECT run_id, list_has_any(args, ['--jobName', '-jobName']) AS given,
              args[list_filter(range(1, len(args) + 1),
                               lambda i: args[i] IN ('--jobName', '-jobName'))[-1] + 1] AS nxt
       FROM job_runs WHERE entry = 'PublishJsonJob'),
     runs AS (
       SELECT run_id, CASE WHEN nxt IS NOT NULL AND (NOT starts_with(nxt, '-')
                               OR regexp_full_match(nxt, '[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)?'))
                           THEN nxt WHEN given THEN '{NO_VALUE}' ELSE 'PublishJsonJob' END AS label
       FROM named),
     pub AS (SELECT DISTINCT d.run_id, d.src_topic, d.src_partition, d.src_offset
             FROM delivery_log d JOIN runs r ON r.run_id = d.run_id),
     msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages)
SELECT p.run_id, p.src_topic, p.src_partition, p.src_offset,
       '{{"Name": ' || {S.json_string(S.utf8_text('m.value'))} || ', "Job": ' || {S.json_string('r.label')} || '}}' AS value
FROM pub p JOIN runs r ON r.run_id = p.run_id
JOIN msgs m ON m.topic = p.src_topic AND m."partition" = p.src_partition AND m."offset" = p.src_offset
"""


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and output topic: approximate quantiles of the time from a
    message's timestamp to its first acknowledgement."""
    msgs = message_keys(capture(spark, tables_dir), ["timestamp"])
    return delivery.delivery_latency(_log(spark, tables_dir), msgs)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submitted run: state, duration and deliveries."""
    return delivery.run_summary(read_table(spark, tables_dir, "job_runs"), _log(spark, tables_dir))


RUN_SUMMARY_SQL = """
WITH log AS (SELECT DISTINCT * FROM delivery_log),
     per AS (SELECT run_id, count(*) AS acks,
                    count(DISTINCT (out_topic, src_topic, src_partition, src_offset)) AS delivered,
                    min(acked_at) AS first_acked_at, max(acked_at) AS last_acked_at
             FROM log GROUP BY run_id)
SELECT r.run_id, r.entry, r.end_state, r.submitted_at, r.ended_at,
       (epoch_us(r.ended_at) - epoch_us(r.submitted_at)) / 1000000.0 AS duration_s,
       coalesce(p.acks, 0) AS acks, coalesce(p.delivered, 0) AS delivered,
       p.first_acked_at, p.last_acked_at
FROM job_runs r LEFT JOIN per p ON p.run_id = r.run_id
"""


def restart_redeliveries(spark: SparkSession, tables_dir: str,
                         registry_job_name: str = REGISTRY_JOB_NAME) -> DataFrame:
    """Per restarted run: messages it delivered again that its predecessor
    on the same input topic had already delivered to the same output topic."""
    runs = read_table(spark, tables_dir, "job_runs")
    return delivery.restart_redeliveries(resolve_settings(runs, registry_job_name), runs,
                                         _log(spark, tables_dir))


RESTART_REDELIVERIES_SQL = f"""
WITH settings AS ({RUN_SETTINGS_SQL}),
chained AS (
  SELECT * FROM (
    SELECT s.run_id, lag(s.run_id) OVER w AS previous_run_id,
           lag(r.end_state) OVER w AS previous_end_state
    FROM settings s JOIN job_runs r ON r.run_id = s.run_id
    WINDOW w AS (PARTITION BY s.entry, s.input_topic ORDER BY r.submitted_at, s.run_id))
  WHERE previous_run_id IS NOT NULL),
delivered AS (SELECT DISTINCT run_id, out_topic, src_topic, src_partition, src_offset FROM delivery_log)
SELECT c.run_id, c.previous_run_id, c.previous_end_state,
       (SELECT count(*) FROM delivered d WHERE d.run_id = c.run_id) AS delivered,
       (SELECT count(*) FROM delivered d JOIN delivered p
          ON p.run_id = c.previous_run_id AND p.out_topic = d.out_topic AND p.src_topic = d.src_topic
         AND p.src_partition = d.src_partition AND p.src_offset = d.src_offset
        WHERE d.run_id = c.run_id) AS redelivered
FROM chained c
"""


def output_trace_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published message with the key, trace id and time of its input,
    which the jobs don't publish.  Inputs missing from the capture give nulls."""
    trace = F.try_element_at(F.filter("headers", lambda h: h["key"] == "trace-id"), F.lit(-1))["value"]
    inputs = capture(spark, tables_dir).select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), F.hex("key").alias("key_hex"),
        decode_utf8(trace).alias("trace_id"), F.col("timestamp").alias("src_timestamp")).distinct()
    source = ["src_topic", "src_partition", "src_offset"]
    outputs = (read_table(spark, tables_dir, "delivery_log")
               .select("out_topic", "out_partition", "out_offset", *source).distinct())
    return outputs.join(inputs, source, "left").select(
        "out_topic", "out_partition", "out_offset", *source, "key_hex", "trace_id", "src_timestamp")


OUTPUT_TRACE_INDEX_SQL = f"""
SELECT DISTINCT out_topic, out_partition, out_offset, src_topic, src_partition, src_offset,
       hex(key) AS key_hex, {S.utf8_text("list_filter(headers, lambda h: h.key = 'trace-id')[-1].value")} AS trace_id,
       "timestamp" AS src_timestamp
FROM delivery_log LEFT JOIN topic_messages
  ON topic = src_topic AND "partition" = src_partition AND "offset" = src_offset
"""


def restore_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages in the order of their keys, which keyless output loses, and those
    that a newer message of their key overtook."""
    keyed = capture(spark, tables_dir).filter(F.col("key").isNotNull()).select("topic", "partition", "offset", "key").distinct()
    return delivery.key_order(_log(spark, tables_dir), keyed)


RESTORE_KEY_ORDER_SQL = """
WITH firsts AS (SELECT out_topic, src_topic, src_partition, src_offset, min(acked_at) AS first_acked_at
                FROM delivery_log GROUP BY ALL),
     keyed AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages WHERE key IS NOT NULL)
SELECT out_topic, src_topic, src_partition, src_offset, hex(key) AS key_hex, row_number() OVER w AS seq, first_acked_at,
       coalesce(min(first_acked_at) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_acked_at, false) AS overtaken
FROM firsts JOIN keyed ON topic = src_topic AND "partition" = src_partition AND "offset" = src_offset
WINDOW w AS (PARTITION BY out_topic, src_topic, src_partition, key ORDER BY src_offset)
"""


def delivery_progress(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per output topic and UTC day: what it holds of its input and how many holes remain.

    The log is laid out by day once; each day is then added to the store by itself, as a daily
    job would do.
    """
    root = store or new_work_dir(spark, "delivery_progress")
    log = _log(spark, tables_dir).withColumn("day", F.date_from_unix_date(
        F.floor(F.unix_micros("acked_at") / 86_400_000_000).cast("int")))
    log.write.partitionBy("day").parquet(f"{root}/log")
    log = spark.read.schema(log.schema).parquet(f"{root}/log")
    progress = DeliveryProgress(spark, f"{root}/store")
    progress.start(message_keys(capture(spark, tables_dir)))
    for row in log.select("day").distinct().orderBy("day").collect():
        progress.add_day(log.filter(F.col("day") == F.lit(row["day"])), row["day"])
    return progress.report()


DELIVERY_PROGRESS_SQL = """
WITH acks AS (SELECT DISTINCT out_topic, out_partition, out_offset, src_topic, src_partition, src_offset,
                     CAST(timezone('UTC', acked_at) AS DATE) AS day FROM delivery_log),
     days AS (SELECT out_topic, day, count(DISTINCT (out_partition, out_offset)) AS acks FROM acks GROUP BY ALL),
     firsts AS (SELECT out_topic, src_topic, src_partition, src_offset, min(day) AS day FROM acks GROUP BY ALL),
     spans AS (SELECT d.out_topic, d.day, src_topic, src_partition, min(src_offset) AS lo, max(src_offset) AS hi,
                      count(*) AS delivered
               FROM days d JOIN firsts f ON f.out_topic = d.out_topic AND f.day <= d.day GROUP BY ALL),
     messages AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
     holes AS (SELECT s.out_topic, s.day, count(*) AS missing
               FROM spans s JOIN messages m ON topic = s.src_topic AND "partition" = s.src_partition AND "offset" BETWEEN lo AND hi
               LEFT JOIN firsts f ON f.out_topic = s.out_topic AND f.src_topic = s.src_topic AND f.day <= s.day
                    AND f.src_partition = s.src_partition AND f.src_offset = "offset"
               WHERE f.out_topic IS NULL GROUP BY ALL)
SELECT d.out_topic, d.day, d.acks, (SELECT count(*) FROM firsts f WHERE f.out_topic = d.out_topic AND f.day = d.day) AS first_time,
       (SELECT sum(delivered)::BIGINT FROM spans s WHERE s.out_topic = d.out_topic AND s.day = d.day) AS delivered,
       coalesce(h.missing, 0) AS missing
FROM days d LEFT JOIN holes h ON h.out_topic = d.out_topic AND h.day = d.day
"""
