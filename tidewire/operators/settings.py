"""Program arguments of submitted jobs resolved into effective settings.

Arguments come as ``--key value`` or ``-key value`` pairs.  They are read the
way the jobs' parameter parser reads them:

* a key is a token starting with ``-`` or ``--`` (the dashes are dropped);
* the token after a key is its value unless it starts with ``-`` and is not a
  number, in which case the key has no value;
* keys are case-sensitive and a repeated key keeps its last value;
* a key without a value is left open (null), and unknown keys are ignored.

The parse is a fold over the argument array (``aggregate``), evaluated on the
executors for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIRS = "array<struct<k:string,v:string>>"
_NUMBER = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"

# Defaults per entry point: input topic, output topic, broker, job name.
ENTRY_DEFAULTS = {
    "ModifyKafkaMessageJob": ("transactions", "fraud", "kafka:9092", "Sample Kafka Stream Job"),
    "PublishJsonJob": ("flink-in", "flink-out", "broker:9092", "PublishJsonJob"),
    "PublishGenericAvroJob": ("flink-in", "flink-out", "broker:9092", "PublishAvroJob"),
    "ConfluentAvroPubSubJob": ("flink-in", "flink-out", "broker:9092", None),
}
# What the entry points' parameter parser gives for a key without a value.
NO_VALUE = "__NO_VALUE_KEY"
# The registry job publishes under this fixed subject.
REGISTRY_SUBJECT = "flink-out-value"


def parse_args(args: Column) -> Column:
    """array<struct<k, v>> of parsed (key, value) pairs, in argument order."""
    init = F.struct(F.array().cast(_PAIRS).alias("pairs"),
                    F.lit(None).cast("string").alias("pending"))

    def key_of(tok: Column) -> Column:
        return F.regexp_replace(tok, "^--?", "")

    def is_value(tok: Column) -> Column:
        return ~tok.startswith("-") | tok.rlike(_NUMBER)

    def pair(k: Column, v: Column) -> Column:
        return F.array(F.struct(k.alias("k"), v.cast("string").alias("v")))

    def step(acc: Column, tok: Column) -> Column:
        pending = acc["pending"]
        pairs = acc["pairs"]
        has_pending = pending.isNotNull()
        new_pairs = (F.when(has_pending & is_value(tok), F.concat(pairs, pair(pending, tok)))
                     .when(has_pending, F.concat(pairs, pair(pending, F.lit(None))))
                     .otherwise(pairs))
        new_pending = (F.when(has_pending & is_value(tok), F.lit(None).cast("string"))
                       .when(tok.startswith("-") & (F.length(key_of(tok)) > 0), key_of(tok))
                       .otherwise(F.lit(None).cast("string")))
        return F.struct(new_pairs.alias("pairs"), new_pending.alias("pending"))

    def finish(acc: Column) -> Column:
        return F.when(acc["pending"].isNotNull(),
                      F.concat(acc["pairs"], pair(acc["pending"], F.lit(None)))
                      ).otherwise(acc["pairs"])

    return F.aggregate(F.coalesce(args, F.array().cast("array<string>")), init, step, finish)


def setting(pairs: Column, key: str, default: str | None) -> Column:
    """The last value given for ``key``; ``default`` when the key is absent,
    null when its last occurrence has no value."""
    hits = F.filter(pairs, lambda p: p["k"] == F.lit(key))
    last = F.element_at(hits, -1)
    return F.when(F.size(hits) > 0, last["v"]).otherwise(F.lit(default).cast("string"))


def run_settings(runs: DataFrame, registry_job_name: str) -> DataFrame:
    """Effective settings of every submitted run."""
    pairs = parse_args(F.col("args"))
    entry = F.col("entry")

    def per_entry(values: dict[str, Column]) -> Column:
        out = None
        for name, value in values.items():
            out = F.when(entry == name, value) if out is None else out.when(entry == name, value)
        return out

    def topic_setting(key: str, index: int) -> Column:
        return per_entry({e: setting(F.col("_p"), key, d[index]) for e, d in ENTRY_DEFAULTS.items()})

    job_name = per_entry({
        "ModifyKafkaMessageJob": setting(F.col("_p"), "jobName", ENTRY_DEFAULTS["ModifyKafkaMessageJob"][3]),
        "PublishJsonJob": setting(F.col("_p"), "jobName", ENTRY_DEFAULTS["PublishJsonJob"][3]),
        "PublishGenericAvroJob": F.lit(ENTRY_DEFAULTS["PublishGenericAvroJob"][3]),
        "ConfluentAvroPubSubJob": F.lit(registry_job_name),
    })
    staged = runs.select("run_id", "entry", pairs.alias("_p"))
    staged = staged.select("run_id", "entry",
                           topic_setting("inputTopic", 0).alias("input_topic"),
                           topic_setting("outputTopic", 1).alias("output_topic"),
                           topic_setting("broker", 2).alias("broker"),
                           job_name.alias("job_name"))
    label = F.when(entry == "ModifyKafkaMessageJob", F.lit(None).cast("string")).otherwise(F.col("job_name"))
    subject = F.when(entry == "ConfluentAvroPubSubJob", F.lit(REGISTRY_SUBJECT))
    return staged.select("run_id", "entry", "input_topic", "output_topic", "broker", "job_name",
                         label.alias("label"), subject.cast("string").alias("subject"))
