"""Stop a registry job before a new schema version swaps the fields it fills.

Avro writes fields by position.  A job keeps the version that it started with, so once
its subject has a version in which ``Name`` or ``Job`` stands elsewhere, readers of the
newer version would take one for the other.  The guard looks at the subject before each
micro-batch and stops the stream in time.  The batch is not recorded in the checkpoint,
so its messages follow when the job starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.registry import RegistrySchema, field_position, with_unfit_reason

FILLED = ("Name", "Job")


class SchemaMovedError(RuntimeError):
    """A version of the subject no longer has the filled fields where the job writes them."""


class SchemaGuard:
    """A check for :class:`~tidewire.streaming.jobs.StreamJob` that holds the stream to ``pinned``.

    ``history`` has subject, version, schema and ``since``, the time from which a version is
    current.  It is read again for each batch, so versions may be added while the job runs.
    Every version current by the batch's latest message counts, also one that was replaced
    before any message came.  ``stopped_by`` holds the reason once the guard has stopped the stream.
    """

    def __init__(self, history: DataFrame, pinned: RegistrySchema):
        self.history, self.pinned = history, pinned
        self.stopped_by: str | None = None

    def _moved(self, now_micros: int) -> str | None:
        """The first version that the job must not write beside, if any."""
        names = [spec.name for spec in self.pinned.fields]
        came = self.history.filter((F.col("subject") == self.pinned.subject) & (F.unix_micros("since") <= now_micros))
        moved = F.col("reason").eqNullSafe("not_a_record")
        for name in FILLED:
            moved |= ~field_position(F.col("schema"), name).eqNullSafe(names.index(name) + 1)
        first = with_unfit_reason(came).filter(moved).orderBy("since", "version").select("version", "reason").first()
        if first is None:
            return None
        fault = "is no record" if first["reason"] == "not_a_record" else \
            f"does not have Name and Job where version {self.pinned.version} has them"
        return f"version {first['version']} of {self.pinned.subject} {fault}"

    def __call__(self, batch: DataFrame) -> None:
        now = batch.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        self.stopped_by = None if now is None else self._moved(now)
        if self.stopped_by:
            raise SchemaMovedError(self.stopped_by)
