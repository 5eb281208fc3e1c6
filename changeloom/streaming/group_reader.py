"""Read the log as a stream on behalf of a consumer group, each message once.

The first start settles where every queue begins and stores it; a restart goes
on after the last delivered message, whatever the group's stored positions say
by then. After each micro-batch's messages are delivered, the group's next
offsets are stored for others to see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.schemas import POSITION
from changeloom.session import path_status
from changeloom.sources.log import read_log
from changeloom.sources.positions import QUEUE, GroupPositions, from_start, starting_offsets
from changeloom.streaming.ledger import OnceJob, scope_of

Deliver = Callable[[DataFrame, str], None]


class GroupReader(OnceJob):
    """Hands each new message to `deliver`, which writes a batch into folders named by its second argument."""

    def __init__(self, spark: SparkSession, deliver: Deliver, starts: DataFrame, positions: GroupPositions, ledger_path: str, scope: str):
        super().__init__(spark, ledger_path, scope)
        self.deliver, self.starts, self.positions = deliver, starts, positions

    def write(self, fresh: DataFrame, part: str) -> None:
        self.deliver(fresh.dropDuplicates(POSITION), part)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(from_start(batch, self.starts), batch_id)
        delivered = self.ledger.applied_before(batch_id + 2).groupBy(*QUEUE).agg((F.max("hi") + 1).alias("read"))
        moved = self.starts.join(delivered, QUEUE, "full").select(*QUEUE, F.greatest("start", "read").alias("next_offset"))
        self.positions.save(moved, batch_id)


def run_group_stream(
    spark: SparkSession,
    log_path: str,
    offsets: DataFrame,
    consumer_group: str,
    deliver: Deliver,
    positions_path: str,
    checkpoint_path: str,
    state_path: str,
    reset: str = "latest",
    at: str | None = None,
    available_now: bool = False,
    trigger_seconds: int = 3,
    max_files_per_trigger: int | None = None,
):
    """Start reading; returns the StreamingQuery.

    `offsets` are the positions that consumer groups have stored so far. A
    batch that comes again after a failure has the same name, so `deliver`
    should replace what it wrote under it.
    """
    state = f"{state_path.rstrip('/')}/{consumer_group}"
    begin = f"{state}/starts"
    if not path_status(spark, f"{begin}/_SUCCESS"):
        starting_offsets(read_log(spark, log_path), offsets, consumer_group, reset, at).write.mode("overwrite").parquet(begin)
    positions = GroupPositions(spark, positions_path, consumer_group)
    reader = GroupReader(spark, deliver, spark.read.parquet(begin), positions, f"{state}/ledger", scope_of(checkpoint_path))
    stream = read_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return reader.start(stream, checkpoint_path, trigger_seconds, available_now)
