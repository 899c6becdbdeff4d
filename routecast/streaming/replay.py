"""Replay a topic dump in stages to simulate a restart or reproduce published output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from routecast.operators.joins import join_lookup_table
from routecast.schema import MESSAGE_SCHEMA
from routecast.sources import files
from routecast.sources.topics import FolderTopic
from routecast.workspace import new_work_folder


class Replay:
    """Unmodified messages partitioned into replay stages (``waves``).

    ``topic`` starts empty, and each released stage is added to it atomically.
    """

    def __init__(self, messages: DataFrame, stage: Column) -> None:
        self._spark = messages.sparkSession
        folder = new_work_folder(self._spark, "replay")
        self._waiting = f"{folder}/waiting"
        messages.select(*MESSAGE_SCHEMA.names, stage.alias("wave")).write.partitionBy(
            "wave"
        ).parquet(self._waiting)
        self.waves = [
            name.removeprefix("wave=")
            for name in files.names(self._spark, self._waiting, "wave=*")
        ]
        self.topic = FolderTopic(self._spark, f"{folder}/topic", max_batch_bytes=None)
        self.topic.create_if_absent()

    @classmethod
    def in_halves(cls, messages: DataFrame) -> "Replay":
        """Split each partition into stages ``first`` (offsets up to the midpoint) and ``second`` (the rest)."""
        midpoints = messages.groupBy("msg_partition").agg(
            expr(
                "bigint(floor((cast(min(msg_offset) AS decimal(20)) + max(msg_offset)) / 2)) AS middle"
            )
        )
        joined_df = join_lookup_table(
            messages, midpoints, ["msg_partition"], ["msg_offset"]
        )
        return cls(joined_df, expr("if(msg_offset <= middle, 'first', 'second')"))

    def release(self, stage: str) -> None:
        """Publish a stage's messages to the topic, if it has any."""
        if stage in self.waves:
            files.move(
                self._spark,
                f"{self._waiting}/wave={stage}",
                f"{self.topic.path}/{stage}",
            )
