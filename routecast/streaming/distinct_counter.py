"""Route counts deduplicated by message key, keeping each key's latest prediction.

A newer message can move a key from one route to another, and Spark's streaming aggregations don't support such
retractions. The job therefore maintains a ledger of deltas: +1 for each newly counted message and -1 for the one
it supersedes. Each micro-batch appends only its own deltas and applies them to the totals. The ledger is bucketed
by key range, so a batch reads only the buckets containing its keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.status import class_counts
from routecast.operators.frames import union_all
from routecast.operators.joins import build_key_prefilter
from routecast.operators.labelling import drop_incomplete
from routecast.operators.messages import parse_predictions
from routecast.schema import (
    COUNT_COLUMNS,
    INT,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    ROUTE,
    ROUTE_COUNT_SCHEMA,
    TEXT,
    build_schema,
)
from routecast.sources.batch_log import BatchLog
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_foreach_batch
from routecast.streaming.totals import RunningTotals
from routecast.workspace import cached

_ENTRY_COLUMNS = (*MESSAGE_ORDER, *ROUTE, "predicted_class")
_LEDGER_SCHEMA = build_schema(
    *(MESSAGE_SCHEMA[name] for name in ("msg_key", *MESSAGE_ORDER)),
    origin=TEXT,
    dest=TEXT,
    predicted_class=INT,
    sign=INT,
)
_KEY_BUCKET = "pmod(shiftright(msg_key, 20), 4096)"


class DistinctCounter:
    """A streaming job that maintains deduplicated route counts, storing its state and results in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._ledger = BatchLog(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, part_by=_KEY_BUCKET
        )
        self._totals = RunningTotals(
            BatchLog(spark, f"{folder}/totals", ROUTE_COUNT_SCHEMA), ROUTE
        )

    def start(self, predictions: Topic, interval: str | None = None) -> StreamingQuery:
        """Start counting messages that have both origin and dest. Messages with a null key are not deduplicated."""
        stream = drop_incomplete(
            parse_predictions(predictions.read_stream(), ROUTE), ROUTE
        )
        return start_foreach_batch(
            stream.select("msg_key", *_ENTRY_COLUMNS),
            self._handle,
            Run(self._folder, interval),
        )

    def read(self) -> DataFrame:
        """Return the current counts for routes with at least one flight."""
        return self._totals.read().filter("flight_count > 0")

    def _handle(self, batch_df: DataFrame, token: str) -> None:
        if not self._ledger.holds(token):
            with cached(batch_df) as incoming_df:
                ledger_df = self._ledger.read_parts(self._ledger.parts_of(incoming_df))
                self._ledger.append(
                    _build_ledger_entries(incoming_df, ledger_df), token
                )
        counts_by_sign = (
            self._ledger.read_last()
            .groupBy(*ROUTE, "sign")
            .agg(*class_counts("predicted_class"))
        )
        deltas = counts_by_sign.select(
            *ROUTE, *((col("sign") * col(name)).alias(name) for name in COUNT_COLUMNS)
        )
        self._totals.add(deltas, token)


def _build_ledger_entries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute a batch's ledger deltas. A key's latest +1 entry is current until a newer message supersedes it."""
    has_key = col("msg_key").isNotNull()
    was_counted = col("sign") == 1
    entry = struct(*_ENTRY_COLUMNS)
    keyed_df = incoming_df.filter(has_key)
    candidates_df = ledger_df.filter(
        was_counted & build_key_prefilter(keyed_df, "msg_key")
    )
    existing_df = candidates_df.join(
        keyed_df.select("msg_key").distinct(), "msg_key", "semi"
    )
    deltas = (
        union_all([keyed_df, existing_df])
        .groupBy("msg_key")
        .agg(
            F.max(entry).alias("winner"),
            F.max(when(was_counted, entry)).alias("holder"),
        )
        .filter(~col("winner").eqNullSafe(col("holder")))
        .selectExpr("msg_key", "stack(2, winner, 1, holder, -1) AS (entry, sign)")
        .filter(col("entry").isNotNull())
        .select("msg_key", "entry.*", "sign")
    )
    return deltas.unionByName(incoming_df.filter(~has_key).withColumn("sign", lit(1)))
