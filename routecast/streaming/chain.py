"""Run the scorer and counter as one pipeline: flight topic -> prediction topic -> count topic."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import StreamingQuery

from routecast.sources.locations import Topics
from routecast.sources.model_registry import ModelRegistry
from routecast.streaming.counter import start_counter
from routecast.streaming.runner import Run
from routecast.streaming.scorer import start_scorer


def run_chain(topics: Topics, registry: ModelRegistry, run: Run) -> None:
    """Run both queries until the input is consumed or, with a trigger interval, until either stops or fails."""
    with running_chain(topics, registry, run) as (scorer, counter):
        queries = [scorer, counter] if run.interval else [counter]
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass


@contextmanager
def running_chain(
    topics: Topics, registry: ModelRegistry, run: Run
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Start the scorer (using the current model) and the counter, and stop both when the context exits."""
    with ExitStack() as stack:
        scorer = start_scorer(
            topics.flights, registry.current(), topics.predictions, run.part("scorer")
        )
        stack.callback(scorer.stop)
        if not run.interval:
            # With availableNow, the counter only processes messages published before it starts.
            scorer.awaitTermination()
        counter = start_counter(topics.predictions, topics.counts, run.part("counter"))
        stack.callback(counter.stop)
        yield scorer, counter
