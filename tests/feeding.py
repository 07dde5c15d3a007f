"""Test harness for running a streaming job one input batch at a time."""

from itertools import count

from tests.building import frame
from tests.stopping import run_with_injected_failure
from tollflow import schemas
from tollflow.sources.landing import Landing


class RestartingStreamJob:
    """A streaming job that restarts from its checkpoint for each input batch."""

    def __init__(self, warehouse, base_dir, start, schema=schemas.LOG, **options):
        self.landing = Landing(warehouse.spark, f"{base_dir}/landing")
        self.schema = schema
        self.start = lambda: start(
            self.landing.stream(schema),
            warehouse,
            f"{base_dir}/checkpoint",
            None,
            **options,
        )

    def run(self):
        self.start().awaitTermination()

    def feed(self, *rows):
        self.landing.land(frame(self.landing.spark, self.schema, rows))
        self.run()

    def feed_with_stops(self, *rows):
        """Inject a failure after one write, then two, and so on until the batch completes."""
        self.landing.land(frame(self.landing.spark, self.schema, rows))
        attempts = next(
            n_writes
            for n_writes in count(1)
            if not run_with_injected_failure(n_writes, self.run)
        )
        assert attempts > 1
