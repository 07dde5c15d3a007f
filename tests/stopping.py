"""Stopping a job at a chosen change to a table, as a lost cluster would."""

from collections.abc import Callable
from functools import wraps

import pytest
from pyspark.errors import StreamingQueryException

from tollflow.sources.tables import Table


class Stopped(Exception):
    """The failure that the tests inject."""


def run_with_injected_failure(changes: int, job: Callable[[], object]) -> bool:
    """Run ``job``, but let it make no more than that many changes; False if it made fewer."""
    made = 0

    def counted(change):
        @wraps(change)
        def run(*args, **options):
            nonlocal made
            result = change(*args, **options) if made < changes else None
            made += 1
            if made >= changes:
                raise Stopped
            return result

        return run

    def drop_one_by_one(table, partitions):
        for partition in list(partitions):
            counted(drop)(table, [partition])

    drop = Table.drop_partitions
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", counted(Table.append))
        patch.setattr(Table, "drop_partitions", drop_one_by_one)
        try:
            job()
        except Stopped:
            return True
        except StreamingQueryException as failure:
            if Stopped.__name__ not in str(failure):
                raise
            return True
    return False
