"""Fault injection for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hourahead.sources.schemas import Schema
from hourahead.sources.store import Table


@contextmanager
def crash_at(schema: Schema, after_writing: bool = False) -> Iterator[None]:
    """Fail any upsert or rewrite of the table with ``schema`` and assert that the block raises."""

    def inject_crash(write):
        def write_or_crash(table, *args, **kwargs):
            if table.schema != schema:
                return write(table, *args, **kwargs)
            if after_writing:
                write(table, *args, **kwargs)
            raise RuntimeError("simulated crash")

        return write_or_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "upsert", inject_crash(Table.upsert))
        patch.setattr(Table, "prepare_rewrite", inject_crash(Table.prepare_rewrite))
        yield
