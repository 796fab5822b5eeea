"""Track pipeline runs: tables written, load durations, and which steps a resumed run can skip."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from tillhouse.plans.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.sources.files import Folder, join

log = logging.getLogger("tillhouse")

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class TableLoad:
    """Load stats for one table. ``rows`` is None if an interrupted run had already written it."""

    layer: str
    table: str
    rows: int | None
    seconds: float


class Run:
    """A load of one or more warehouse layers. With ``resume``, it continues the latest run.

    Each table is written with a ``stamp`` holding the run number and its input table versions.
    A resumed run skips the tables whose stamp still matches and rebuilds the rest.
    """

    def __init__(self, warehouse: Warehouse, resume: bool = False) -> None:
        self.warehouse = warehouse
        self.loads: list[TableLoad] = []
        runs_dir = Folder(warehouse.spark, join(warehouse.root, "_runs"))
        self.number = runs_dir.last_number()
        if not (resume and self.number):
            self.number = runs_dir.write_next_text(
                time.strftime("%Y-%m-%d %H:%M:%S %z")
            )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Log a stage's start and its completion or failure. Exceptions are re-raised."""
        log.info("%s: started", name)
        start = time.monotonic()
        try:
            yield
        except Exception as error:
            log.error(
                "%s: failed after %.1f s: %s", name, time.monotonic() - start, error
            )
            raise
        log.info("%s: finished in %.1f s", name, time.monotonic() - start)

    def step(
        self, name: str, write: Callable[..., int], inputs: Sequence[str] = ()
    ) -> None:
        """Call ``write(stamp=...)``, which returns a row count, unless the table's stamp matches."""
        get_table = self.warehouse.table
        stamp = {"run": self.number} | {
            source: get_table(source).version().number for source in inputs
        }
        start = time.monotonic()
        row_count = (
            None if get_table(name).note("stamp") == stamp else write(stamp=stamp)
        )
        load = TableLoad(
            LAYER_BY_TABLE[name], name, row_count, time.monotonic() - start
        )
        self.loads.append(load)
        if row_count is None:
            self.warehouse.update_view(name)
            log.info("%s.%s: kept from the stopped run", load.layer, name)
        else:
            log.info(
                "%s.%s: %d rows in %.1f s", load.layer, name, row_count, load.seconds
            )

    def store(
        self, name: str, build: Callable[[], DataFrame], inputs: Sequence[str] = ()
    ) -> None:
        """Run a ``step`` that overwrites a table with the result of ``build()``."""
        table = self.warehouse.table(name)
        self.step(name, lambda **notes: table.replace(build(), **notes), inputs)
