"""Enrichment through an external service, with many requests in flight per task.

``async_enrich`` calls ``lookup(key) -> dict | None`` for every row from the
executors, keeping up to ``concurrency`` calls in flight per task on a
thread pool, so slow services do not serialise the job.  With
``ordered=True`` rows leave each Arrow batch in input order; with
``ordered=False`` they leave as their lookups complete.  Repeated keys inside
a batch are looked up once.  ``lookup`` must be picklable (it runs on the
executors) and should carry its own client set-up and credentials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def async_enrich(df: DataFrame, key: str, lookup: Callable[[object], dict | None], fields: str,
                 *, concurrency: int = 16, ordered: bool = True) -> DataFrame:
    """Add the ``fields`` (DDL) returned by ``lookup(row[key])``; null fields when it returns None."""
    extra = StructType.fromDDL(fields)
    out_schema = StructType(df.schema.fields + extra.fields)
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in extra.fields]

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                rows = batch.to_pylist()
                keys = list(dict.fromkeys(r[key] for r in rows))
                futures = {}
                results: dict = {}
                pending = set()
                for k in keys:
                    if len(pending) >= concurrency:
                        done, pending = wait(pending, return_when=FIRST_COMPLETED)
                        for f in done:
                            results[futures[f]] = f.result()
                    fut = pool.submit(lookup, k)
                    futures[fut] = k
                    pending.add(fut)
                order_done: list = []
                for f in done_in_order(pending):
                    results[futures[f]] = f.result()
                    order_done.append(futures[f])
                if ordered:
                    emit = rows
                else:
                    rank = {k: i for i, k in enumerate([k for k in keys if k not in order_done] + order_done)}
                    emit = sorted(rows, key=lambda r: rank[r[key]])
                out = []
                for r in emit:
                    found = results.get(r[key]) or {}
                    out.append({**r, **{n: found.get(n) for n in names}})
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(per_partition, out_schema)


def done_in_order(pending) -> Iterator:
    """Yield futures as they complete."""
    remaining = set(pending)
    while remaining:
        done, remaining = wait(remaining, return_when=FIRST_COMPLETED)
        yield from done
