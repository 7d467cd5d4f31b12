"""Streaming jobs fed a delivery split into files, stopped and resumed."""

import datetime
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from airlens.streaming import state_years


def split_files(table_path, prefix, target, parts=3, reverse=False):
    """Write a table as `parts` files in shuffled row order; returns their paths."""
    table = pq.read_table(table_path)
    rows = table.num_rows
    order = sorted(range(rows), key=lambda i: (i * 7919) % rows)
    if reverse:
        order = order[::-1]
    table = table.take(order)
    paths = []
    step = (rows + parts - 1) // parts
    for k in range(parts):
        path = os.path.join(target, f"{prefix}-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def delivery():
    source = tempfile.mkdtemp(prefix="airlens-delivery-")
    staging = tempfile.mkdtemp(prefix="airlens-staging-")
    return source, staging


@pytest.fixture()
def folders(delivery, small):
    """A delivery whose tables are folders that hold several files each."""
    source, _ = delivery
    for table in ("aqi_readings", "aqi_feed"):
        os.mkdir(f"{source}/{table}.parquet")
        split_files(f"{small}/{table}.parquet", "part", f"{source}/{table}.parquet")
    return source


def _arrive(paths, source):
    for p in paths:
        os.replace(p, os.path.join(source, os.path.basename(p)))


def test_a_deleted_value_leaves_the_state_year_report(spark):
    # Made-up lines and events of one site.
    def batch(lines=(), events=()):
        schema = f"line struct<{state_years._fields(state_years.LINES)}>, event struct<{state_years._fields(state_years.EVENTS)}>"
        return spark.createDataFrame([(line, None) for line in lines] + [(None, event) for event in events], schema)

    state = tempfile.mkdtemp(prefix="airlens-state-")
    day, sent = datetime.date(2015, 3, 1), datetime.datetime(2015, 4, 1)
    first = batch([(1, "01", "001", "0001", "2015-03-01", "150", None, None, None)] * 3)
    state_years.take_batch(first, 0, state)
    report = state_years.read_state_year_report(spark, state).collect()
    assert [(r.year, r.pollutant, r.days, r.max_aqi, r.good_days, r.bad_days) for r in report] == [(2015, "NO2", 1, 150.0, 0, 1)]
    state_years.take_batch(batch(events=[(7, "01", "001", "0001", day, "no2 ", None, "delete", "s", sent)]), 1, state)
    assert state_years.read_state_year_report(spark, state).count() == 0
    # A batch without rows, and one taken again after a stop, change nothing.
    state_years.take_batch(batch(), 2, state)
    state_years.take_batch(first, 0, state)
    assert state_years.read_state_year_report(spark, state).count() == 0
