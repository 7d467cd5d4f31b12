"""Deliveries taken in one after another, against reports made from scratch."""

from pyspark.sql import functions as F

from airlens.operators.cleaning import clean_readings
from airlens.plans import deliveries
from airlens.plans.exports import build_reports
from airlens.sources.storage import new_run_folder
from airlens.sources.tables import read_readings


def test_a_new_delivery_renews_table_and_reports(spark, small):
    root, readings = new_run_folder(spark, "test-deliveries"), read_readings(spark, small)
    first = readings.where("coalesce(date_local, '') not like '2016-1%'")
    for r in deliveries.take_delivery(first, root).collect():
        assert (r.old_rows, r.removed, r.changed) == (0, 0, 0) and r.new_rows == r.added
    found = {r.report: r for r in deliveries.take_delivery(readings, root).collect()}
    assert set(found) == set(deliveries.REPORT_KEYS)
    old, new = (build_reports(clean_readings(rows)) for rows in (first, readings))
    for name, keys in deliveries.REPORT_KEYS.items():
        before, after = ({tuple(row[k] for k in keys): row for row in reports[name].collect()} for reports in (old, new))
        row = found[name]
        assert (row.old_rows, row.new_rows) == (len(before), len(after))
        assert (row.added, row.removed) == (len(after.keys() - before.keys()), len(before.keys() - after.keys()))

        def same(a, b):
            return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-6)

        assert row.changed == sum(not all(map(same, before[k], after[k])) for k in before.keys() & after.keys())
    assert found["daily_report"].added > 0 and found["state_ranking"].changed > 0

    # The same lines in another order change nothing, and nothing is cleaned again.
    place = deliveries.current(spark, root)
    again = deliveries.take_delivery(readings.orderBy(F.rand(1)), root).collect()
    assert deliveries.current(spark, root) == place and all((r.added, r.removed, r.changed) == (0, 0, 0) for r in again)
    assert deliveries.read_clean(spark, root).count() == clean_readings(readings).count()
