"""Laws of versioned tables and their writes."""

import pytest
from pyspark.sql import functions as F
from pinlake.operators import versions
from pinlake.sources.tables import load

T = "datalake.core.sessions_hourly"


def _rows(df):
    return sorted(map(tuple, df.drop("table_name").collect()), key=repr)


def test_diff_is_multiset_difference(spark, sf001):
    snaps, rows = load(spark, sf001, "table_snapshots"), load(spark, sf001, "versioned_rows")
    commits = snaps.where(F.col("table_name") == T).orderBy("committed_at").collect()
    a, b = str(commits[1]["snapshot_id"]), str(commits[-1]["snapshot_id"])
    cols = list(versions.DIFF_COLUMNS)
    ra = versions.read_as_of(snaps, rows, T, a).select(*cols)
    rb = versions.read_as_of(snaps, rows, T, b).select(*cols)
    d = versions.snapshot_diff(snaps, rows, T, a, b)
    assert d.where("change = 'added'").drop("change").exceptAll(rb.exceptAll(ra)).count() == 0
    assert rb.exceptAll(ra).count() == d.where("change = 'added'").count()
    assert ra.exceptAll(rb).count() == d.where("change = 'removed'").count()
