"""The clean table that follows arriving files."""

from __future__ import annotations

import datetime as dt

from carestar import schemas
from carestar.sources.tables import Warehouse
from carestar.streaming import feed_stream


def _line(seq: int, hour: int, discharged: str | None, cost: str = "10") -> tuple:
    # Made up for the test.
    return (seq, "a.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, hour), "7", "Ann", "40", "F", "North", "Flu", "2024-01-01", discharged, cost)


def test_later_files_replace_winners_and_no_row_stays_in_streaming_state(spark, tmp_path):
    manifest = spark.createDataFrame([], schemas.MANIFEST)
    landing, out, checkpoints = (str(tmp_path / n) for n in ("landing", "out", "checkpoints"))
    costs = []
    # The second line outranks the first and is invalid, so the third, which arrived before it, changes nothing.
    for line in (_line(1, 1, "2024-01-03"), _line(2, 5, None), _line(3, 4, "2024-01-04"), _line(4, 6, "2024-01-05", "12")):
        spark.createDataFrame([line], schemas.FEED_LINE).write.mode("append").parquet(landing)
        feed_stream.maintain_clean(spark, landing, manifest, out, checkpoints)
        costs.append([int(r["treatment_cost"]) for r in Warehouse(spark, out).read("clean", schemas.CLEAN).collect()])
    assert costs == [[10], [], [], [12]]
    assert not (tmp_path / "checkpoints" / "clean" / "state").exists()
