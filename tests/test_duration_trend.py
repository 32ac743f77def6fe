from datetime import date, datetime, timezone

from houndstar.plans.operations import duration_trend


def test_weeks_medians_and_gaps(spark):
    at = lambda *d: datetime(*d, tzinfo=timezone.utc)
    rows = [("a", at(2025, 3, 3), 1.0), ("a", at(2025, 3, 9, 23, 59), 2.0), ("a", at(2025, 3, 10), 4.0), ("a", at(2025, 3, 24), 3.0), ("b", at(2025, 3, 10), 9.0)]
    got = duration_trend(spark.createDataFrame(rows, "unique_id string, generated_at timestamp, execution_time double"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", date(2025, 3, 3), 2, 1.5, None), ("a", date(2025, 3, 10), 1, 4.0, 2.5), ("a", date(2025, 3, 24), 1, 3.0, None), ("b", date(2025, 3, 10), 1, 9.0, None)]
