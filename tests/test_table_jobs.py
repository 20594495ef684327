"""Table jobs over a few made-up rows with results worked out by hand."""

from datetime import datetime, timezone

import pytest

from spamsift.plans import profile_jobs, scoring_jobs


def test_unfit_vectors_with_reason_and_copies(spark, tmp_path):
    good, nan = [0.5] * 100, [0.5] * 99 + [float("nan")]
    rows = [(1, 0, 1.0, good), (2, 0, 0.0, None), (2, 0, 0.0, None), (3, 0, None, [0.5] * 99), (4, 1, 1.0, nan),
            (5, 1, 2.0, good), (5, 1, 2.0, good), (5, 1, 2.0, good), (6, 1, None, good)]
    spark.createDataFrame(rows, "row_id long, batch_id long, label double, features array<float>").write.parquet(
        str(tmp_path / "labelled_vectors.parquet"))
    got = {(r.row_id, r.batch_id, r.reason, r.copies) for r in profile_jobs.vector_quality_check(spark, str(tmp_path)).collect()}
    assert got == {(2, 0, "null_features", 2), (3, 0, "wrong_width", 1), (4, 1, "nan_value", 1),
                   (5, 1, "bad_label", 3), (6, 1, "bad_label", 1)}


def test_sample_does_not_depend_on_partitions(spark, small):
    def sampled(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        return {tuple(r) for r in scoring_jobs.sample_batch_accuracy(spark, small, fraction=0.3).selectExpr(
            "model", "sampled", "round(accuracy, 9)").collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert sampled("3") == sampled("7")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sender_days_are_utc_days(spark, tmp_path):
    late = datetime(2026, 3, 4, 23, 30, tzinfo=timezone.utc)
    spark.createDataFrame([(1, "a@example.com", late, "text", "spam")],
                          "msg_id long, sender string, received_at timestamp, feature1 string, feature2 string").write.parquet(
        str(tmp_path / "messages.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [str(r.day) for r in profile_jobs.sender_spam_share_by_day(spark, str(tmp_path)).collect()] == ["2026-03-04"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
