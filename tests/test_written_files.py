"""What jobs write to the folder they are given."""

from __future__ import annotations

import os

from quarry.plans import access_logs, publishing, rating_splits


def test_unreadable_log_lines_are_kept_unchanged(spark, small_dir, tmp_path):
    good = access_logs.access_log_parse(spark, small_dir, output=f"{tmp_path}/out").count()
    lines = spark.read.parquet(os.path.join(small_dir, "access_log.parquet")).select("log_file", "value")
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert good + bad.count() == lines.count()
    assert not bad.isEmpty() and bad.exceptAll(lines).isEmpty()


def test_customer_spend_is_one_text_file(spark, small_dir, tmp_path):
    rows = publishing.customer_spend_text_export(spark, small_dir, output=f"{tmp_path}/out").count()
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 1
    assert len(files[0].read_text(encoding="utf-8").splitlines()) == rows > 0


def test_folds_are_written_apart(spark, small_dir, tmp_path):
    rating_splits.ratings_kfold_split(spark, small_dir, output=f"{tmp_path}/out")
    assert {p.name for p in (tmp_path / "out").glob("fold=*")} == {f"fold={i}" for i in range(1, 6)}
