"""Intermediate tables."""

from __future__ import annotations

from siterank.session import materialize


def test_size_estimates_do_not_grow_with_every_join(spark, capsys):
    rows = materialize(spark.range(50).withColumnRenamed("id", "k"))
    for _ in range(6):
        rows = materialize(rows.join(rows, "k"))
    assert rows.count() == 50
    capsys.readouterr()
    rows.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan
