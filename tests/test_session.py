"""Task sizes that follow the size of a store."""

from __future__ import annotations

from cadenza.session import fit_tasks

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_larger_tables_bring_more_tasks_and_not_larger_ones(spark):
    session = spark.newSession()
    fit_tasks(session, 1 << 20)
    assert session.conf.get(PARTITIONS, None) is None
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    fit_tasks(session, 4 << 30)
    assert session.conf.get(PARTITIONS) == "2048"
    fit_tasks(session, 1 << 30)
    assert session.conf.get(PARTITIONS) == "2048"


def test_task_sizes_set_by_the_session_are_kept(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    fit_tasks(session, 4 << 30)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
