import pytest


@pytest.fixture
def small_pieces(set_conf):
    """Make a few hundred rows span several partitions and many Arrow batches."""
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture
def nothing_broadcast(set_conf, monkeypatch):
    """Disable broadcasting to exercise the code paths for tables above the broadcast threshold."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("arrears.llm.frames.BROADCAST_BYTES", -1)
