import pytest

from thermospell.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, setting):
    """Run a test with broadcast joins, then with shuffle joins to simulate lookup tables too large to broadcast."""
    if request.param == "shuffled":
        setting(BROADCAST_LIMIT_SETTING, "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
