import pytest

from reelkin.llm.pretokens import read_ranks, resolve_tokenizer_file
from reelkin.llm.queries import RANKS_FILE
from tests.support import assert_no_cross_join, inspecting_writes


@pytest.fixture(autouse=True)
def no_cross_joins():
    with inspecting_writes(assert_no_cross_join):
        yield


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_file(RANKS_FILE))
