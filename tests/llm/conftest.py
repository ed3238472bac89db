import os

import pytest


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
