"""Where the test data lives."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and optionally odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
