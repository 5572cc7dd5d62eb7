"""Test table folders, from the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os
from pathlib import Path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(DATA_ROOT / "sf0.001")
MEDIUM = str(DATA_ROOT / "sf0.01")
# A small copy of the tables with NULLs, repeated rows and repeated keys.
ODD = str(DATA_ROOT / "odd")
