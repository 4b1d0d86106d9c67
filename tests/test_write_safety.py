"""The library never overwrites or deletes stored files: tables grow by new
versions or generations, and writers refuse existing paths."""

from __future__ import annotations

import re
from pathlib import Path

import cartstar

PACKAGE = Path(cartstar.__file__).resolve().parent
FORBIDDEN = [r'mode\("overwrite"\)', r"partitionOverwriteMode", r"\.delete\(", r"rmtree", r"os\.remove",
             r"\.unlink\(", r"localCheckpoint"]


def test_no_destructive_file_operations():
    offenders = []
    for path in PACKAGE.rglob("*.py"):
        text = path.read_text(encoding="utf-8")
        for pattern in FORBIDDEN:
            if re.search(pattern, text):
                offenders.append(f"{path.relative_to(PACKAGE)}: {pattern}")
    assert not offenders, offenders
