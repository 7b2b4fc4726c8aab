"""Containment joins, ordered join profiles and record ranges against brute force."""

from __future__ import annotations

import io
import operator
import random

import pytest
from quarry.sources.records import records_in_range

OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}


@pytest.mark.parametrize("text", ["", "x", "\n", "#a\n", "x\n#a\n\n#b\r\ny\n##\n# #c", "#\n#\n#", "y#\n\n#ab\n", "#a\n\n\n"])
def test_ranges_of_any_size_give_each_record_once(text):
    data = text.encode()
    whole, record = [], None
    for line in text.removesuffix("\n").split("\n") if text else []:
        if line.startswith("#"):
            record = [line]
            whole.append(record)
        elif record is not None:
            record.append(line)
    want = ["\n".join(r).encode() for r in whole]
    for size in range(1, len(data) + 2):
        for block in (1, 2, 64):
            ranges = [(i, i + size) for i in range(0, len(data), size)]
            got = [r for a, b in ranges for r in records_in_range(io.BytesIO(data), b"#", a, b, block)]
            assert got == want, (size, block)
