"""Fee-line parsing against a brute-force CSV splitter on generated lines."""

from __future__ import annotations

import random
import re

from visalytics.constants import FEE_COLUMNS, FEE_HEADER
from visalytics.plans import fees as fee_plans

NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def split_csv(line: str):
    """Fields of one CSV line, or None when its quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, ""
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf, j = buf + '"', j + 2
                        continue
                    j += 1
                    break
                buf, j = buf + line[j], j + 1
            if j < n and line[j] != ",":
                return None
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            buf = line[i:j]
        fields.append(buf)
        if j >= n:
            return fields
        i = j + 1
        if i == n:
            fields.append("")
            return fields


def _null(v: str):
    v = v.strip(" ")
    return None if v in ("", "NA") else v


def expected(lines):
    accepted, rejected = {}, {}
    for line_id, line in lines:
        clean = line.removesuffix("\r").removeprefix("﻿")
        if clean.strip(" ") == "" or clean == FEE_HEADER:
            continue
        fields = split_csv(clean)
        if fields is None or len(fields) != len(FEE_COLUMNS):
            rejected[line_id] = "field_count"
            continue
        row = dict(zip(FEE_COLUMNS, (_null(f) for f in fields)))
        if any(row[c] is not None and not NUMBER.match(row[c]) for c in ("tourist_visa", "business_visa")):
            rejected[line_id] = "bad_fee"
            continue
        for c in ("tourist_visa", "business_visa"):
            row[c] = None if row[c] is None else float(row[c])
        accepted[line_id] = tuple(row[c] for c in FEE_COLUMNS)
    return accepted, rejected


def _lines(seed: int, n: int = 1500):
    # Survey lines made up for the test, from a tiny alphabet so that quoting faults are common.
    rnd = random.Random(seed)
    pieces = ["AUT", "FRA", "60", "80.5", "NA", "", " ", '"', '""', ",", "EUR", "1,5", "x", "-3", "\r", "﻿"]
    out = [(1, FEE_HEADER), (2, "   "), (3, ""), (4, "﻿" + FEE_HEADER + "\r")]
    for i in range(5, n):
        if rnd.random() < 0.5:
            fields = [rnd.choice(pieces[:-2]) for _ in range(rnd.choice([5, 6, 6, 6, 7]))]
            if rnd.random() < 0.3:
                fields = ['"' + f.replace('"', '""') + '"' for f in fields]
            line = ",".join(fields)
        else:
            line = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 14)))
        out.append((i, line))
    return out


def test_fee_lines_match_brute_force(spark):
    lines = _lines(21)
    df = spark.createDataFrame(
        [(lid, "fees.csv", lid, line) for lid, line in lines], "line_id long, file_name string, line_no int, line string"
    )
    parsed = fee_plans.parse_fee_lines(df)
    got_ok = {
        r.line_id: tuple(r[c] for c in FEE_COLUMNS) for r in fee_plans.accepted_fees(parsed).collect()
    }
    got_bad = {r.line_id: r.reason for r in fee_plans.rejected_fees(parsed).collect()}
    want_ok, want_bad = expected(lines)
    assert got_bad == want_bad
    assert got_ok == want_ok
