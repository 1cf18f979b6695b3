"""Random landing folders: ingestion in every drift mode equals a plain Python replay."""

from __future__ import annotations

import csv
import io
import json
import os
import random
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tributary.streaming.landing import IngestOptions, LandingIngest, SchemaEvolutionError

INT = re.compile(r"^-?[0-9]+\Z")
BASE = ["Emp_id", "Dept", "Months"]
EXTRA = ["City", "Gender"]


def make_files(seed: int):
    """Made-up landing files: the first is clean and sets the schema; later ones shuffle, drop
    and add columns and carry bad or empty values."""
    rnd = random.Random(seed)
    files = []
    for f in range(rnd.randint(1, 5)):
        if f == 0:
            header = list(BASE)
        else:
            header = rnd.sample(BASE, rnd.randint(1, 3)) + rnd.sample(EXTRA, rnd.randint(0, 2))
            rnd.shuffle(header)
        rows = []
        for _ in range(rnd.randint(0, 6)):
            row = []
            for col in header:
                if col == "Emp_id":
                    v = rnd.choice([str(rnd.randint(1, 9)), str(5_000_000_000 + rnd.randint(0, 9))]
                                   + ([] if f == 0 else ["N/A", ""]))
                elif col == "Months":
                    v = rnd.choice([str(rnd.randint(0, 99))] + ([] if f == 0 else ["many", "", "-4"]))
                else:
                    v = rnd.choice(["Sales", "Research, Dev", " Ops ", "", "x"])
                row.append(v)
            rows.append(row)
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)
        files.append((f"f{f}.csv", buf.getvalue()))
    return files


def replay(files, mode):
    first = list(csv.reader([files[0][1].splitlines()[0]]))[0]
    schema = []
    for col in first:
        values = [r[first.index(col)] for r in csv.reader(files[0][1].splitlines()[1:])]
        values = [v for v in values if v != ""]
        if values and all(INT.match(v) for v in values):
            fits = all(-(2**31) <= int(v) < 2**31 for v in values)
            schema.append((col, "int" if fits else "bigint"))
        else:
            schema.append((col, "string"))
    out = []
    for name, body in files:
        lines = body.splitlines()
        header = next(csv.reader([lines[0]]))
        known = {c.lower() for c, _ in schema}
        new = [h for h in header if h.lower() not in known]
        if new and mode == "addNewColumns":
            schema = schema + [(h, "string") for h in new]
        if new and mode == "failOnNewColumns":
            return out, schema, True
        pos = {h.lower(): (i, h) for i, h in reversed(list(enumerate(header)))}
        for n, line in enumerate(lines[1:], start=2):
            values = next(csv.reader([line]))
            rec, rescued = {}, {}
            for col, dtype in schema:
                hit = pos.get(col.lower())
                raw = values[hit[0]] if hit and hit[0] < len(values) and values[hit[0]] != "" else None
                value = raw
                if raw is not None and dtype in ("int", "bigint"):
                    ok = INT.match(raw) and (dtype == "bigint" or -(2**31) <= int(raw) < 2**31)
                    value = int(raw) if ok else None
                    if not ok:
                        rescued[hit[1]] = raw
                rec[col] = value
            if mode == "rescue":
                for h in header:
                    if h.lower() not in known and values[pos[h.lower()][0]] != "":
                        rescued[h] = values[pos[h.lower()][0]]
            if mode != "none":
                rec["_rescued_data"] = json.dumps(rescued, sort_keys=True) if rescued else None
            rec["file_name"], rec["line_no"] = name, n
            out.append(rec)
    return out, schema, False


def bag(rows, cols):
    def norm(r):
        r = dict(r)
        if r.get("_rescued_data"):
            r["_rescued_data"] = json.dumps(json.loads(r["_rescued_data"]), sort_keys=True)
        return tuple(r.get(c) for c in cols)

    return Counter(norm(r) for r in rows)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10**6), mode=st.sampled_from(["addNewColumns", "rescue", "failOnNewColumns", "none"]))
def test_ingestion_equals_replay(spark, tmp_path, seed, mode):
    files = make_files(seed)
    root = tmp_path / f"run{seed}{mode}"
    os.makedirs(root / "landing")
    for i, (name, body) in enumerate(files):
        path = root / "landing" / name
        path.write_text(body, encoding="utf-8")
        t = (1_700_000_000 + i * 60) * 10**9
        os.utime(path, ns=(t, t))
    job = LandingIngest(
        spark, str(root / "landing"), str(root / "t"), str(root / "c"), str(root / "s"),
        IngestOptions(mode=mode, max_files_per_trigger=2),
    )
    expected, schema, fails = replay(files, mode)
    try:
        job.run()
        assert not fails
    except SchemaEvolutionError:
        assert fails
    table = job.table()
    got_rows = [r.asDict() for r in table.collect()]
    cols = [c for c, _ in schema] + (["_rescued_data"] if mode != "none" else []) + ["file_name", "line_no"]
    assert bag(got_rows, cols) == bag(expected, cols)
