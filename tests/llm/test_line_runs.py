"""Removal of line runs against a search through all runs, on texts made up for the test."""

from __future__ import annotations

import numpy as np

from returnlens.llm import line_runs

SCHEMA = "doc_id long, text string, key int, line string, n int"


def brute_force(rows: list[tuple]) -> dict:
    """Kept text and removed lines of each document; ``rows`` have different ids, in order."""
    first, out = {}, {}
    for doc_id, text, *_ in rows:
        if text is None:
            out[doc_id] = (None, 0, 0)
            continue
        lines, gone, size = text.split("\n"), set(), 1
        while size <= len(lines):
            start = source = None
            for at in range(len(lines) - size + 2):
                run = tuple(lines[at:at + size]) if at + size <= len(lines) else None
                place = first.setdefault(run, (doc_id, at)) if run and (size > 1 or len(run[0]) >= 100) else None
                place = (place[0], place[1] - at) if place not in (None, (doc_id, at)) else None
                if place != source:
                    if source and sum(map(len, lines[start:at - 1 + size])) >= 60:
                        gone |= set(range(start, at - 1 + size))
                    start, source = at, place
            size = 3 if size == 1 else 2 * size
        out[doc_id] = ("\n".join(line for at, line in enumerate(lines) if at not in gone), len(lines), len(gone))
    return out


def test_repeated_runs(spark):
    random = np.random.default_rng(4)
    pool = ["", "}", "  }", "return", "a line of the pool", "another, somewhat longer line of the pool", "x" * 120, "é" * 30]
    texts = ["\n".join(random.choice(pool, int(random.integers(1, 14)))) for _ in range(120)]
    block = "\n".join(f"line {i} of a long block" if i % 3 else "}" for i in range(50))
    texts += [None, "", block, "before\n" + block + "\nafter", block + "\n" + block, "\n" * 3000]
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(texts)]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == brute_force(rows)


def test_blocks_go_and_brackets_stay(spark):
    block = ["def total(values):", "    result = {", "        'sum': sum(values),", "    }", "    }", "  }", "}", "}", "    return result"]
    other = [f"unrelated line {i}" for i in range(4)]
    texts = ["\n".join(lines) for lines in (other + ["  }", " }", "}"], ["first = {", "  }", " }", "}"], block, ["# copy", *block, "# end"])]
    got = line_runs.drop_repeated_lines(spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)).collect()
    kept = {r.doc_id: r.text for r in got}
    assert [kept[i] for i in range(3)] == texts[:3] and kept[3] == "# copy\n# end"


def test_repeated_rows_and_empty_tables(spark):
    text = "\n".join(f"line number {i} of this text" for i in range(5))
    rows = spark.createDataFrame([(1, text, 1, "x", 2), (1, text, 1, "x", 2), (None, text, 1, "x", 2), (None, None, 1, "x", 2)], SCHEMA)
    got = sorted((str(r.doc_id), r.text, r.n_removed) for r in line_runs.drop_repeated_lines(rows).collect() if r.n_lines)
    # The row without an id comes first and keeps its lines; equal rows have one result.
    assert got == [("1", "", 5), ("1", "", 5), ("None", text, 0)]
    assert line_runs.drop_repeated_lines(rows.where("doc_id > 5")).count() == 0
