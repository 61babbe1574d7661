"""Rearranged texts against a plain version on texts made up for the tests."""

import hashlib
import re

import pytest

from platewise.llm import fill_in_middle

TEXTS = [None, "", "a", "one two, three", "ü€\U0001f600 and a", "has <S> itself", "x" * 300, "ab1 " * 500, "word " * 90_000, "<P", "P>"]
ROWS = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(66)] + [(3, TEXTS[3], "x"), (None, "no id here", "x")]


def plainly(i, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    draw = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    first, middle, last = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, len(units))))
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if draw[3] % 100 < 20:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1 << 16, 5])
def test_rearranged_and_restored(spark, frame_bytes):
    rows = [r for r in ROWS if frame_bytes > 5 or len(r[1] or "") < 5000]
    made = fill_in_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string, frames string"), frame_bytes=frame_bytes)
    got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", fill_in_middle.text_of(), fill_in_middle.text_of(form="form"),
                      fill_in_middle.digest_of(), fill_in_middle.digest_of(form="form")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, *(p := plainly(i, t)), t or "", sha(p[-1]), sha(t or "")) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id string, text string")).count() == 0
