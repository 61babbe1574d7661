"""Word frequencies of sources against a plain version on texts made up for the tests."""

import re
from collections import Counter, defaultdict

import pytest

from platewise.llm import divergence

ROWS = [(i, " ".join(f"W{'abcdefghij'[(i * k) % 10]}{'xyz'[k % 3]}" for k in range(i % 23)), ["en", "de", None][i % 3],
         ["a", "b", "é", None, "d"][i % 5]) for i in range(150)]
ROWS += [(200, None, "fr", "a"), (201, "", "fr", "b"), (202, "1 2 3", "", "a"), (203, "Über straße Über", "en", "a"), (203, "wax", "en", "a")]


def plainly(rows, least, top):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10 ** 9 * (count[w] + 5) // total for w in kept}
        by, whole = {source: shares(c) for source, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(by[s][w] - by[o][w]) for w in kept), o.encode()) for o in own if o != s]
            terms = [(whole[w] - by[s][w], w.encode()) for w in kept if own[s][w] and by[s][w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return Counter(out)


@pytest.mark.parametrize("words, sources", [(1024, 64), (4, 2)])
def test_audit(spark, monkeypatch, words, sources):
    monkeypatch.setattr(divergence, "BLOCK_WORDS", words)
    monkeypatch.setattr(divergence, "GROUP_SOURCES", sources)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").repartition(3)
    assert Counter(map(tuple, divergence.audit(docs, least_docs=5, top=4).collect())) == plainly(ROWS, 5, 4)


def test_shares_of_very_large_counts():
    count, total = 3 * 10 ** 13, 7 * 10 ** 14
    assert divergence._price(divergence.np.array([count]), total, 10)[0] == 1 + 10 ** 9 * (count + 5) // (total + 50)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
