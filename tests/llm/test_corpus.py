"""Corpus operators against brute-force versions on small texts made up for the tests."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platewise.llm import (
    byte_repeats,
    decontamination,
    lines,
    mixing,
    near_copies,
    passages,
    quality,
    sharding,
    surrogates,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, size long, shard string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"w{i * i % 97}" for i in range(120))
EDITED = BASE.replace("w49 ", "other ", 1)
# Null and empty texts, a long one, ties, repeated rows, a null id, and clashing columns.
TEXTS = [
    (1, BASE, "a"), (2, BASE, "a"), (3, EDITED, None), (3, EDITED, None), (4, None, "b"), (5, "", "b"),
    (6, "Ünïcode shared line of text\n" + BASE[40:300], "b"), (7, " ünïcode shared line of text\t\nx", "c"),
    (8, "x\n\n shared LINE of text here \nshared line of text here", "c"), (9, "shared line of text here", "a"),
    (10, "shared line of text here\n", None), (11, "ab " * 3000, "a"), (12, "a", "a"), (None, BASE[:200], "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, s, 7, "x", "y") for i, t, s in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(df):
    return Counter(tuple(tuple(map(tuple, x)) if isinstance(x, list) else x for x in r) for r in df.collect())


def spans(mask):
    edges = [i for i in range(len(mask) + 1) if (i < len(mask) and mask[i]) != (i > 0 and mask[i - 1])]
    return tuple(zip(edges[::2], edges[1::2], strict=True))


@pytest.mark.parametrize("length", [200, 21])
def test_byte_repeats(docs, length):
    texts = [(i, (t or "").encode()) for i, t, _ in TEXTS]
    seen = Counter(b[p:p + length] for _, b in texts for p in range(len(b) - length + 1))
    want = Counter()
    for i, b in texts:
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = [True] * length
        want[i, len(b), spans(gone), bytes(x for x, g in zip(b, gone, strict=True) if not g)] += 1
    assert Counter((a, b, c, bytes(d)) for (a, b, c, d), n in bag(byte_repeats.cut_repeats(docs, length=length)).items() for _ in range(n)) == want


@pytest.mark.parametrize("window", [50, 6])
def test_passages(docs, window):
    texts = [(i, WORD.findall(t or "")) for i, t, _ in TEXTS]
    rank = lambda i: -1 if i is None else i
    least = {}
    for i, w in texts:
        for p in range(len(w) - window + 1):
            key = tuple(w[p:p + window])
            least[key] = min(least.get(key, rank(i)), rank(i))
    want = Counter()
    for i, w in texts:
        gone = [False] * len(w)
        for p in range(len(w) - window + 1):
            if least[tuple(w[p:p + window])] < rank(i):
                gone[p:p + window] = [True] * window
        want[i, len(w), spans(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)] += 1
    assert bag(passages.drop_passages(docs, window=window, filter_bits=16)) == want


@pytest.mark.parametrize(("keep", "bits"), [("first", 20), ("last", 9)])
def test_lines(docs, keep, bits):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    found = defaultdict(set)
    for i, t, _ in TEXTS:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20 and i is not None:
                found[key(line)].add(i)
    choose = min if keep == "first" else max
    want = Counter()
    for i, t, _ in TEXTS:
        own = (t or "").split("\n")
        kept = [x for x in own if len(found.get(key(x), ())) < 3 or choose(found[key(x)]) == i]
        want[i, len(own), len(own) - len(kept), "\n".join(kept)] += 1
    assert bag(lines.drop_lines(docs, keep=keep, filter_bits=bits)) == want


def test_near_copies(docs):
    sets = {}
    for i, t, _ in TEXTS:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[p:p + 5]) for p in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = Counter((i, len(sets[i]), group.get(i), i is None or group[i] == i) for i, _, _ in TEXTS)
    assert bag(near_copies.find_near_copies(docs)) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id < 6").collect()) == [1, 4, 5]


def test_quality(docs):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, t, _ in TEXTS:
        w, own = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(w[p:p + 3]) for p in range(len(w) - 2))
        repeat = {q for p in range(len(w) - 2) if runs[tuple(w[p:p + 3])] > 1 for q in range(p, p + 3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(own) - len(set(own)), len(repeat))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeat) > 50 * len(w))
    assert quality.keep_good(docs).columns == docs.columns


def test_benchmark(spark, docs):
    items = spark.createDataFrame([(1, BASE[30:90]), (2, "Shared, line"), (3, None), (4, "...")], "item_id int, text string")
    alnum = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: alnum.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams = {tuple(w[p:p + min(10, len(w))]): str(i) for i, w in ((1, split(BASE[30:90])), (2, ["shared", "line"]))
             for p in range(max(1, len(w) - 9))}
    want = Counter()
    for i, t, _ in TEXTS:
        w, hit, names = split(t), set(), set()
        for gram, name in grams.items():
            for p in range(len(w) - len(gram) + 1):
                if tuple(w[p:p + len(gram)]) == gram:
                    hit |= set(range(p, p + len(gram)))
                    names.add(name)
        want[i, len(w), tuple(sorted(hit)), tuple(sorted(names))] += 1
    for limit in (1 << 20, 40):  # in one scan and in several
        found = decontamination.find_benchmark(docs, items, max_broadcast_bytes=limit).select("doc_id", "contamination.*")
        assert Counter((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in found.collect()) == want
    cleaned = {r.doc_id: r.text for r in decontamination.remove_benchmark(docs, items, spans=True).collect()}
    assert cleaned[4] is None and cleaned[9].strip() == "of text here"


def test_mix(docs, none):
    rows = mixing.mix(docs, block_words=4).collect()
    by = defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by[r.source].append(r)
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
        assert own[0].source_size == sum(r.size for r in own)
    assert abs(sum(own[0].target for own in by.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    assert bag(mixing.mix(docs.repartition(5), block_words=4)) == Counter(map(tuple, rows))
    assert mixing.mix(none).count() == 0


def test_highest_quotients(spark):
    votes = spark.createDataFrame([("a", 53, 7), ("b", 24, 7), ("c", 23, 7)], "party string, votes int, seats int")
    got = {r.party: r.quota for r in mixing.apportion(votes, None, "votes", "seats", ["party"]).collect()}
    assert got == {"a": 3, "b": 2, "c": 2}


@pytest.mark.parametrize("limit", [1 << 20, 700])
def test_shards(docs, none, limit):
    sizes, counts = Counter(), Counter()
    rows = sharding.shard(docs, max_bytes=limit).collect()
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode())
        counts[r.shard] += 1
    assert len(rows) == len(TEXTS)
    assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= limit or counts[r.shard] == 1) for r in rows)
    assert sharding.shard(none).count() == 0


def test_surrogates(spark):
    # Invented persons, numbers and credentials.
    text = "Write to jo.doe7@mail.test or +1 (202) 555-0143, card 4539578763621486, Mrs. Ada Stone. password=abcd1234efgh"
    rows = [(1, text), (2, "jo.doe7@mail.test and al.roe8@mail.test"), (3, None), (4, ""), (4, "")]
    out = {r.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for secret in ("jo.doe7", "555-0143", "4539578763621486", "Stone", "abcd1234efgh"):
        assert secret not in out[1].text
    first = re.search(r"\S+@\S+", out[1].text)[0]
    one, two = re.findall(r"\S+@\S+", out[2].text)
    assert first == one != two
    assert "Mrs. " in out[1].text and out[3].text is None and out[4].text == ""
    digits = [int(c) for c in re.search(r"card (\d{16})", out[1].text)[1]][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_toxicity(spark):
    # Made-up insults mark the texts labelled toxic.
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 40}" for k in range(30)) + (f" zorkle grunth{i % 3}" if i % 4 == 0 else ""))
            for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scores[400] < 0.5 and scores[400] == scores[401]


def test_rare_toxic_words(spark):
    # Made-up insults, each in a few texts only, mark the texts labelled toxic.
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 40}" for k in range(30)) + (f" {'zgkvp'[i // 4 % 5] * 4}unth" if i % 4 == 0 else ""))
            for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.where("doc_id < 140").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = []
    for limit in (1 << 20, 0):  # with the words in every task, and joined to the texts
        model = toxicity.fit(documents, labels, max_broadcast=limit)
        found.append({r.doc_id: r.score for r in toxicity.score(documents, model).collect()})
        assert all((found[-1][i] >= 0.5) == (i % 4 == 0) for i in range(140, 200))
    assert found[0] == pytest.approx(found[1])


def test_ordinary_words_count(spark):
    # Made-up texts that only many slight differences tell apart: no word is favoured by a factor of 2.7.
    rows = [(i, " ".join(f"{'even' if (i * 31 + k * 17) % 10 < (6 if i % 2 else 4) else 'odd'}{k % 3}" for k in range(200))) for i in range(200)]
    rows = [(i, f"{t} id{i}") for i, t in rows]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.where("doc_id < 140").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(140, 200))


def test_copies_that_outgrow_a_shard(spark):
    # Made-up copies of one text, in more tasks than one.
    docs = spark.createDataFrame([(1, "same text ")] * 50 + [(2, "other")], "doc_id long, text string").repartition(4)
    rows = sharding.shard(docs, max_bytes=70).collect()
    counts = Counter(r.shard for r in rows if r.doc_id == 1)
    assert len(rows) == 51 and sorted(counts.values()) == [1] + [7] * 7
    assert all(r.shard_bytes == 10 * counts[r.shard] for r in rows if r.doc_id == 1)


def test_secrets_of_any_case_and_length(spark):
    # Made-up credentials.
    secrets = ["AB12" + "9C3D" * 9, "abcd1234" * 50, "Zyxwvuts", "0123456789abcdef" * 8, "QWERTYUIOP"]
    text = 'TOKEN = "{}" secret={} Password: {} sum {} API_KEY={}'.format(*secrets)
    out = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert out.n_replaced == 5 and len(out.text) == len(text)
    assert not any(secret[-8:] in out.text for secret in secrets) and "AB12" not in out.text


def test_more_names_than_short_surrogates(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "den"])  # 16 surnames of four syllables
    stored = iter(range(12))
    monkeypatch.setattr(surrogates, "store", lambda df, name, put=surrogates.store: (next(stored), put(df, name))[1])
    names = spark.createDataFrame([(f"Mr S{chr(97 + i)}one",) for i in range(26)], "value string")
    assert len({r.surrogate for r in surrogates.draw_surrogates(names, "key").collect()}) == 26


def test_names_without_title(spark):
    # Invented persons.
    text = "Ada Stone came. Mrs Ada Stone's car is old; Stone sold it, said Mr O'Hara. Stones stay, O'Hara too."
    out = surrogates.replace_entities(spark.createDataFrame([(1, text), (2, "Stone 7")], "doc_id long, text string")).collect()
    out = {r.doc_id: r for r in out}
    given, last, other = re.search(r"Mrs (\w+) (\w+)'s car.* Mr (\w+)\.", out[1].text).groups()
    assert out[1].text == (f"{given} {last} came. Mrs {given} {last}'s car is old; {last} sold it, said Mr {other}. "
                           f"Stones stay, {other} too.")
    assert out[1].n_replaced == 5 and "Stone" not in (last, other) and out[2].text == "Stone 7"


def test_phone_numbers_of_other_countries(spark):
    # Made-up numbers.
    numbers = ["+49 30 1234567", "+33 1 23 45 67 89", "+44 20 7946 0958", "+34912345678", "030 1234567", "01 23 45 67 89", "(020) 7946 0958"]
    rows = [(i, f"Call {n}, please") for i, n in enumerate(numbers)] + [(99, "On 01.02.2024, or 03/04/2025 10:30")]
    out = {r.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, n in enumerate(numbers):
        new = out[i].text[5:-8]
        assert out[i].n_replaced == 1 and new != n and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", n)
        assert new[:3] == n[:3] if n[0] == "+" else new.lstrip("(")[0] == "0"
    assert out[99].text == rows[-1][1]


def test_benchmark_ids(spark, docs):
    rows = [(None, "ab ab ab"), (7, "shared line"), (7, "of text here")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    for limit in (1 << 20, 12):  # in one scan and in several
        found = decontamination.find_benchmark(docs, items, max_broadcast_bytes=limit)
        found = {r.doc_id: r.contamination for r in found.collect()}
        assert len(found[11]["hit"]) == 3000 and found[11]["items"] == []
        assert found[9]["items"] == ["7"]


def test_empty_tables(none):
    for run in (byte_repeats.cut_repeats, passages.drop_passages, lines.drop_lines, near_copies.find_near_copies,
                quality.judge, surrogates.replace_entities):
        assert run(none).count() == 0


def test_all_spellings_of_a_number_get_one_surrogate(spark):
    # Invented numbers.
    text = "+1 202 555 0143, +1-202-555-0143, (202) 555-0143; 4539 5787 6362 1486 4539578763621486; 123-45-6789"
    out = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), key="k").first()
    phones, cards, number = out.text.split("; ")[0].split(", "), *out.text.split("; ")[1:]
    digits = {re.sub(r"^\+1|\D", "", p) for p in phones}
    assert len(digits) == 1 and digits != {"2025550143"}
    assert cards.replace(" ", "")[:16] == cards.replace(" ", "")[16:] and number != "123-45-6789" and out.n_replaced == 6


def test_very_long_addresses(spark):
    out = surrogates.replace_entities(spark.createDataFrame([(1, "x a@b" + ".c" * 20_000 + " y")], "doc_id long, text string")).first()
    assert out.n_replaced == 1 and len(out.text) < 50


def test_surrogates_get_longer_when_all_are_taken(spark):
    values = spark.range(10 ** 4).selectExpr("concat('1.2.', id div 100, '.', id % 100) value")
    assert surrogates.draw_surrogates(values, "key").select("surrogate").distinct().count() == 10 ** 4
