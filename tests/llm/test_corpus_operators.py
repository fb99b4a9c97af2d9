"""Corpus operators against brute-force versions, on small made-up rows with nulls, repeats and empty texts."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from outcome_mart.llm import backoff, bit_filters, line_runs, neighbours, packing, personal_data, phrase_index, quality, simhash, storage, token_files, urls
from outcome_mart.llm.components import _star, components

WORDS = "The and of a1 \u00c9t\u00e9 na\u00efve x, one-two THREE four five six".split()


def _texts(seed, n=60):
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(WORDS, k=rng.randint(1, 14))) for _ in range(25)]
    texts = [rng.choice(["\n", " ", "\n "]).join(rng.choices(lines, k=rng.randint(0, 6))) for _ in range(n)]
    return [*texts, None, "", " \n\t", texts[0], "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(_texts(1))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines long")


def _rows(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_lines(docs):
    key = lambda line: _lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in _rows(docs):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    want = {i: "\n".join(x for x in (t or "").split("\n") if last.get(key(x), i) == i) for i, t in _rows(docs)}
    got = line_runs.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in got.collect()} == want and any(last)
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def test_phrases(spark, docs):
    items = spark.createDataFrame([(1, "four FIVE six"), (2, " ".join(WORDS * 2)), (3, None), (None, "the and"), (4, "never said")], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = []
    for i, text in ((r.item_id, r.text) for r in items.collect()):
        w = word.findall(_lower(text))
        windows += [(i, w[a : a + 4]) for a in range(max(1, len(w) - 3))] if w else []
    found = {r.doc_id: r for r in phrase_index.find_phrases(phrase_index.build_index(docs), items, window=4).collect()}
    for i, text in _rows(docs):
        w, hit, named = word.findall(_lower(text)), set(), set()
        for item, window in windows:
            for a in range(len(w) - len(window) + 1):
                if w[a : a + len(window)] == window:
                    hit.update(range(a, a + len(window)))
                    named |= {item} - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(named))


def test_near_matches_allow_words_out_of_place(spark):
    docs = spark.createDataFrame([(1, "red green very blue"), (2, "red x y z green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), items, slop=1).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in found] == [([], [7]), ([], [])]


def test_near_duplicate_groups(docs, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)
    prints = {}
    for i, text in _rows(docs):
        w = _lower(text).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[a : a + 4]), 42) for a in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_links_are_found_without_sending_tables_to_the_driver(spark):
    distinct = spark.range(20).withColumnRenamed("id", "fingerprint")
    plan = simhash.links(distinct)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(90, 95), (95, 90), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(90, 90), (95, 90)}
    assert components(links.limit(0)).count() == 0


def test_components_are_found_without_sending_tables_to_the_driver(spark):
    links = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    for larger in (True, False):
        plan = _star(links, larger)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_scores(docs, order, monkeypatch):
    monkeypatch.setattr(backoff, "PARTITION", 500)
    texts = {i: _lower(t).encode().split() for i, t in _rows(docs)}
    counts = Counter(tuple(w[a : a + n]) for w in texts.values() for n in range(1, order + 1) for a in range(len(w) - n + 1))
    total = sum(map(len, texts.values()))

    def word(w, j):
        for given_up, n in enumerate(range(min(order, j + 1), 1, -1)):
            gram = tuple(w[j - n + 1 : j + 1])
            if counts[gram] >= 2:
                return 0.4**given_up * counts[gram] / counts[gram[:-1]]
        return 0.4 ** min(order - 1, j) * counts[(w[j],)] / total

    for r in backoff.score(docs, order).collect():
        w = texts[r.doc_id]
        assert r.n_words == len(w) and r.log_score == pytest.approx(sum(math.log(word(w, j)) for j in range(len(w))), rel=1e-5, abs=1e-5)


def test_personal_data_is_found_and_sanitised(spark):
    rng = random.Random(3)
    parts = ["1", "23", "@", "b.c", "-", " ", ".", "+", "\u00e9", "_", "255", "+12", "4111111111111111", "a@b.c", "1.2.3.4", "(", "\n"]
    made_up = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(500)] + [(500, None)]
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p or 0) < 256 for p in value.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for r in personal_data.find_personal_data(spark.createDataFrame(made_up, "doc_id long, text string")).collect():
        want = [(k, m.start(), m.end()) for k, p in kinds for m in re.finditer(p, made_up[r.doc_id][1] or "") if valid(k, m[0])]
        assert [tuple(s) for s in r.spans if s.kind in personal_data.KINDS] == want

    # An invented person who always stands beside the same address.
    texts = [(i, f"Kim Orlov wrote mail kim@x.org now {i}") for i in range(4)] + [(9 + i, "now wrote mail") for i in range(20)]
    told = spark.createDataFrame(texts, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(told, personal_data.find_personal_data(told)).collect()}
    assert clean[2] == "  wrote mail [email] now 2" and clean[9] == "now wrote mail"


def test_identifiers_of_a_single_document_are_judged(spark):
    # An invented person whose address stands in one document only.
    texts = [(0, "Kim Orlov wrote mail kim@x.org now")] + [(i, "now wrote mail") for i in range(1, 40)]
    told = spark.createDataFrame(texts, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(told, personal_data.find_personal_data(told)).collect()}
    assert clean[0] == "[generalised] [generalised] wrote mail [email] now" and clean[1] == "now wrote mail"


def test_disclosing_words_are_found_everywhere(spark):
    # An invented person, named beside the address, far from it and in a text without it.
    far = "so it goes \u00e9t\u00e9 \U0001f600 " * 60
    texts = [(i, f"Orlov wrote mail kim@x.org now {far}ORLOV, {far}orlov") for i in range(4)] + [(5, f"{far}by Orlov"), (5, f"{far}by Orlov")]
    texts += [(9 + i, f"now wrote mail {far}") for i in range(60)]
    told = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind not in personal_data.KINDS] for r in personal_data.find_personal_data(told).collect()}
    for i, text in texts:
        assert [s[1:] for s in found[i]] == [m.span() for m in re.finditer("(?i)orlov", text)]


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((3000, 24)).astype(np.float32)
    points[100:140] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 24), (5100, [float("nan")] * 24), (5200, [1.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = defaultdict(list)
    for r in neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), distance))[:10].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 3000, 100)) and got[100] == list(range(101, 111)) and hits >= 0.9 * 300


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(i, [float(i + 1)] * (2 + i % 3)) for i in range(0, 350, 50)] + [(1, [5.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(neighbours.build_index(vectors), vectors).collect()
    length = {i: len(v) for i, v in rows}
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in length for b in length if a != b and length[a] == length[b]}
    assert all(r.score == pytest.approx(abs(r.query_id - r.vec_id) * length[r.vec_id] ** 0.5) for r in found)


def test_bucket_lengths_are_optimal(spark):
    rng = random.Random(1)
    for _ in range(100):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 7)))
        counts, buckets = [rng.randint(1, 9) for _ in lengths], rng.randint(1, 8)
        padded = lambda ends: sum(c * min(e for e in ends if e >= x) for x, c in zip(lengths, counts))
        options = [(*e, lengths[-1]) for k in range(min(buckets, len(lengths))) for e in itertools.combinations(lengths[:-1], k)]
        assert padded(packing.bucket_lengths(lengths, counts, buckets)) == min(map(padded, options))
    sizes = spark.createDataFrame([(i, n) for i, n in enumerate([0, None, 5, 5, 7, 30, 12, 1])], "doc_id long, n_tokens long")
    rows = packing.pack(sizes, max_length=10, buckets=2, batch_tokens=20).collect()
    assert Counter({r.doc_id: 0 for r in rows}) == Counter({i: 0 for i in range(8)}) and sum(r.n_tokens for r in rows) == 60
    fullest = Counter((r.bucket_length, r.batch) for r in rows if r.bucket_length)
    assert all(n * length <= 20 for (length, _), n in fullest.items())


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(WORDS[:8], k=80)) for _ in range(120)]
    bad = [" ".join(f"{rng.randint(0, 10**6)}%%" for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *bad, None])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    keep = {r.doc_id: r.keep for r in quality.classify(docs, labels).collect()}
    assert sum(keep[i] for i in range(60, 120)) >= 57 and not any(keep[i] for i in range(120, 141))
    assert all(r.keep for r in quality.classify(docs.limit(5), labels.limit(0)).collect())


def test_all_trusted_documents_train_the_quality_model(spark):
    docs = spark.range(10_000).selectExpr("id as doc_id", "concat('a', id, ' b', id, ' b', id) as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    trained = docs.where("pmod(xxhash64('fold', doc_id), 2) = 0").count()
    few, all_held = ({r.doc_id: r.log_perplexity for r in quality.classify(docs, labels, max_held=n).collect()} for n in (100, 1 << 20))
    middle = (min(all_held.values()) + max(all_held.values())) / 2
    assert sum(x < middle for x in all_held.values()) == trained > 4000
    assert few.keys() == all_held.keys() and all(abs(few[i] - all_held[i]) < 1e-5 for i in few)


def test_some_word_pairs_are_held_and_others_joined(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i % 190, " ".join(rng.choices(WORDS, k=i % 60)), "en") for i in range(200)] + [(None, "one", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    scores = [sorted(((r.doc_id or -1, r.log_perplexity or 0, r.least_perplexity or 0) for r in quality.classify(docs, labels, max_held=n).collect())) for n in (0, 30, 1 << 20)]
    for some in scores[:2]:
        assert len(some) == 201 and all(abs(x - y) < 1e-4 for a, b in zip(some, scores[2]) for x, y in zip(a, b))


def test_each_language_has_its_own_limit(spark):
    rng = random.Random(4)
    plain = [(i, " ".join(rng.choices(WORDS[:3], k=80)), "en") for i in range(100)]
    varied = [(100 + i, " ".join(str(rng.randint(0, 500)) for _ in range(80)), "de") for i in range(100)]
    docs = spark.createDataFrame([*plain, *varied, (200, varied[0][1], "en"), (201, plain[0][1], "fr")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert got[0].limit < got[201].limit <= got[100].limit and got[201].keep and not got[200].keep


def test_url_rules_and_filter(spark):
    model = urls.train(spark.createDataFrame(urls.LABELLED_URLS, "url string, label int"))
    cases = {"http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://xcom/a": ("xcom", "/a", None, "allow"), "https://free-casino.example.org/en": ("free-casino.example.org", "/en", None, "block"),
             None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "x://b.com#f": ("b.com", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(pages, model, ["com/", "www.example.com/en/"], ["example.com/en/"]).collect()}
    assert got == dict(enumerate(cases.values()))


def test_token_files_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 7)
    rng, want = random.Random(1), []
    for name in "abcdefgh":
        tokens = np.array(rng.choices(range(5), k=rng.choice([0, 1, 7, 40])), "<u4")
        tokens.tofile(tmp_path / name)
        ends = np.flatnonzero(tokens == 0).tolist()
        starts = [0, *(e + 1 for e in ends)]
        want += [(name, i, s, e - s, True) for i, (s, e) in enumerate(zip(starts, ends))]
        want += [(name, len(ends), starts[-1], len(tokens) - starts[-1], False)] if starts[-1] < len(tokens) else []
    got = token_files.count_tokens(spark, str(tmp_path), separator=0, width=4)
    assert sorted((r.path[-1], *r[1:]) for r in got.collect()) == want


def _shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(storage.SHUFFLE_CLEANUP)
    rows = storage.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
    for _ in range(50):  # Spark deletes them in the background
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
    assert rows.count() == 7 and spark.conf.get(storage.SHUFFLE_CLEANUP) == setting


def test_dropped_rows_are_found_without_shuffling_the_others(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("text"))
    rows = rows.unionAll(rows.limit(10))
    dropped = rows.where("cast(text as long) % 10 = 3").select("key").distinct()
    kept = bit_filters.without(rows, dropped, "key")
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in rows.collect() if int(r.text) % 10 != 3)
    assert bit_filters.without(rows, dropped.limit(0), "key").count() == 5010
    doubtful = rows.where(bit_filters.may_be_in(dropped)(F.col("key")))
    assert 500 <= doubtful.count() < 600
