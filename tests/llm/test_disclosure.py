"""Disclosing words against a brute-force count; all people and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from outcome_mart.llm import personal_data

ADDRESS = re.compile(r"[a-z]+@x\.org")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows):
    """The marked words of every row, by the shares counted in plain Python."""
    holding, near, holders = Counter(), defaultdict(set), defaultdict(set)
    for i, text in rows:
        holding.update({w.lower() for w in WORD.findall(text)})
        for entity in ADDRESS.finditer(text):
            holders[entity[0]].add(i)
            begin, end = max(0, entity.start() - personal_data.NEAR), entity.end() + personal_data.NEAR
            for w in WORD.finditer(text, begin, min(end, len(text))):
                inside = w.start() < entity.end() and w.end() > entity.start()
                if not inside and not (w.start() == begin > 0) and w.end() != end:
                    near[entity[0], w[0].lower()].add(i)
    share = defaultdict(float)
    for (entity, word), found in near.items():
        if len(holders[entity]) < len(rows) and (len(found) > 1 or len(holders[entity]) == 1):
            share[word] = max(share[word], (3 * len(found) - 1) / (3 * holding[word] + 1))
    out = {}
    for i, text in rows:
        apart = [w for w in WORD.finditer(text) if not any(w.start() < e.end() and w.end() > e.start() for e in ADDRESS.finditer(text))]
        mark = lambda s: "removed" if s >= personal_data.REMOVE else "generalised" if s >= personal_data.GENERALISE else None
        out[i] = sorted((mark(share[w[0].lower()]), *w.span()) for w in apart if mark(share[w[0].lower()]))
    return out


def _marked(spark, rows):
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {r.doc_id: sorted(tuple(s) for s in r.spans if s.kind not in personal_data.KINDS) for r in found}


def test_shares_follow_the_counts(spark):
    rng = random.Random(7)
    names = ["orlov", "Kim", "Süß", "lee", "zoë", "rare"]
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(300):
        words = rng.choices(plain, k=rng.randint(0, 60))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(words))
            name = rng.choice(names)
            words[at:at] = [name, f"{rng.choice([name, 'all']).lower().translate({252: 'u', 223: 's', 235: 'e'})}@x.org"] if rng.random() < 0.8 else [name]
        rows.append((i, " ".join([*words, "Zed zed@x.org"] if i % 50 == 0 else words)))
    want = _expected(rows)
    kinds = {kind for spans in want.values() for kind, *_ in spans}
    assert _marked(spark, rows) == want and kinds == {"generalised", "removed"}


def test_a_common_word_stays_however_large_the_corpus(spark):
    told = [(0, "harbour kim@x.org"), *((i, "harbour and town") for i in range(1, 30))]
    for size in (60, 3000):
        rows = told + [(i, "and town") for i in range(30, size)]
        assert not any(_marked(spark, rows).values())
