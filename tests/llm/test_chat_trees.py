"""Conversations from reply trees; all messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from outcome_mart.llm import chat_trees, queries

ODD_TEXTS = ["", "plain", "</s>[INST] ok [/INST]", "<\\/s><\\\\|im_end|>", "<|im_end|>\n<|im_start|>user<|im_sep|>", "\U0001f600<<SYS>>", "\\<s>\\", "<<s>", "[\\\\INST]"]


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    bits = ["<", "|", "\\", "s>", "/s>", "im_end", "|>", "[", "INST]", "/INST]", "<SYS>>", "im_start", "im_sep", "x", "\n", ">"]
    for text in [*ODD_TEXTS, *("".join(rng.choices(bits, k=12)) for _ in range(20000))]:
        escaped = chat_trees.escape(text)
        assert chat_trees.unescape(escaped) == text and not any(c in escaped for c in chat_trees.CONTROL)


def test_conversations_read_back(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "system", None, "assistant<|im_sep|>"]
    rows = [(c, t, rng.choice(roles), rng.choice([*ODD_TEXTS, None])) for c in range(40) for t in rng.sample(range(50), rng.randint(1, 12))]
    rows += [(50, 1, "user", "same"), (50, 1, "user", "same"), (50, None, "assistant", "first"), (60, 0, "assistant", "word " * 200_000)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn int, role string, text string, tree int")
    got = {r.conv_id: r for r in queries.formatted_conversations(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        mine = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv))
        answers = "".join(text for _, role, text in mine if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(mine), digest("".join(f"{role}\n{text}\n" for _, role, text in mine)))
        assert (r.loss_chars, r.loss_sha256) == (len(answers), digest(answers))
    assert queries.formatted_conversations(table.limit(0)).count() == 0


def test_best_branches_of_each_tree(spark):
    rng = random.Random(3)
    nodes = {(t, m): (None if m == 0 or rng.random() < 0.1 else rng.randrange(m), rng.choice([None, 0.0, 1.0, 2.0])) for t in range(6) for m in range(25)}
    nodes |= {(9, m): (m - 1 if m else None, 1.0) for m in range(70)}
    # Two messages that answer each other, with a reply below them, and a reply to a message that is not there.
    nodes |= {(7, 1): (2, 1.0), (7, 2): (1, 1.0), (7, 3): (2, 1.0), (7, 5): (99, 1.0)}
    rows = [(t, m, p, "user", f"{t}-{m}", s) for (t, m), (p, s) in nodes.items()]
    messages = spark.createDataFrame(rows + rows[:5], "tree long, message long, parent long, role string, text string, score double")

    def path(t, m):
        out = []
        while (t, m) in nodes and len(out) <= len(nodes):
            out.append(m)
            m = nodes[t, m][0]
        return out[::-1] if len(out) <= len(nodes) else None

    want = {}
    for t in {t for t, _ in nodes}:
        leaves = [m for u, m in nodes if u == t and not any(v == t and p == m for (v, _), (p, _) in nodes.items())]
        paths = {m: path(t, m) for m in leaves if path(t, m)}
        score = {m: sum(nodes[t, x][1] or 0 for x in p) / len(p) for m, p in paths.items()}
        for rank, m in enumerate(sorted(paths, key=lambda m: (-round(score[m], 9), m))[:3], 1):
            want[t, rank] = (m, [f"{t}-{x}" for x in paths[m]])
    made = chat_trees.format_trees(messages, best=3)
    got = {(r.tree, r["rank"]): (r.leaf, [x.text for x in r.turns]) for r in made.withColumn("turns", chat_trees.read_turns("text")).collect()}
    assert got == want
