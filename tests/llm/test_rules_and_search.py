"""Repetition rules, ranked search and conversation repair, against plain versions of each."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from tickhouse.llm import conversations, repetition, search


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated lines and passages, blank, missing, very long and odd ones among them."""
    random = np.random.default_rng(3)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    made = []
    for i in range(120):
        lines = [" ".join(random.choice(words, random.integers(0, 12))) for _ in range(random.integers(1, 30))]
        made.append("\n".join(lines + lines[: i % 5]))
    return [*made, None, "", " \n\t", "x" * 5000, "same words here " * 400, made[3], "a#b $5\r\na#b $5\n\n"]


def test_repetition_rules(spark, texts):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\f")]
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        row, chars = found[i], sum(map(len, words))
        counts = len(words), chars, len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        shares = []
        for n in range(5, 11):  # characters inside runs that occurred earlier
            seen, inside = set(), set()
            for j in range(len(words) - n + 1):
                run = tuple(words[j : j + n])
                inside |= {*range(j, j + n)} if run in seen else set()
                seen.add(run)
            shares.append(sum(len(words[j]) for j in inside) / max(chars, 1))
        assert math.isclose(row.repeated_run_share, max(shares), abs_tol=1e-9)
        tops = [0.0]
        for n in range(2, 5):
            runs = Counter(tuple(words[j : j + n]) for j in range(len(words) - n + 1))
            tops += [often * len("".join(run)) / chars for run, often in runs.items() if often > 1]
        assert math.isclose(row.top_run_share, max(tops), abs_tol=1e-9)
        if row.kept:
            assert not row.base_failed and all(100 * s <= limit for s, limit in zip(shares, (15, 14, 13, 12, 11, 10)))
    assert {found[i].kept for i in range(120)} == {True, False}
    kept = repetition.keep_varied_texts(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert repetition.judge_repetition(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_bytes, trial", [(1 << 20, 1000), (700, 10)])
def test_ranked_search(spark, texts, monkeypatch, part_bytes, trial):
    monkeypatch.setattr(search, "TRIAL_DOCUMENTS", trial)
    ids = [*range(len(texts) - 2), None, 4]  # one document lacks an id, two share one
    queries = [("a", texts[0][:80]), ("b", "W7É w3 W3 w3"), ("c", None), ("d", " ,"), ("e", "unheard"), (None, texts[5]), ("a", texts[9]), ("b", "W7É w3 W3 w3")]
    docs = spark.createDataFrame([(i, text, 1) for i, text in zip(ids, texts)], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*query, 1) for query in queries], "item_id string, text string, rank int")

    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [Counter(terms(text)) for text in texts]
    n_docs, all_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    expected = []
    for item, text in {*queries}:
        scores = []
        for doc_id, own in zip(ids, counts):
            damping = 75 + 25 * own.total() * n_docs // all_terms
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts) + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * damping))
            scores.append((-score, doc_id is None, doc_id))
        expected += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:7], 1) if score < 0]
    found = search.rank_documents(docs, asked, most=7, part_bytes=part_bytes)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert search.rank_documents(docs.limit(0), asked).count() == 0 == search.rank_documents(docs, asked.limit(0)).count()


def cheapest(turns):
    """Cost, audit and result of the best repair, from all edits of ever longer beginnings."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def with_insertions(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                for letter in set(follow[state]) & set("ua"):
                    way = cost + 2, audit + "I", [*out, names[letter] + ":"]
                    best[letter] = min(way, best.get(letter, way))
        return best

    best = {"": (0, "", [])}
    for role, text, fault in turns:
        ways = []
        for state, (cost, audit, out) in with_insertions(best).items():
            ways.append((state, (cost + 3, audit + "D", out)))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                if role[:1] and role[0] in follow[state]:
                    ways.append((role[0], (cost + late, audit + "K", [*out, f"{role}:{text}"])))
                ways += [(c, (cost + 2 + late, audit + "R", [*out, f"{names[c]}:{text}"])) for c in set(follow[state]) & set("ua")]
        best = {state: min(way for at, way in ways if at == state) for state, _ in ways}
    best = with_insertions(best)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("block", [3, 8192])
def test_conversation_repair(spark, monkeypatch, block):
    """Made-up turns in every order of roles, some blank, cut off, repeated or without a number."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    random = np.random.default_rng(8)
    roles, said = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "cut off", " \n", "", None, "Why? "]
    talks = {i: [(n, role, f"{n}.") for n, role in enumerate(order)] for i, order in enumerate(itertools.product(roles[:3], repeat=4))}
    for i in range(100, 160):
        talks[i] = [(None if random.random() < 0.1 else int(random.integers(0, 30)), random.choice(roles), random.choice(said)) for _ in range(random.integers(1, 25))]
    talks[None] = [(1, "user", "Same.")] * 5
    rows = [(conv_id, *turn, "extra") for conv_id, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")
    found = {r.conv_id: r for r in conversations.report_conversations(frame, ids).collect()}
    repaired = Counter((r.conv_id, r.role, r.text) for r in conversations.repair_conversations(frame).collect() if r.edit != "D")
    expected_rows = Counter()
    for conv_id, turns in talks.items():
        turns = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in turns]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
        judged, seen = [], set()
        for _, role, text in turns:
            told = text.strip(" \t\n\r\x0b\f")
            fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, out = cheapest(judged)
        numbers = {n for n, *_ in turns if n is not None}
        faults = Counter(fault for *_, fault in judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert tuple(found[conv_id]) == (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest)
        expected_rows.update((conv_id, *line.split(":", 1)) for line in out)
    assert repaired == expected_rows
    assert tuple(found[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversations.report_conversations(frame.limit(0)).count() == 0
