"""Operators that compare documents or vectors with a whole corpus, against brute force."""

from collections import Counter

import numpy as np
import pytest

from tickhouse.llm import exchange, groups, language_model, near_vectors, passages, repeats


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages; some null, empty, repeated, without blanks or without an id."""
    random = np.random.default_rng(5)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    shared = [" ".join(random.choice(words, 120)) for _ in range(4)]
    texts = []
    for i in range(60):
        own = " ".join(random.choice(words, random.integers(0, 150)))
        cut = random.integers(0, 200)
        texts.append(own + " " + shared[i % 4][cut:] + "\n" + own[: i * 5] if i % 3 else own)
    texts += [None, "", "a" * 3000, "ab" * 900, texts[1], shared[0]]
    return [*enumerate(texts), (1, texts[1]), (None, shared[1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, kept string")


@pytest.fixture(params=[(8 << 20, 4 << 20), (700, 9000)], ids=["one batch", "many batches and shards"])
def sizes(request, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", request.param[0])
    monkeypatch.setattr(exchange, "BATCH_BYTES", request.param[1])


def test_repeated_strings(docs, rows, sizes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected[doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum())] += 1
    found = repeats.remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in found) == expected
    assert repeats.remove_repeated_strings(docs.limit(0)).count() == 0


def test_repeated_passages(docs, rows, sizes):
    split = [(float("inf") if doc_id is None else doc_id, (text or "").split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = Counter()
    for (doc_id, _), (rank, words) in zip(rows, split):
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < rank for j in range(i, i + 13)}
        expected[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)] += 1
    found = passages.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.kept, r.n_removed) for r in found) == expected
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_language_model_beats_single_words(docs, rows):
    found = language_model.score_texts(docs.selectExpr("*", "coalesce(doc_id % 5 = 4, false) as held_out")).collect()
    tokens = [[*(text or "").lower().split(), None] for _, text in rows]
    counts = Counter(t for (doc_id, _), words in zip(rows, tokens) if doc_id is None or doc_id % 5 != 4 for t in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in words) for words in tokens)
    assert sorted(row.base_score for row in found) == pytest.approx(expected)
    assert {row.train_tokens for row in found} == {total}
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_model_smooths_over_all_shards(spark, monkeypatch):
    """A frequent word with few successors gives other words little chance, however many shards there are."""
    random = np.random.default_rng(7)
    # Made-up texts: "terms" is frequent, yet only two words ever follow it in training texts.
    texts = [" ".join(f"w{i} terms {'apply' if i % 3 else 'end'}" for i in random.integers(0, 90, 40)) for _ in range(30)]
    texts.append("terms w5 terms apply")
    docs = spark.createDataFrame([(i, t, i == 30) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tokens = [[*text.split(), None] for text in texts]
    single = Counter(t for words in tokens[:-1] for t in words)
    pairs = Counter(p for words in tokens[:-1] for p in zip(["start", *words], words))
    kinds, context = Counter(a for a, _ in pairs), Counter()
    for (a, _), count in pairs.items():
        context[a] += count
    once, twice = (sum(count == n for count in pairs.values()) for n in (1, 2))
    discount, n = once / (once + 2 * twice), sum(single.values())

    def chance(a, b):
        alone = (single[b] + 0.1) / (n + 0.1 * (len(single) + 1))
        return (max(pairs[a, b] - discount, 0) + discount * kinds[a] * alone) / context[a]

    expected = [sum(np.log10(chance(*p)) for p in zip(["start", *words], words)) for words in tokens]
    for shard_bytes in (1 << 20, 500):
        monkeypatch.setattr(exchange, "SHARD_BYTES", shard_bytes)
        found = {row.doc_id: row.score for row in language_model.score_texts(docs).collect()}
        # Counts are rounded by up to a twentieth, 0.02 in log10 for each token.
        assert all(abs(found[i] - expected[i]) < 0.025 * len(words) for i, words in enumerate(tokens))


def test_elias_fano_finds_every_value():
    for top in (50, 1 << 20, 1 << 60):
        values = np.unique(np.random.default_rng(top).integers(0, top, 500).astype(np.uint64))
        sequence = language_model.EliasFano(values)
        assert (sequence.at(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, values + np.uint64(1), np.array([0, top * 4], np.uint64)])
        assert (sequence.find(asked) == np.searchsorted(values, asked)).all()


def test_near_vectors(spark):
    random = np.random.default_rng(6)
    base = random.standard_normal((40, 24))
    near = np.repeat(base[:10], 6, axis=0) + 0.03 * random.standard_normal((60, 24))
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:5]])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, kept int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    first = np.arange(len(unit))
    for _ in unit:
        first = np.where(linked, first, len(unit)).min(1)
    expected = {i: (int(linked[i].sum()) - 1, int(first[i])) for i in range(len(unit))}
    expected |= {i: (0, i) for i in range(len(unit), len(unit) + len(odd))}
    found = near_vectors.link_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert near_vectors.link_vectors(frame.limit(0)).count() == 0


def test_every_vector_has_a_filter_in_each_code():
    unit = np.random.default_rng(8).standard_normal((300, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = near_vectors.CapFilters(24, 32).decode(unit, threshold=9.0)  # more than any vector scores
    assert all((filters // 32**2).tolist() == [*range(near_vectors.CODES)] for filters in found)


def test_long_chain_is_one_group(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {row.id: row.group for row in groups.connected_groups(links).collect()}
    assert len({found[i] for i in range(301)}) == 1 and found[900] == found[901] != found[0]
