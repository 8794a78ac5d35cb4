"""Operators on single texts against plain versions of their rules."""

import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tickhouse.llm import decontamination, pieces, quality, secret_scan, simhash, token_files

# Texts made up for these tests, odd ones among them.
TEXTS = ["", " ", "a", "a  b", " a\n b ", "naïve café\tx", "漢字 and ▁ marks <s>", "One two three. " * 40, "x" * 3000, None,
         "One two three. " * 40, "don't stop, it's 12:30!\n\n  end", "one <|endoftext|>two<|endoftext|>"]
SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids and texts, repeated rows, and a column named like a result."""
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_match_the_library(docs, empty):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.encode_pieces(docs, model).collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.piece_ids)
    assert pieces.encode_pieces(empty, model).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, 2, str(tmp_path / "files"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda row: row.start)
    texts, start = {row.doc_id: row.text for row in docs.collect()}, 0
    assert [row.doc_id for row in found] == [None, *sorted([*range(len(TEXTS)), 7])]
    for row in found:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, path, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 70_000, 1 << 24], 5000).astype(np.uint32)
    codes, more, ranks = token_files.pack(ids)
    assert [token_files.token_at(codes, more, ranks, i) for i in range(len(ids))] == ids.tolist()
    assert (token_files.unpack(codes, more) == ids).all()


def test_secrets_match_each_rule_alone(spark):
    # Credentials made up for this test.
    parts = ["password", "ToKen", "api_key", '"', " ", ":", "=", "abc", "0123", "AKIA", "ABCDEFGH", "0f" * 7, "é", "\n"]
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(parts, random.integers(1, 14))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None])], "doc_id long, text string")
    found = 0
    for row in secret_scan.scan_secrets(docs).collect():
        expected = sorted(
            (m.start(), order, rule.kind, m.end())
            for order, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, row.text or "")
            if len(m[rule.group]) >= rule.least
        )
        assert [(s.kind, s.start, s.end) for s in row.secrets] == [(kind, start, end) for start, _, kind, end in expected]
        found += len(expected)
    assert found > 100
    hidden = secret_scan.redact_secrets(docs)
    assert hidden.columns == docs.columns and hidden.where("text is null").count() == 1
    clean = secret_scan.scan_secrets(hidden).where("exists(secrets, s -> s.kind in ('hex', 'access'))")
    assert clean.count() == 0


def test_no_part_of_a_private_key_is_left(spark):
    # Keys made up for this test: random base64 that opens nothing.
    random = np.random.default_rng(4)
    lines = ["".join(random.choice([*"ABCXYZabcxyz0189+/"], n)) for n in (64, 64, 64, 22)]
    lines[-1] += "=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    cases = []
    for gap in ("\n", "\r\n", "\n    ", "\\n", " ", "\n> "):
        for head in ([], headers):
            cases.append(gap.join([begin, *head, *lines, end]))
            cases.append(gap.join([begin, *head, *lines]))
            cases.append(gap.join([begin, *head, *lines[:2], lines[2][:9]]))
    texts = [f"Keep this: {key}{after}" for key in cases for after in ("\nThen go on, please.", "")]
    texts.append(f"{begin} opens a key file.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = [row.text for row in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    expected = [f"Keep this: <private_key>{after}" for _ in cases for after in ("\nThen go on, please.", "")]
    assert hidden == [*expected, "<private_key> opens a key file."]


def test_contamination_counts_words_in_windows(spark, docs, empty):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", "short one"), ("c", None), (None, "x")], "item_id string, text string")
    texts = ["zero " + item.upper(), "w3 " * 30, "a Short, ONE here", " ".join(item.split()[2:14]), None, ""]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    for part_bytes in (1 << 20, 40):
        found = decontamination.find_contamination(rows, benchmark, part_bytes=part_bytes).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found] == [
            (21, 20, ["a"], True), (30, 0, [], False), (4, 2, ["b"], True), (12, 0, [], False), (0, 0, [], False), (0, 0, [], False)
        ]
    assert decontamination.find_contamination(docs, empty.selectExpr("n_words as item_id", "text")).where("n_hit > 0").count() == 0


def test_passages_of_items_without_an_id_are_hits(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(None, passage), ("b", "other words")], "item_id string, text string")
    docs = spark.createDataFrame([(1, passage + " end"), (2, "no such words")], "doc_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r.item_ids, r.contaminated) for r in found] == [(15, [], True), (0, [], False)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_fingerprints_and_their_groups(spark, docs, empty, distance):
    for row in simhash.add_fingerprints(docs).collect():
        assert row.fingerprint % (1 << 64) == plain_fingerprint(row.text)
    random = np.random.default_rng(3)
    values = [int(v) for v in random.integers(0, 1 << 62, 300)]
    for value in values[:60]:
        for _ in range(5):
            value ^= sum({1 << int(b) for b in random.integers(0, 62, 2)})
            values.append(value)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.group_documents(rows, distance).collect()} == dict(enumerate(group))
    assert simhash.remove_near_duplicates(empty).count() == 0


def test_unrelated_texts_stay_without_ids_of_their_own(spark):
    one, two, three = ("a calm sea under the moon", "seven red bricks on a cart", "prices rose again in spring")
    rows = [(None, one), (None, two), (None, two), (4, one), (5, two + " today"), (5, three), (5, three), (6, three), (None, "last of all")]
    docs = spark.createDataFrame([(text, doc_id) for doc_id, text in rows], "text string, doc_id long")
    found = simhash.remove_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted(
        [(one, 4), (two, None), (two + " today", 5), (three, 5), ("last of all", None)]
    )


def test_quality_is_learnt(spark, empty):
    rows = [(i, ("good calm words here " if i % 2 else "BUY!! NOW!! ") * (1 + i % 7), i * 3) for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, None), (None, "", 1)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(scored) == 122 and all(0 <= row.score <= 1 for row in scored)
    assert all((row.score >= 0.5) == bool(row.doc_id % 2) for row in scored if row.doc_id is not None and 60 <= row.doc_id < 120)
    untrained = quality.train_quality(docs, labels.limit(0))
    assert {row.score for row in quality.score_quality(docs, untrained).collect()} == {0.5}
