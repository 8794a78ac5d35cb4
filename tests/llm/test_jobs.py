"""The corpus jobs column by column, and the pipeline from end to end, over small made-up tables."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tickhouse.llm import corpus_jobs

WORDS = [f"{a}{b}" for a in ("re", "th", "on", "ing", "é") for b in ("an", "er", "st", "ou", "la", "mi", "ta", "so")]
COLUMNS = {
    "cut_repeated_strings": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "score_documents": ["doc_id", "held_out", "score", "predicted"],
    "encode_as_pieces": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "cut_repeated_passages": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "score_by_language_model": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "find_benchmark_passages": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    "find_secrets": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    "group_near_documents": ["doc_id", "fingerprint", "component_id"],
    "tokens_on_disk": ["doc_id", "start", "n_tokens", "ids_crc32"],
    "judge_repetition": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, junk, a near copy, a benchmark passage, a secret (invented for the test) and texts without words."""
    random = np.random.default_rng(11)

    def prose(n):
        return " ".join(random.choice(WORDS, n)) + "."

    texts = [prose(200) if i % 4 else "$$ >> " * 60 for i in range(80)]
    passage = prose(30)
    texts += [texts[1], texts[2] + " more", prose(100) + passage, prose(150) + " password = hunter2hunter", None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, len(text or ""), "x", 7.0, "ids") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_words string, score double, length_before string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", passage), (None, "x y")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.mark.parametrize("job", COLUMNS)
def test_each_job_reports_every_document(spark, corpus, job):
    folder, texts = corpus
    found = getattr(corpus_jobs, job)(spark, folder)
    assert found.columns[: len(COLUMNS[job])] == COLUMNS[job]
    rows = {row.doc_id: row for row in found.collect()}
    assert sorted(rows) == [*range(len(texts))]
    empty = hashlib.sha256().hexdigest()
    if "kept_sha256" in found.columns:
        copy, original = rows[80], rows[1]
        assert copy.kept_sha256 == empty and copy.n_removed and rows[5].n_removed == 0
        assert (original.n_removed > 0) == (job == "cut_repeated_strings")
        unit = (texts[5].encode() if job == "cut_repeated_strings" else " ".join(texts[5].split()).encode())
        assert rows[5].kept_sha256 == hashlib.sha256(unit).hexdigest()
    elif job == "score_documents":
        assert all(row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, row in rows.items())
        assert all(rows[i].predicted == (rows[i].score >= 0.5) == (i % 4 > 0) for i in range(80))
    elif job == "encode_as_pieces":
        library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for i, row in rows.items():
            ids = library.encode(texts[i] or "")
            assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    elif job == "score_by_language_model":
        tokens = {i: [*(text or "").lower().split(), None] for i, text in enumerate(texts)}
        counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in own)
        for i, row in rows.items():
            base = sum(np.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for t in tokens[i])
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), counts.total())
            assert row.base_score == pytest.approx(base) and row.score < 0
    elif job == "find_benchmark_passages":
        assert [i for i, row in rows.items() if row.contaminated] == [82]
        assert rows[82].n_items == 1 and rows[82].n_hit == 30 and rows[82].items_sha256 == hashlib.sha256(b"b").hexdigest()
        assert rows[3].items_sha256 == empty
    elif job == "find_secrets":
        at = texts[83].index("password")
        assert rows[83].spans == f"assign:{at}:{at + 24}" and rows[83].n_assign == 1
        assert rows[83].base_sha256 == hashlib.sha256(rows[83].spans.encode()).hexdigest() and rows[84].base_sha256 == empty
    elif job == "group_near_documents":
        assert rows[80].component_id == 1 and rows[84].component_id == rows[85].component_id == 84
        assert rows[84].fingerprint == "0" * 16
    elif job == "tokens_on_disk":
        ends = [rows[i].start + rows[i].n_tokens for i in range(len(texts))]
        assert [rows[i].start for i in range(len(texts))] == [0, *ends[:-1]] and rows[85].n_tokens == 1


def test_pipeline(spark, corpus):
    folder, texts = corpus
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "n_chars", "n_words", "score", "length_before", "piece_ids"]
    rows = {row.doc_id: row for row in found.collect()}
    good = {i for i in range(80) if i % 4} | {83}
    assert good <= set(rows) and not set(rows) & {*range(0, 80, 4), 80, 82}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, row in rows.items():
        assert (row.n_words, row.score, row.length_before) == ("x", 7.0, "ids")
        assert row.n_chars == len(row.text or "") and row.piece_ids == library.encode(row.text or "")
        assert i == 83 or row.text == texts[i]
    assert "hunter2" not in rows[83].text
    again = found.withColumnRenamed("score", "piece").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, again, folder).count() == 0
