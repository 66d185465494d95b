"""The corpus queries, column by column, against plain Python on whole tables and on a small made-up one."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pluvio.llm import queries, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = (
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]+)"), 32),
)


def _words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, pages and vectors with nulls, repeated rows and a very long text, made up for this test."""
    rng = random.Random(4)
    root = str(tmp_path_factory.mktemp("corpus"))
    syllables = "ba de ki lo mu ne po ra si tu".split()
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one TWO", "123 456", "İL, Gİ."]
    for i in range(60):
        base = rng.choices(words, k=rng.randrange(5, 300))
        texts += [" ".join(base), "  ".join(base).upper()]
        base[rng.randrange(len(base))] = "edited"
        texts.append("\n".join(base))
    texts.append(" ".join(["drum", "bass"] * 30000 + rng.choices(words, k=60000)))
    texts.append(f"token='{'a1B2' * 4}' AKIA{'Q7' * 9} {'0123456789abcdef' * 2} password: short")  # made-up credentials
    rows = [(i, t, [None, "xx", "yy"][i % 3], ["web", "news", None][i % 3], 0) for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, "a row without an id", "xx", "web", 0), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").write.parquet(f"{root}/documents.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 4) for i in range(420)]
    vectors += [(100, [0.5] * 8, 1), (7, None, 1), (8, [None] * 8, 1), (9, [float("nan")] * 8, 2), (600, [1.0] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def _documents(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def _same(found, expected):
    """Equal rows, however often each occurs."""
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_secret_scan(spark, folder):
    found = queries.secret_scan(spark, folder).collect()
    expected = []
    for doc_id, text in _documents(spark, folder):
        spans = []
        for place, (kind, pattern, least) in enumerate(KINDS):
            spans += [(m.start(), place, m.end(), kind) for m in pattern.finditer(text or "") if len(m[1]) >= least]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = [sum(s[3] == kind for s in spans) for kind, _, _ in KINDS]
        expected.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest()))
        assert all(s in base or s.startswith("random:") for r in found if r["doc_id"] == doc_id for s in r["spans"].split(","))
    _same([r[:5] for r in found], expected)


def test_token_files(spark, folder):
    encoder, start, expected = tokens.TextEncoder(open(queries.tokenizer_file(), encoding="utf-8").read()), 0, []
    for r in queries.token_files(spark, folder).orderBy("start").collect():
        assert r["start"] == start
        start += r["n_tokens"]
        expected.append((r["doc_id"], r["n_tokens"], r["ids_crc32"]))
    assert [e[0] for e in expected] == sorted((e[0] for e in expected), key=lambda i: (i is not None, i))
    documents = _documents(spark, folder)
    ids = [np.append(own, 1).astype("<u4") for own in encoder.one_by_one([text or "" for _, text in documents])]
    _same(expected, [(doc_id, len(own), zlib.crc32(own.tobytes())) for (doc_id, _), own in zip(documents, ids)])


def test_shard_plan(spark, folder):
    rows = queries.shard_plan(spark, folder).collect()
    sizes = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in _documents(spark, folder)]
    _same([(r["doc_id"], r["size"], r["text_crc32"]) for r in rows], sizes)
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
        assert (r["law"], r["grown_shard"]) == ("rows", None)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert len(shards) == 16 and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_language_ids(spark, folder):
    rows = queries.language_ids(spark, folder).collect()
    texts = defaultdict(list)
    for doc_id, text in _documents(spark, folder):
        texts[doc_id].append(text)
    assert len(rows) == sum(map(len, texts.values()))
    for r in rows:
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["lang_pred"] in ("xx", "yy", "und")
        if r["doc_id"] is not None:
            assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[r["doc_id"]][0] or ""))


def test_nearest_vectors(spark, folder):
    rows = [(r["vec_id"], np.floor(np.array(r["embedding"], float) * 1024).astype(int)) for r in _vectors(spark, folder)]
    expected = []
    for i, (query, a) in enumerate(rows):
        if query % 100 == 0:
            scores = sorted((-int(a @ b), other) for j, (other, b) in enumerate(rows) if j != i)[:10]
            expected += [(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores)]
    _same(queries.nearest_vectors(spark, folder).collect(), expected)


def _vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]


def test_mined_negatives(spark, folder):
    rows = [(r["vec_id"], r["label"], np.floor(np.array(r["embedding"], float) * 256).astype(int)) for r in _vectors(spark, folder)]
    rows = [r for r in rows if r[1] is not None]
    expected = []
    for i, (anchor, label, a) in enumerate(rows):
        if anchor % 100 == 0:
            scored = sorted((-int(a @ b), other, kind) for j, (other, kind, b) in enumerate(rows) if j != i)
            for positive, name, _ in [s for s in scored if s[2] == label][:5]:
                hard = [s for s in scored if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
                expected += [(anchor, name, rank + 1, other, -positive, -score) for rank, (score, other, _) in enumerate(hard)]
    assert expected
    _same(queries.mined_negatives(spark.read.parquet(f"{folder}/embeddings.parquet")).collect(), expected)


def _runs(words):
    """All runs, by comparing every word with the one a period later."""
    codes = {}
    text = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    runs = []
    for q in range(1, min(len(text) // 4, 400) + 1):
        equal = np.flatnonzero(np.diff(np.concatenate([[0], text[:-q] == text[q:], [0]])))
        for start, end in zip(equal[::2].tolist(), equal[1::2].tolist()):
            if end - start + q >= max(6, 4 * q) and not any((text[start : end + q - p] == text[start + p : end + q]).all() for p in range(1, q)):
                runs.append((start, end - start + q, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_repetition_summary(spark):
    rng = random.Random(8)
    texts = [None, "", "a a a a a", "a a a a a a", " ".join(["x", "y"] * 20000)]
    for _ in range(150):
        words = []
        while len(words) < 200:
            piece = rng.choices("abc", k=rng.randrange(1, 30))
            words += piece * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append("\t".join(words))
    expected = []
    for i, text in enumerate(texts):
        words = _words(text)
        runs = _runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        rest = " ".join(w for k, w in enumerate(words) if k not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        digest = hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        exponent = length * 1000 // period if runs else None
        expected.append((i, len(runs), start, length, period, exponent, digest, hashlib.sha256(rest.encode()).hexdigest()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    _same(queries.repetition_summary(docs).collect(), expected)
    assert queries.repetition_summary(docs.limit(0)).count() == 0


def test_similar_document_groups(spark, folder):
    documents = _documents(spark, folder)
    sets = []
    for _, text in documents:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, (doc_id, _) in zip(group, documents):
        smallest[g] += [] if doc_id is None else [doc_id]
    expected = [(doc_id, len(s), min(smallest[g], default=None)) for g, (doc_id, _), s in zip(group, documents, sets)]
    _same(queries.similar_document_groups(spark, folder).collect(), expected)


def test_source_mix_and_near_duplicates_cover_all_rows(spark, folder):
    documents = _documents(spark, folder)
    _same([(r["doc_id"], r["size"]) for r in queries.source_mix(spark, folder).collect()], [(i, len(_words(t))) for i, t in documents])
    groups = queries.near_duplicate_groups(spark, folder).collect()
    assert len(groups) == len(documents)
    print_of = defaultdict(set)
    for r in groups:
        print_of[r["fingerprint"]].add(r["component_id"])
    assert all(len(ids) == 1 for ids in print_of.values())


def test_every_text_is_encoded_as_the_tokenizer_does():
    rng = random.Random(6)
    ranges = [(0x20, 0x24F), (0x370, 0x5FF), (0x600, 0x6FF), (0x900, 0xE7F), (0x1E00, 0x1FFF), (0x3040, 0x30FF), (0xFB00, 0xFB4F)]
    texts = ["İLİ, Gİ.", "ẞ. שׂ! \x01,\x01"]
    for _ in range(20000):
        letters = [chr(rng.randint(*rng.choice(ranges))) if rng.random() < 0.6 else rng.choice(".,;:!?*#%&$ '\t") for _ in range(12)]
        texts.append("".join(letters))
    import pyarrow as pa

    source = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    texts = pa.array(texts)
    for own, other in zip(tokens.WordEncoder(source)(texts), tokens.TextEncoder(source)(texts), strict=True):
        assert own.tolist() == other.tolist()
