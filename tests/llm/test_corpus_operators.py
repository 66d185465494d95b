"""Mixing, sharding, token files, URL filter, top-k search and the pipeline on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from pluvio.llm import mixing, queries, sharding, tokens, topk, urls


def _targets(sizes: dict) -> dict:
    """Share the total by weight 1, 2, 3 in turn; cap at three times the size and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[t] for t in order if t not in capped) for s in order if s not in capped}
        over = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not over:
            return share | {s: 3.0 * sizes[s] for s in capped}
        capped |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 9, 80, 300])), rng.choice("aaaaaaabcde")) for i in range(3000)]
    rows += [(5000, "x y", None), (5001, None, "b"), (5001, None, "b"), (None, "x", "c"), (6000, "tiny", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    sizes, taken = defaultdict(int), Counter()
    for r in mix:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    expected = _targets(sizes)
    for r in mix:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 5 + target / 1000
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mix))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij")).reshape(axes, -1)
        index = sharding.hilbert_index(list(cells), bits)
        assert sorted(index) == list(range(len(index)))
        assert (np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()


def test_shards_keep_texts_with_a_common_start_apart(spark):
    rows = [(i, f"https://example.org/{i % 16:02d}") for i in range(640)]
    plan = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), ["source"], ["doc_id"], 16)
    assert {(r["source"][-2:], r["shard"]) for r in plan.collect()} == {(f"{i:02d}", i) for i in range(16)}


@pytest.mark.parametrize("rows", [0, 3, 500])
def test_shards_hold_equally_many_rows(spark, rows, scratch):
    data = [(i, None if i % 9 == 0 else f"s{i % 4}", float("nan") if i % 7 == 0 else i * 1.5, i % 5) for i in range(rows)]
    df = spark.createDataFrame(data, "doc_id long, source string, length double, shard_hint int")
    plan = sharding.assign_shards(df, ["source", "length"], ["doc_id"], 8)
    slots = defaultdict(list)
    for r in plan.collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(x for s in slots.values() for x in s) == sorted(x for s in slots.values() for x in range(len(s)))
    counts = [len(slots[s]) for s in range(8)]
    assert sum(counts) == rows and max(counts) - min(counts) <= 1
    if rows:
        sharding.write_shards(plan, f"{scratch}/shards")
        assert spark.read.parquet(f"{scratch}/shards").count() == rows


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_codes_round_trip_and_give_any_token(ids):
    codes = tokens.pack(np.array(ids, dtype="<u4"))
    assert tokens.unpack(codes).tolist() == ids
    for i in range(0, len(ids), 37):
        assert tokens.token_at(codes, i) == ids[i]


@pytest.mark.parametrize("name, words_apart", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, name, words_apart):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file(name)
    texts = [None, "", "  The\tcat's 3 hats!!\n", "a\x01b \x01 c", "É é ſ <|endoftext|> naïve " * 50, "the the"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(3, "again")], "doc_id long, text string")
    tokens.write_tokens(docs, f"{scratch}/{name}", path, 1, words_apart)
    read = tokens.read_tokens(spark, f"{scratch}/{name}").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    found = [(r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in read]
    assert Counter(found) == expected and [f[0] for f in found] == sorted(f[0] for f in found)
    assert [r["start"] for r in read] == np.cumsum([0, *(len(f) - 1 for f in found)])[:-1].tolist()


RULES = {"net/": "block", "example.net/en/": "allow"}


def test_urls_are_judged_by_the_longest_rule_then_by_the_models(spark):
    rows = ["http://A.Example.NET/en/x?q", "https://example.net/de/", "http://notexample.net/en/", "ftp://net", "net/", None, "x\ny://H/p#f"]
    rng = random.Random(2)
    good = ["".join(rng.choices(["garden", "recipe", "school", "-"], k=4)) for _ in range(300)]
    bad = ["".join(rng.choices(["casino", "xxwin", "bet777", "-"], k=4)) for _ in range(300)]
    rows += [f"http://{g}.example.net/en/{g}" for g in good[:250]] + [f"http://{b}.net/{b}" for b in bad[:250]]
    rows += [f"http://{w}.org/{w}" for w in good[250:] + bad[250:]]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    judged = [r for r in sorted(urls.filter_urls(pages, RULES).collect())]
    assert [(r["host"], r["path"], r["rule"]) for r in judged[:7]] == [
        ("a.example.net", "/en/x", "example.net/en/"),
        ("example.net", "/de/", "net/"),
        ("notexample.net", "/en/", "net/"),
        ("net", "", None),
        ("", "", None),
        ("", "", None),
        ("h", "/p", None),
    ]
    assert all(r["verdict"] == RULES[r["rule"]] for r in judged if r["rule"])
    right = [r["verdict"] == v for r, v in zip(judged[-100:], ["allow"] * 50 + ["block"] * 50)]
    assert sum(right) >= 90
    unruled = urls.filter_urls(pages.where("page_id > 506"), RULES)
    assert {r["verdict"] for r in unruled.collect()} == {"allow"}


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(4)
    made = [(int(i), rng.normal(size=6).round(1).tolist()) for i in range(700)]
    made += [(700, None), (800, [1.0, None] * 3), (801, [float("inf")] * 6), (900, []), (5, made[5][1]), (1000, [1.0, 2.0])]
    df = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", topk.scaled(df["embedding"], 1024).alias("vector")).where("vector is not null")
    found = defaultdict(list)
    for r in topk.top_k(vectors, vectors["vec_id"] % 50 == 0, 10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    whole = [(i, np.floor(np.array(v) * 1024).astype(int)) for i, v in made[:700] + [made[5]]]
    assert set(found) == set(range(0, 700, 50))
    for i, query in whole[:700:50]:
        assert found[i] == sorted((-int(query @ v), j) for j, v in whole if j != i)[:10]


def test_pipeline_keeps_columns_and_decisions(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, 0), (None, "the and of", None, None, 3), (3, "the and", "en", "src0", 2)], docs.schema)
    docs = docs.union(odd).withColumn("copies", docs["doc_id"] * 0 + 7)
    kept = docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, data), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
        assert name == "mix_sources" or docs.count() <= kept
        kept = docs.count()
        assert kept > 100 and {r[0] for r in docs.select("copies").distinct().collect()} <= {7, None}
    out = corpus_pipeline.write_tokens(spark, docs, data)
    assert out.count() == kept


def test_pipeline_judges_rows_with_null_or_repeated_ids_one_by_one(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(40)]
    rows = [(7, t, "a") for t in texts[:20]] + [(None, t, "b") for t in texts[20:] * 2] + [(3, texts[0], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert [r["doc_id"] for r in kept if r["text"] == texts[0]] == [3]
    unnamed = spark.createDataFrame([(None, t, s) for s in "abc" for t in texts], docs.schema)
    taken = Counter(r["source"] for r in corpus_pipeline.mix_sources(spark, unnamed, "").collect())
    assert taken == {"a": 20, "b": 40, "c": 60}


def test_pipeline_rejects_short_texts_in_unknown_languages(spark):
    rng = random.Random(9)
    words = "the garden was full of roses and they walked along river until evening came".split()
    known = [" ".join(rng.choices(words, k=30)) for _ in range(50)] + ["the roses", "evening"]
    greek = "Ο κήπος ήταν γεμάτος τριαντάφυλλα και περπατούσαν δίπλα στο ποτάμι"
    docs = spark.createDataFrame([(t, "en") for t in known] + [(greek, None), ("12", None)], "text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(known)


def test_documents_without_labels_or_in_capitals_stay(spark, scratch):
    rng = random.Random(3)
    syllables = "ba de ki lo mu ne po ra si tu".split()
    texts = [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(60)) for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper(), None if i % 4 == 0 else "xx") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 80
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 1)).replace("", None, ["lang"])
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 80
    repeated = docs.union(docs)
    assert corpus_pipeline.drop_near_duplicates(spark, repeated, "").count() == corpus_pipeline.drop_near_duplicates(spark, docs, "").count()
