"""Operators that read texts, against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from pluvio.llm import decontaminate, jaccard, language, licenses, secrets, simhash

DOCS = "doc_id long, text string, bits string, kept int"


def _docs(spark, texts, ids=None):
    """Rows with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("alpha beta gamma delta river stone cloud winter harbour lantern".split()) + str(rng.randrange(40)) for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "One", "one", "two words"]
    for _ in range(12):
        base = _words(rng, 300)
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(4):
            base[rng.randrange(300)] = "edited"
            texts.append("\n".join(base))
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))
    }
    assert len(set(group)) < len(set(prints))


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_links_find_every_close_pair_once(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for v in values * 5]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    close = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long"), distance)
    assert sorted(map(tuple, found.collect())) == sorted(close)


def test_fingerprint_variants_are_not_sent_to_every_task(spark):
    # Spark knows that a range is small, but not that each value has 64 variants.
    found = simhash.links(spark.range(1000).withColumnRenamed("id", "bits"), 4)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_secret_spans_match_regular_expressions(spark):
    # The credentials below are made up for this test.
    digest = "0123456789abcdef" * 3
    texts = [
        None,
        "",
        f'é token = "{digest}" API-KEY: short, api_key:{"Zz9" * 5} Password=secret=x',
        f"AKIA{'A1' * 6} AKIA12 {digest}{digest}\n{digest[:31]}",
        "an unremarkable sentence about extraordinarily_long_identifier_names_here",
        "key q7Zt0PwXv93KdLmB2sRfYc8NhJ4uGe51 in the middle",
    ]
    kinds = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 0, 16),
        ("hex", r"[0-9a-f]+", 0, 0, 32),
    ]
    rng = random.Random(6)
    learned = _docs(spark, [" ".join(rng.choices("identifier sentence extraordinarily remarkable_names middle_of".split(), k=40)) for _ in range(300)])
    rows = secrets.find_secrets(_docs(spark, texts), secrets.train(secrets.labelled_samples(learned))).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = sorted(
            (m.start(), place, m.end(), kind)
            for place, (kind, pattern, flags, group, least) in enumerate(kinds)
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        )
        assert [(s["start"], s["place"], s["end"], s["kind"]) for s in row["base"]] == expected
        added = [text[s["start"] : s["end"]] for s in row["added"]]
        assert added == [v for v in (digest[:31], "q7Zt0PwXv93KdLmB2sRfYc8NhJ4uGe51") if f" {v} " in f" {text} ".replace("\n", " ")]


def test_keys_are_found_behind_names_and_paths(spark):
    # The keys below are made up for this test, or the example of a public manual.
    example, made = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "q7Zt0PwXv93KdLmB2sRf"
    names = ["aws_secret_access_key=", "remarkable_identifier_of_client_key=", "middle_of/remarkable/sentence/identifier/"]
    texts = [f"x {names[0]}{example} y", f"x {names[1]}{made}== y", f"x {names[2]}{made} y", f"x {names[1]}{names[2]}sentence y"]
    rng = random.Random(6)
    words = "identifier sentence remarkable_names middle_of client_key access_secret".split()
    learned = _docs(spark, [" ".join(rng.choices(words, k=40)) for _ in range(300)])
    rows = secrets.find_secrets(_docs(spark, texts), secrets.train(secrets.labelled_samples(learned))).collect()
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["added"]] for r in rows}
    assert found == {0: [example], 1: [f"{made}=="], 2: [made], 3: []}


def test_licenses_ignore_case_punctuation_and_copyright_lines(spark):
    mit = licenses.MIT.replace("\n", "\r\n").upper()
    texts = [
        None,
        "",
        f"Copyright (c) 2020 A. Author\n\n{mit}",
        f"intro line\n\n{licenses.MIT}\n\nmore",
        "words\n  released under the MIT Licence\nwords",
        "It was released under the MIT License. And more.",
        "Licensed under CC-BY-NC 4.0!\nAll rights reserved",
    ]
    found = licenses.find_licenses(_docs(spark, texts), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(2, "MIT"), (3, "MIT"), (4, "MIT"), (6, "CC-BY-NC-4.0"), (6, "all-rights-reserved")]


def test_full_license_texts_are_found_inside_documents(spark):
    mit = licenses.MIT.replace("conditions:\n", "conditions:\n\n").replace("Software.\nTHE", "Software.\n\nTHE")
    bsd = licenses.KNOWN["BSD-3-Clause"][0].replace("Redistributions", "\n * Redistributions").replace("the copyright holder nor", "Some Company nor")
    numbered = licenses.KNOWN["BSD-2-Clause"][2].replace("Redistributions of", "\n1. Redistributions of").replace("Redistributions in", "\n2. Redistributions in")
    full = [(name, licenses.KNOWN[name][0]) for name in ("ISC", "MPL-2.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0")]
    expected = [("MIT", mit), ("BSD-3-Clause", bsd), ("BSD-2-Clause", numbered), *full]
    texts = [f"An introduction.\n\n{text}\n\nMore words." for _, text in expected] + [mit[:-10], f"{mit[:-1]}s"]
    found = licenses.find_licenses(_docs(spark, texts), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(i, name) for i, (name, _) in enumerate(expected)]


def test_reworded_benchmark_questions_are_found(spark):
    question = "A train travels 120 km in 3 hours and then 120 km more. How far does it travel in 3 hours at that speed?"
    other = question.replace("120", "250").replace("3", "5").replace("km", "miles")
    uneven = other.replace("then 250", "then 260")
    filler = "Nothing here has anything to do with the questions above or below, it only fills the page. "
    texts = [None, "", filler * 3, filler + question + filler, filler + other, filler + uneven, question.upper()]
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (7, question)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(_docs(spark, texts), items).collect()}
    assert found == {(3, 7), (4, 7), (6, 7)}


def test_tables_of_numbers_are_leaks_only_with_the_same_numbers(spark):
    table = " ".join(str(n) for n in range(100, 130))
    others = " ".join(str(n) for n in range(500, 530))
    items = spark.createDataFrame([(1, table), (2, f"Which number comes next in this row: {table}")], "item_id int, text string")
    found = decontaminate.find_leaks(_docs(spark, [f"totals {table} end", f"totals {others} end"]), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1)}


def test_benchmark_items_with_inserted_words_are_found(spark):
    plain = [f"{a}{b}" for a in ("stone", "river", "cloud", "lamp", "harbour", "winter") for b in "abcdefghijklmnopqrst"]
    short, long = plain[:30], plain
    once = [*short[:6], "inserted", *short[6:]]
    often = [w for i, w in enumerate(long) for w in ([w, "inserted"] if i % 24 == 23 else [w])]
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id int, text string")
    found = decontaminate.find_leaks(_docs(spark, [" ".join(once), " ".join(often), " ".join(short[:20])]), items).collect()
    similarity = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    assert similarity == pytest.approx({(0, 1): 22 / 26, (1, 1): 22 / 26, (1, 2): 100 / 116})


def test_benchmark_items_are_found_in_any_case_script_and_length(spark):
    question = (
        "On the way to the market old Maria met her friend Joseph, who had sold 12 baskets of apples "
        "and wanted to know how many were left for the second day."
    )
    chinese = "小明有三个苹果，又买了五个，现在一共有几个？"
    texts = [
        question.lower(),
        question.upper().replace(" ", "\n"),
        question.lower().replace("12", "40"),
        f"以下是问题。{chinese}请回答。",
        "they asked: WHO WROTE\nHAMLET? nobody knew",
        "who wrote Faust? who, wrote",
    ]
    items = spark.createDataFrame([(1, question), (2, chinese), (3, "Who wrote Hamlet?")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(_docs(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 3)}


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    parts = {"xa": "ka lo mi ren tu".split(), "xb": "scho mer ung eit tz".split(), "xc": "ção nha lho que rr".split()}
    made = [(lang, " ".join("".join(rng.choices(p, k=3)) for _ in range(60))) for lang, p in parts.items() for _ in range(30)]
    rng.shuffle(made)
    samples = spark.createDataFrame([(t, lang) for lang, t in made[:60]] + [(None, "xa"), ("x", None)], "text string, lang string")
    filters = language.train(samples)
    docs = _docs(spark, [t for _, t in made[60:]] + [None, "", "12 + 3"])
    rows = sorted(docs.select("doc_id", language.predict(docs, filters).alias("p")).collect())
    assert [r["p"]["lang_pred"] for r in rows] == [lang for lang, _ in made[60:]] + ["und"] * 3
    assert all(0 <= r["p"]["score"] <= 1 for r in rows)
    nothing = language.train(samples.limit(0))
    assert {r["p"]["lang_pred"] for r in docs.select(language.predict(docs, nothing).alias("p")).collect()} == {"und"}


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert simhash.near_duplicates(docs).count() == 0
    assert secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))).count() == 0
    assert licenses.find_licenses(docs, licenses.known_licenses(spark)).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_only_texts_of_candidate_pairs_are_shuffled(spark):
    docs = spark.range(5000).selectExpr("id * 8589934592 + id % 7 as row", "concat('text ', id) as text")
    rows = [r["row"] for r in docs.orderBy("text").limit(40).collect()]
    pairs = spark.createDataFrame(list(zip(rows[::2], rows[1::2])), "a long, b long")
    texts = jaccard.asked(docs, pairs)
    found = {r["row"] for r in texts.collect()}
    assert set(rows) <= found and len(found) < 60
    assert "Exchange hashpartitioning(row" not in texts._jdf.queryExecution().executedPlan().toString()
