"""Each corpus operator on small made-up rows, odd ones included, against a plain version of its rule."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.llm import personal_data, quality, sharding, toxicity
from fundflow.llm.decontamination import find_passages, words_covered
from fundflow.llm.embedding_duplicates import embedding_groups
from fundflow.llm.line_dedup import drop_repeated_lines
from fundflow.llm.mixing import mix_sources, turns_by_source
from fundflow.llm.near_duplicates import near_duplicate_groups
from fundflow.llm.sharding import assign_shards, slots_by_turn
from fundflow.llm.shingles import level_keys
from fundflow.llm.token_counts import count_tokens

# A column whose name the operators also use inside.
SCHEMA = "doc_id long, text string, source string, size string"
FOOTER = "This line stands at the foot of every page of the site."


def table(spark, texts: dict[int, str | None], source: str | None = "a"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in texts.items()], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijkl") for _ in range(6)) for _ in range(n)]


def test_lines_in_five_documents_stay_only_in_the_largest(spark):
    texts = {i: f"own {i}\n  {FOOTER.upper() if i % 2 else FOOTER}\t\nend" for i in range(1, 6)}
    texts |= {6: None, 7: "", 8: "short\nshort"}
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(1, 5)] == [f"own {i}\nend" for i in range(1, 5)]
    assert got[5]["text"] == texts[5]
    assert [(got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) for i in (6, 7)] == [("", 1, 0)] * 2
    assert (got[1]["n_lines"], got[1]["n_dropped"]) == (3, 1)


def test_a_long_text_loses_many_lines_in_place(spark):
    long = "\n".join(f"{k}\n{FOOTER}" for k in range(3000))
    got = drop_repeated_lines(table(spark, {0: long} | {i: FOOTER for i in range(1, 6)})).where("doc_id = 0").first()
    assert got["text"] == "\n".join(map(str, range(3000)))


@pytest.mark.parametrize("weights", [[3, 1, 1], [50, 30, 7, 1, 12], [1]])
def test_sources_never_stray_a_block_from_their_share(spark, weights):
    shares = spark.createDataFrame([(str(i), float(w)) for i, w in enumerate(weights)], "source string, share double")
    total = sum(weights)
    order = {t: int(r["source"]) for r in turns_by_source(shares, total).collect() for t in r["turns"]}
    done = [0] * len(weights)
    for turn in range(total):
        done[order[turn]] += 1
        assert all(abs(d - (turn + 1) * w / total) < 1 for d, w in zip(done, weights, strict=True))


def test_mixing_keeps_every_row(spark):
    docs = table(spark, {1: None, 2: "x" * 500, 3: "y"}).union(table(spark, {3: "y", 4: "z" * 90}, None))
    mixed = mix_sources(docs, {"a": 2}, block_bytes=100)
    assert sorted(r["doc_id"] for r in mixed.collect()) == [1, 2, 3, 3, 4]
    assert mixed.where("turn is null").isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    texts = ["Don't  stop\n\n now!", "<|endoftext|> a<|endoftext|>", "naïve 日本語 🎉", "a" * 3000, " ", "x1y22\t333 ", ""]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {99: 0}
    got = count_tokens(table(spark, dict(enumerate(texts)) | {99: None})).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want


def test_toxicity_finds_the_offending_sentence(spark):
    # Made-up insults and texts.
    r = random.Random(1)
    calm = [". ".join(" ".join(words(r.random(), 6)) for _ in range(5)) for _ in range(300)]
    rude = [t + ". you " + r.choice(["blorgface", "snivelwit"]) + " there" for t in calm[:60]]
    model = toxicity.fit(calm[60:] + rude, np.array([0.0] * 240 + [1.0] * 60))
    docs = table(spark, {1: "Good day. You BLORGFACE! Bye.", 2: "Good day. Bye.", 3: None, 4: ""})
    got = {x["doc_id"]: x["toxicity"] for x in toxicity.score_toxicity(docs, model).collect()}
    assert got[1]["score"] > 0.5 > max(got[i]["score"] for i in (2, 3, 4))
    assert [(s["start"], s["end"]) for s in got[1]["sentences"]] == [(9, 23)]


def test_quality_learns_from_good_and_unlabelled_text(spark):
    def prose(k):
        return " ".join(words(k, 60)).capitalize() + "."

    def junk(k):
        return "## ".join(words(k, 60)) + " $$$"

    good = np.array([quality.features(prose(k)) for k in range(200)])
    web = np.array([quality.features((junk if k % 4 == 0 else prose)(1000 + k)) for k in range(400)])
    model = quality.fit(good, web, 0.75)
    docs = table(spark, {1: prose(5000), 2: junk(5001), 3: None})
    got = {x["doc_id"]: x["s"] for x in docs.select("doc_id", quality.quality_score(docs, model).alias("s")).collect()}
    assert got[1] > 0.5 > got[2] and 0 <= got[3] <= 1


def test_shards_are_even_and_slots_have_no_gaps(spark):
    texts = {i: "copy" * 30 if i % 3 == 0 else "t" * (i % 50) for i in range(600)} | {600: None}
    rows = assign_shards(table(spark, texts), 4).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r)
    assert len(rows) == 601 and len(by) == 4
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in by.values())
    sizes = [sum(r["size"] for r in s) for s in by.values()]
    assert max(sizes) - min(sizes) <= 128


@pytest.mark.parametrize("rows_per_range", [50, 1_000_000])
def test_equal_texts_share_a_shard_unless_they_outweigh_one(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", rows_per_range)
    texts = {i: f"text number {i // 3} with two copies" for i in range(6000)}
    texts |= {i: None for i in range(6000, 8000)} | {i: "half a shard " * 4 for i in range(8000, 8500)}

    def placed(extra):
        rows = sharding.assign_shards(table(spark, texts | extra), 4).collect()
        of, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
        for r in rows:
            of[r["text"]].add(r["shard"])
            sizes[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(sizes.values()) - min(sizes.values()) <= sum(sizes.values()) / 4 / 20
        return {text for text, shards in of.items() if len(shards) > 1}

    assert placed({}) == set()
    assert placed({i: "more than a shard " * 10 for i in range(9000, 10500)}) == {"more than a shard " * 10}


def test_slots_follow_the_mixed_order(spark):
    texts = {i: f"{i} " * 40 for i in range(600)} | {i: None for i in range(600, 640)}
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "a").otherwise("b"))
    placed = assign_shards(mix_sources(docs, block_bytes=500), 3)
    rows = slots_by_turn(placed).collect()
    assert {r["doc_id"]: r["shard"] for r in rows} == {r["doc_id"]: r["shard"] for r in placed.collect()}
    for shard in range(3):
        own = sorted((r for r in rows if r["shard"] == shard), key=lambda r: (r["turn"], r["at"]))
        assert [r["slot"] for r in own] == list(range(len(own)))


def test_passages_and_proximity_matches(spark):
    item = words(7, 14)
    near = item[:4] + ["other"] + item[4:10]
    texts = {
        1: " ".join(["x"] * 3 + [w.upper() for w in item] + ["y"]),
        2: " ".join(item[:9] + ["x"]),
        3: " ".join(near),
        4: None,
        5: "tiny item",
    }
    bench = spark.createDataFrame([(10, " ".join(item)), (9, "Tiny, item!"), (8, None), (7, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in find_passages(table(spark, texts), bench).withColumn("hit", words_covered("spans")).collect()}
    assert {i: (r["hit"], r["items"]) for i, r in got.items()} == {1: (14, ["10"]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (2, ["9"])}
    assert got[3]["near_items"] == ["10"] and got[1]["near_items"] == []


def test_personal_data_equals_the_plain_patterns():
    # Random strings over few characters, made up to hit the edges of every rule.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    r = random.Random(2)
    for _ in range(5000):
        text = "".join(r.choice("ab@.1- +é4539") for _ in range(r.randrange(40)))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = sum(c.isdigit() for c in m[0])
                valid = {
                    "email": True,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= digits <= 19 and personal_data.luhn(m[0]),
                    "phone": 9 <= digits <= 15,
                }
                if valid[kind]:
                    want.append((kind, *m.span()))
        assert personal_data.find_spans(text) == want


def test_secrets_are_found_behind_their_cues():
    # Made-up keys and passwords.
    found = {
        'token = "04dbebab91ab85687d33"': "04dbebab91ab85687d33",
        '{"API_KEY": "k3y-with.signs/1"}': "k3y-with.signs/1",
        "Password: Winter2031!, please": "Winter2031!",
        "secret='a1b2c3d4e5' token: next": "a1b2c3d4e5",
    }
    for text, value in found.items():
        assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text)] == [("secret", value)]
    for text in ["token: remembered always", "the password was 12345678", "pwd=12345678", "token = short1", "token"]:
        assert personal_data.find_spans(text) == []


def test_near_copies_of_one_original_form_a_group(spark):
    base = words(3, 200)
    texts = {0: "a b", 1: None, 2: "", 3: "A  b\n"}
    for k in range(40):  # each copy changes another three words, so copies are less alike than each is to the original
        copy = list(base)
        for j in range(3):
            copy[(k * 5 + j * 67) % 200] = f"new{k}"
        texts[10 + k] = " ".join(copy)
    texts[90] = " ".join(base)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert {i: got[i] for i in range(4)} == {0: (1, 0), 1: (0, 1), 2: (0, 2), 3: (1, 0)}
    assert {got[i][1] for i in [*range(10, 50), 90]} == {10}


def test_near_pairs_among_pages_of_one_template_are_found(spark):
    template, own = words(5, 23), words(6, 4 * 800)
    texts = {}
    for k in range(800):  # each two of the first 400 share two more words, which makes them 78 % alike; others are 66 %
        rest = own[4 * k : 4 * k + 3]
        start = [own[4 * (k - k % 2) + 3], f"with{k // 2}"] if k < 400 else [f"one{k}", f"two{k}"]
        texts[k] = " ".join([*template, *start, *rest])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {k: k - k % 2 if k < 400 else k for k in texts}


def test_near_short_sets_always_share_a_key():
    r = np.random.default_rng(7)
    for n in [*range(3, 12), 30, 63, 64, 65, 84, 85, 86] * 300:
        longer = r.integers(0, 1 << 63, n + n // 3, dtype=np.uint64)
        assert len(np.intersect1d(level_keys(np.sort(longer[:n])), level_keys(np.sort(longer)))), n


def test_embedding_links_equal_brute_force(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((120, 16))
    x[60:90] = x[:30] + 0.1 * r.standard_normal((30, 16))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [])]
    got = {g["vec_id"]: g for g in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = np.vstack([x, x[:1]])
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    links = (u @ u.T >= 0.95).sum(1) - 1
    assert [got[i]["n_links"] for i in [*range(120), 200]] == links.tolist()
    assert got[200]["component_id"] == 0 and not got[200]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (201, 202, 203, 204))


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, {1: "x"}).where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        drop_repeated_lines(docs),
        mix_sources(docs),
        assign_shards(docs, 4),
        near_duplicate_groups(docs),
        personal_data.find_personal_data(docs),
        find_passages(docs, bench),
        embedding_groups(vectors),
        toxicity.score_toxicity(docs, toxicity.Model({}, 0.01)),
    ]
    assert all(r.where(F.lit(True)).isEmpty() for r in results)


def test_items_without_an_id_are_left_out(spark):
    item = " ".join(words(9, 12))
    items = spark.createDataFrame([(None, item), ("named", item), (None, "only here " * 6)], "item_id string, text string")
    got = {r["doc_id"]: r["items"] for r in find_passages(table(spark, {1: item, 2: "only here " * 6}), items).collect()}
    assert got == {1: ["named"], 2: []}
