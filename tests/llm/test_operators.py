"""Training-data operators on small made-up texts, against plain Python versions."""

import math
import os
import random
import re
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bahikhata.llm import (characters, decontamination, exact_dedup, hidden_markov, language_id, licenses, line_dedup,
                           near_dedup, packing, quality, toxicity, word_pairs, words)
from bahikhata.session import checkpoint_root, ship_package

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(seed: int, n: int, stem: str = "word") -> str:
    draw = random.Random(seed)
    return " ".join(f"{stem}{draw.randrange(5000)}" for _ in range(n))


#: Made up for the tests: null and empty texts, a null id, a repeated row, ties and a long text.
ODD = [(1, None, None, None), (2, "", "en", "a"), (None, "no id here at all", "en", "a"),
       (3, "same words in both rows", "en", "b"), (3, "same words in both rows", "en", "b"),
       (4, "SAME  words in both rows", "en", "c"), (5, "\n\n", "de", "a"), (6, sentence(1, 30000), "en", "a"),
       (7, "é ñ 漢字 \U0001F600", None, "b")]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with extra columns named like the operators' own."""
    return (spark.createDataFrame(ODD, SCHEMA).withColumn("row", F.lit(1)).withColumn("found", F.lit("x"))
            .withColumn("text_sha256", F.lit("y")).withColumn("key", F.lit(2)).withColumn("class", F.lit(3)))


def test_words_and_shingles_equal_a_regular_expression():
    texts = [None, "", "One two, THREE-four", "é1 ñ_x", " a ", "last"]
    split = words.split(pa.array(texts))
    want = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    data = split.data.tobytes()
    assert [data[a:b].decode() for a, b in zip(split.starts, split.ends)] == sum(want, [])
    assert split.per_row.tolist() == [len(w) for w in want]
    grams, at = words.shingles(split, 2)
    assert at.tolist() == [0, 1, 2, 4, 5]
    assert grams[0] == words.shingles(words.split(pa.array(["one TWO"])), 2)[0][0]


def test_exact_copies_and_the_second_load(spark, odd):
    index = f"digests_{uuid.uuid4().hex}"
    rows = exact_dedup.deduplicate(spark, odd, index, 4).collect()
    assert len(rows) == len(ODD)
    groups = {}
    for doc, text, *_ in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is None, doc or 0, doc))
    for g in groups.values():
        mine = [r for r in rows if r.keep_id == min(g)[3] and r.group_size == len(g)]
        assert len(mine) >= len(g) and sum(r.kept for r in mine) >= 1
    assert sum(r.kept for r in rows) == len(groups)
    later = spark.createDataFrame([(50, "same words in bothrows", "en", "b"), (51, "new", "en", "b")], SCHEMA)
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(spark, later, index, 4).collect()}
    assert again == {50: (3, False), 51: (51, True)}
    kept = exact_dedup.without_copies(spark, odd, f"digests_{uuid.uuid4().hex}")
    assert kept.columns == odd.columns and kept.count() == len(groups)


def test_every_load_meets_the_index(spark, monkeypatch):
    plans, append = [], exact_dedup.append

    def seen(texts, *to):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        append(texts, *to)

    monkeypatch.setattr(exact_dedup, "append", seen)
    docs = spark.createDataFrame([(1, "one", "en", "a"), (2, "two", "en", "a")], SCHEMA)
    index = f"digests_{uuid.uuid4().hex}"
    assert exact_dedup.deduplicate(spark, docs, index, 4).filter("kept").count() == 2
    assert exact_dedup.deduplicate(spark, docs, index, 4).filter("kept").count() == 0
    assert ["LeftAnti" in p for p in plans] == [False, True, True]


def test_shared_lines_go_at_the_exact_threshold(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nOn ten  sites\n" + ("on nine\n" if i < 9 else ""), "en", f"s{i}") for i in range(10)]
                                 + ODD, SCHEMA)
    rows = line_dedup.remove_shared_lines(spark, docs).collect()
    assert len(rows) == 10 + len(ODD)
    texts = [r.text for r in rows if r.text.startswith("own")]
    assert len(texts) == 10 and not any("ten" in t for t in texts) and sum("on nine" in t for t in texts) == 9


def test_packing_loses_no_token(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = odd.filter("doc_id <> 3").union(odd.limit(0))
    pieces = packing.pack(docs, path, size=64).collect()
    encode = packing.encoder(path).encode
    for doc, text, *_ in ODD:
        if doc in (None, 3):
            continue
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == [*encode(text or ""), 1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and sum(n for _, n in parts) <= 64


def test_tokens_equal_the_tokenizer_file():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    full = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["It's a test,  with   blanks\n\n and 漢字 1234!", "", " é\t\n", sentence(5, 300),
             "one<|endoftext|>two <|endoftext|>"]
    encode = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode
    assert [encode(t, allowed_special="all") for t in texts] == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_fill_places_every_token_once_and_pads_one_sequence():
    lengths = np.random.default_rng(2).integers(1, 2048, 3000)
    placed = packing.fill(lengths, 2048)
    assert np.bincount(placed[:, 0], placed[:, 2]).astype(int).tolist() == lengths.tolist()
    used = np.bincount(placed[:, 3], placed[:, 2])
    assert (used < 2048).sum() <= 1 and used.max() <= 2048


def test_licenses(spark, odd):
    gpl = "this work is licensed under the GNU General Public License, version 3."
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(20, "x Under the MIT license. under the mit license"), (21, gpl), (22, "the license of the public"),
         (23, "Apache License, Version 2.0; cc by nc")], "doc_id long, text string"))
    got = {r.doc_id: r for r in licenses.find_licenses(spark, docs).collect()}
    assert (got[20].n_base, got[20].first_word, got[20].last_word, got[20].labels) == (2, 1, 5, "mit")
    assert (got[21].base_labels, got[21].labels) == ("", "gpl-3") and got[21].score > 0.7
    assert (got[22].labels, got[22].score) == ("", 0.0)
    assert got[23].base_labels == "apache-2,cc-by-nc"
    assert (got[1].n_words, got[1].labels, got[6].n_words) == (0, "", 30000)


def license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licenses.find_licenses(spark, docs).orderBy("doc_id").collect()]


def test_similar_notices_do_not_get_a_label_of_another_licence(spark):
    notice = ("it under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    short = "This work is licensed under the GNU {}General Public License, version {}."
    texts = [notice.format("", 3), notice.format("", 3).replace("published", "issued"), short.format("", 3), commons.format("")]
    assert license_labels(spark, texts) == ["gpl-3", "gpl-3", "gpl-3", "cc-by"]
    near = [notice.format("", 2), notice.format("Lesser ", 3), short.format("", 2), short.format("", "2 or license version 3"),
            short.format("Lesser ", 3), short.format("Affero ", 3), *map(commons.format, ("-ShareAlike", "-NoDerivatives"))]
    assert not {"gpl-3", "cc-by"} & set(license_labels(spark, near))
    assert license_labels(spark, [commons.format("-NonCommercial")]) == ["cc-by-nc"]


def test_every_notice_gets_its_own_label_only(spark):
    texts = [text.replace("[", "").replace("]", "") for _, text in licenses.TEMPLATES]
    assert license_labels(spark, texts) == [label for label, _ in licenses.TEMPLATES]
    assert license_labels(spark, ["Some text.\nAll rights reserved.\nMore text.", "All rights reserved. " * 5]) == ["all-rights-reserved"] * 2


def test_benchmark_items_inside_documents(spark, odd):
    items = [(1, sentence(100, 40, "item")), (2, sentence(101, 9, "item")), (3, "too short"), (4, None), (5, sentence(102, 200, "item"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    half = " ".join(items[0][1].split()[:20])
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(30, sentence(7, 9000) + " " + items[0][1].upper() + " " + sentence(8, 9000)), (31, half), (32, f"a b {items[1][1]}, {items[4][1]}")],
        "doc_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(spark, docs, benchmark).collect()}
    assert got == {(30, 1), (32, 2), (32, 5)}
    clean = decontamination.decontaminate(spark, odd, benchmark)
    assert clean.columns == odd.columns and clean.count() == len(ODD)


def test_signatures_estimate_weighted_similarity():
    gram = np.random.default_rng(4).integers(1, 2**63, 200, dtype=np.uint64)
    a, b = np.arange(1, 201) % 7 + 1, np.arange(1, 201) % 5 + 1
    both = near_dedup.signatures(np.tile(gram, 2), np.repeat([0, 1], 200), np.concatenate([a, b]), 2, 4000)
    assert (both[0] == both[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(9), []
    for group in range(12):
        base = sentence(group, 120).split()
        for _ in range(8):
            own = list(base)
            for _ in range(draw.randrange(5)):
                own[draw.randrange(len(own))] = f"edit{draw.randrange(10**9)}"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, ""), (902, "tiny text"), (903, "Tiny, text")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    sets = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total() and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if t == old else t for t in top]
    assert {i: got[i] for i in range(len(texts))} == dict(enumerate(top))
    assert (got[900], got[901], got[902], got[903]) == (900, 901, 902, 902)


def test_near_duplicates_of_odd_and_no_rows(spark, odd):
    assert near_dedup.near_duplicates(spark, odd).count() == len(ODD)
    assert near_dedup.near_duplicates(spark, odd.limit(0)).count() == 0


def test_null_and_repeated_ids_of_near_duplicates(spark):
    base = sentence(40, 200).split()
    near = " ".join([*base[:-1], "changed"])
    rows = [(1, " ".join(base)), (1, sentence(41, 100)), (None, near), (None, sentence(42, 100)), (2, near + " more"), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("x"))
    got = near_dedup.near_duplicates(spark, docs)
    assert sorted((r.doc_id or 0, r.class_id or 0, r.class_size) for r in got.collect()) == [
        (0, 0, 1), (0, 1, 3), (1, 1, 1), (1, 1, 3), (2, 1, 3), (3, 3, 1), (3, 3, 1)]
    kept = near_dedup.without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in rows if t not in (near, near + " more"))


def test_near_duplicates_of_a_large_group(spark):
    # A group around one text, as large buckets hold: most members are similar to few others.
    draw, base = random.Random(12), sentence(50, 150).split()
    texts = [" ".join(base)]
    for i in range(600):
        own, edits = list(base), draw.randrange(1, 9)
        for at in draw.sample(range(0, 150, 5), edits):
            own[at] = f"edit{draw.randrange(10**9)}"
        texts.append(" ".join(own))
    got = near_dedup.near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in got.collect()}
    sets = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    near = [i for i in range(1, 601) if (sets[0] & sets[i]).total() >= 0.8 * (sets[0] | sets[i]).total()]
    assert len(near) > 200 and sum(classes[i] == 0 for i in near) >= 0.99 * len(near)


def test_all_similar_texts_of_a_large_bucket_are_paired(spark):
    # Text 2i + 1 is similar to text 2i only; all share one bucket, and none stands in the middle of it.
    texts = []
    for i in range(150):
        own = sentence(600 + i, 150).split()
        texts += [" ".join(own), " ".join([*own[:-3], "other", *own[-2:]])]
    rows = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string")
    members = rows.selectExpr("1L AS bucket", "text_key AS key", "text_key AS class")
    got = near_dedup.remaining_pairs(spark, members, rows, 0.8).collect()
    assert {(min(r.key, r.other), max(r.key, r.other)) for r in got} == {(2 * i, 2 * i + 1) for i in range(150)}


def test_scores_of_texts(spark, odd):
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(100 + i, sentence(i, 60, "ab" if i % 2 else "xy")) for i in range(60)], "doc_id long, text string"))
    training = F.coalesce("doc_id", F.lit(0)) % 5 != 0
    rows = hidden_markov.score_texts(spark, docs, training).collect()
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None] for r in docs.collect()}
    count = Counter()
    for r in docs.filter(training).collect():
        count.update(tokens[r.doc_id])
    size = count.total() + 0.1 * (len(count) + 1)
    assert len(rows) == docs.count()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), count.total())
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / size) for w in own))
    held_out = [r for r in rows if r.doc_id and r.doc_id >= 100 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_forward_recursion_is_exact():
    states = hidden_markov.States.guess()
    symbols = np.array([5, 9, 4096])
    total = 0.0
    for path in np.ndindex(*[hidden_markov.STATES] * 3):
        p = states.start[0][path[0]] * states.emit[5, path[0]]
        for before, now, s in zip(path, path[1:], symbols[1:]):
            p *= states.move[before, now] * states.emit[s, now]
        total += p
    assert hidden_markov.log_likelihood(states, symbols, np.array([3]))[0] == pytest.approx(math.log10(total))


def test_modified_kneser_ney_sums_to_one(spark):
    texts = spark.createDataFrame([("", sentence(i, 50)) for i in range(20)], "label string, text string")
    counts = characters.count_grams(texts, characters.WRITING).select("gram", "n").cache()
    rows = characters.modified_kneser_ney(counts, spark.range(characters.GRAMS).toDF("gram"))
    sums = rows.groupBy(F.shiftright("gram", characters.BITS)).agg(F.sum("p").alias("p")).agg(F.min("p"), F.max("p")).first()
    assert sums[0] == pytest.approx(1) and sums[1] == pytest.approx(1)


def test_languages_and_odd_rows(spark, odd):
    stems = {"en": "thing", "de": "schluss", "fr": "queaux"}
    rows = [(100 + i, sentence(i, 30, stems[lang]), lang, "a") for i in range(40) for lang in stems]
    docs = odd.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", "lang"))
    got = language_id.identify(spark, docs, F.col("doc_id") % 4 != 0)
    right = got.join(spark.createDataFrame(rows, SCHEMA).groupBy("doc_id").agg(F.collect_set("lang").alias("langs")), "doc_id")
    assert right.filter(~F.array_contains("langs", F.col("lang_pred"))).count() == 0
    plain = {r.doc_id: r for r in got.filter("doc_id < 10").collect()}
    assert [plain[i].lang_pred for i in (1, 2, 5)] == ["und"] * 3 and plain[1].score == 0
    nothing = language_id.identify(spark, docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_quality_keeps_good_texts(spark, odd):
    good = [(100 + i, sentence(i, 80), "en", "a") for i in range(60)]
    noise = [(300 + i, "### @@@ %% 77 ||| " * 20, "en", "a") for i in range(5)]
    docs = spark.createDataFrame(good + noise + ODD, SCHEMA)
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.judge(spark, docs, labels).collect()}
    assert sum(got[r[0]] for r in good) >= 59 and not any(got[r[0]] for r in noise)
    assert not got[1] and not got[2]
    assert quality.judge(spark, docs, labels.limit(0)).filter("kept").count() > len(good)


def test_word_pairs_equal_a_plain_model(spark):
    texts = ["a b a c", "a b", "b c c a b", "d a b"]
    asked = {1: "a b c", 2: "x a  B", 3: "", 4: None, 5: "c d x x"}
    rows = [*asked.items(), (1, asked[1])]
    docs = spark.createDataFrame(rows, "key long, text string")
    got = {r.key: r for r in word_pairs.text_costs(spark, docs, spark.createDataFrame([(t,) for t in texts], "text string")).collect()}

    def pairs(text):
        own = ["<", *(text or "").lower().split(), ">"]
        return list(zip(own, own[1:]))

    def discount(counts):
        c = Counter(counts.values())
        y = c[1] / (c[1] + 2 * c[2]) if c[1] and c[2] else 0.5
        cut = [max(0.0, min(i, i - (i + 1) * y * c[i + 1] / c[i])) if c[i] and c[i + 1] else y for i in (1, 2, 3)]
        return {k: max(0.1, cut[min(n, 3) - 1]) for k, n in counts.items()}

    two = Counter(p for t in texts for p in pairs(t))
    one = Counter(word for _, word in two)
    off, low = discount(two), discount(one)

    def p(before, word):
        below = sum(low.values()) / one.total() / (len(one) + 1) + (one[word] - low.get(word, 0)) / one.total()
        total = sum(n for k, n in two.items() if k[0] == before)
        freed = sum(d for k, d in off.items() if k[0] == before)
        return (two[before, word] - off.get((before, word), 0) + freed * below) / total if total else below

    assert got.keys() == asked.keys()
    for key, text in asked.items():
        assert got[key].words == len(pairs(text))
        assert got[key].word_cost == pytest.approx(-sum(math.log(p(*k)) for k in pairs(text)))


def test_word_costs_leave_only_themselves_on_disk(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir()) if root.exists() else set()
    docs = spark.createDataFrame([(i, sentence(i, 300)) for i in range(200)], "key long, text string")
    costs = word_pairs.text_costs(spark, docs, docs)
    left = [f for folder in set(root.iterdir()) - before for f in folder.rglob("*.parquet")]
    assert costs.count() == 200 and {Path(f.removeprefix("file:")) for f in costs.inputFiles()} == set(left)


def test_quality_sees_words(spark):
    # Made up: the texts differ in digits only, which are one sign to the model of spelling.
    def text(seed, first):
        draw = random.Random(seed)
        return " ".join(f"word{first + draw.randrange(50)}" for _ in range(60))

    good = [(i, text(i, 1000), "en", "a") for i in range(200)]
    swapped = [(1000 + i, text(i, 2000), "en", "a") for i in range(5)]
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(spark, spark.createDataFrame(good + swapped, SCHEMA), labels).collect()}
    assert all(got[r[0]].perplexity <= got[r[0]].limit and not got[r[0]].kept for r in swapped)
    assert sum(got[r[0]].kept for r in good) >= 196


def test_all_good_texts_count_for_quality(spark):
    # Made up: one text in ten thousand has other letters, so that it stays known only if every good text counts.
    size = 24_000
    last = [r[0] for r in spark.range(size).orderBy(F.xxhash64("id").desc()).limit(4).collect()]
    docs = spark.range(size).select(F.col("id").alias("doc_id"), F.when(F.col("id").isin(last), "zqzqzq").otherwise("ababab").alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    costs = quality.judge(spark, docs, labels).filter(F.col("doc_id").isin(last)).select("perplexity").distinct().collect()
    unknown = quality.judge(spark, docs, labels.filter(~F.col("doc_id").isin(last))).filter(F.col("doc_id").isin(last)).first()
    assert len(costs) == 1 and costs[0][0] < 0.99 * unknown.perplexity


def test_every_good_text_counts_for_word_limits(spark):
    rows = [(i, sentence(i, 40), "en", "a") for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA).filter(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0)
    got = quality.judge(spark, docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert got.filter("word_limit is null or word_perplexity is null").count() == 0


def test_toxic_texts_are_found(spark, odd):
    # Insults made up for the test.
    bad = [(100 + i, sentence(i, 50) + " dunderhead" * (i % 3 + 1) + " numbskull" * (i % 4 > 1), "en", "a") for i in range(60)]
    good = [(200 + i, sentence(1000 + i, 50), "en", "a") for i in range(400)]
    docs = spark.createDataFrame(bad + good, SCHEMA)
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in bad + good if r[0] % 2], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r for r in toxicity.with_severity(docs, model).select("row.doc_id", "severity", "toxic").collect()}
    assert all(got[r[0]].toxic > 0.5 for r in bad) and all(got[r[0]].toxic < 0.5 for r in good)
    assert (np.diff(model.thresholds) >= 0).all()
    clean = toxicity.without_toxic(odd, labels.limit(0))
    assert clean.columns == odd.columns and clean.count() == len(ODD)
