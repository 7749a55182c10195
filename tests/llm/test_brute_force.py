"""Training-data operators on random made-up texts, against plain Python versions, and on no texts at all."""

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bahikhata.llm import (decontamination, exact_dedup, fill_in_middle, hidden_markov, licenses, line_dedup, packing,
                           personal_data, quality, toxicity)
from bahikhata.session import ship_package

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def words(draw: random.Random, n: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def test_shared_lines(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([None, f"s{draw.randrange(14)}"]) if i % 9 == 0 else f"s{draw.randrange(14)}",
             "\n".join(draw.choice(["", " Line  ", "line "]) + str(int(draw.paretovariate(0.4)) % 60) for _ in range(6))) for i in range(120)]
    plain = lambda line: " ".join(line.lower().split())
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in text.split("\n"):
            sites[plain(line)].update({site} - {None})
    gone = {line for line, found in sites.items() if line and len(found) >= 10}
    want = {i: "\n".join(x for x in text.split("\n") if plain(x) not in gone) for i, _, text in rows}
    got = line_dedup.remove_shared_lines(spark, spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert gone and len(gone) < len(sites) and {r.doc_id: r.text for r in got} == want


def test_licence_phrases(spark):
    draw = random.Random(2)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "under the mit license", "CC-BY-NC", "é2"]
    rows = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(parts, k=draw.randrange(40)))) for i in range(300)]
    got = {r.doc_id: r for r in licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(own))
              if own[k:k + len(phrase.split())] == phrase.split()]
        first, last = (min(at)[0], max(at)[0]) if at else (None, None)
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(own), len(at), first, last)
        assert got[i].base_labels == ",".join(sorted({label for _, label in at}))


def test_benchmark_items(spark):
    draw = random.Random(3)
    items = [(i, words(draw, draw.randrange(5, 120))) for i in range(60)]
    texts = []
    for i in range(240):
        own = items[i % 60][1].split()
        part = own[:max(1, round(len(own) * draw.choice([0.3, 0.6, 0.75, 0.9, 1])))]
        texts.append((i, f"{words(draw, draw.randrange(600))} {' '.join(part)} {words(draw, draw.randrange(600))}"))
    grams = lambda text: {tuple(text.split()[k:k + 5]) for k in range(len(text.split()) - 4)}
    known = [(i, grams(text)) for i, text in items]
    want = {(d, i) for d, text in texts for own in [grams(text)] for i, item in known if len(item & own) >= 0.8 * len(item)}
    got = decontamination.contaminated(spark, spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in got.collect()}
    assert len(want) > 80 and got <= want and len(got) >= 0.98 * len(want)


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (hidden_markov.score_texts(spark, docs, F.lit(True)), line_dedup.remove_shared_lines(spark, docs),
                   packing.pack(docs, vocabulary), licenses.find_licenses(spark, docs), toxicity.without_toxic(docs, labels),
                   decontamination.contaminated(spark, docs, benchmark), quality.judge(spark, docs, labels),
                   exact_dedup.without_copies(spark, docs, f"digests_{uuid.uuid4().hex}"), personal_data.find_personal_data(docs),
                   fill_in_middle.rearranged(docs)):
        assert result.count() == 0


def test_pipeline_keeps_the_right_documents(spark, tmp_path):
    draw = random.Random(4)
    clean = {i: words(draw, 60) for i in range(60)}
    toxic = {100 + i: words(draw, 60) + " vile slur" for i in range(60)}
    item = words(draw, 40, "item")
    others = {200: clean[0].replace(" ", "  "), 201: clean[1] + " more", 202: f"{words(draw, 50)} {item} {words(draw, 50)}", 203: None}
    rows = [(i, text, "en", "a", len(text or "")) for i, text in (clean | toxic | others).items()]
    marks = [(i, 1, int(i >= 100)) for i in [*range(0, 50), *range(100, 150)]]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("labels", marks, LABELS),
                               ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(r.doc_id for r in pieces)
    assert not kept.keys() & (toxic.keys() | {202}) and kept.keys() >= clean.keys() - {0, 1} | {203}
    assert len(kept.keys() & {0, 200}) == 1 and len(kept.keys() & {1, 201}) == 1
