"""Word-table tokens, lexical search, hard negatives and key filters against
brute force and the public library, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.llm import hard_negatives as negatives
from riskspark.llm import lexical, word_table
from riskspark.llm.filters import filter_of, key_hash, passes
from tests.llm.test_corpus import sentence

# Extra columns with the names that the operators use inside.
DOCS = "doc_id long, text string, id string, ids int, block int, queries string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(8)
    odd = [None, "", " ", "a  b ", " x\n \n y", "it's  'll", "<|endoftext|> a <|endoftext|>", "a" * 9000, "日本" * 900, "é\U0001f642 naïve \x1c", "THE the The"]
    made = ["".join(pick.choices("ab e'tsh \n12é日", k=pick.randint(1, 400))) for _ in range(60)]
    return dict(enumerate([*odd, *made, *(sentence(i, 40 + i) for i in range(60)), sentence(3, 5000), *[sentence(7, 30)] * 40]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in texts.items()], DOCS)


@pytest.mark.parametrize("size", [word_table.BLOCK_TEXT, 5000])
def test_word_table_ids_equal_the_library(spark, docs, texts, monkeypatch, size):
    monkeypatch.setattr(word_table, "BLOCK_TEXT", size)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library, tokenizer = Tokenizer.from_file(path), word_table.tokenizer_file(spark, path)
    twice = docs.unionByName(docs.where("doc_id < 30"))
    got = word_table.encode(spark, twice, tokenizer).withColumn("back", word_table.decode(tokenizer, "ids")).collect()
    assert Counter(r.doc_id for r in got) == Counter([*texts, *range(30)])
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == library.decode(want, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert word_table.encode(spark, docs.limit(0), tokenizer).count() == 0


def test_decoding_any_ids_equals_the_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library, tokenizer = Tokenizer.from_file(path), word_table.tokenizer_file(spark, path)
    rows = [random.Random(i).choices(range(library.get_vocab_size()), k=i) for i in range(60)]
    ids = spark.createDataFrame([(i, bytearray(np.array(r, "<u4").tobytes())) for i, r in enumerate(rows)] + [(99, None)], "i int, ids binary")
    got = {r.i: r.text for r in ids.select("i", word_table.decode(tokenizer, "ids").alias("text")).collect()}
    assert got == {i: library.decode(r, skip_special_tokens=False) for i, r in enumerate(rows)} | {99: ""}


def ranked(texts: dict, items: dict, k: int) -> list[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    held = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    size, seen = {i: sum(c.values()) for i, c in held.items()}, Counter(t for c in held.values() for t in c)
    total, n = sum(size.values()), len(held)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * seen[t] + 1)))
    out = []
    for item, text in items.items():
        found = []
        for i, count in held.items():
            damping = 50 + 50 * size[i] * n // total
            score = sum(weight(t) * (10 ** 9 * count[t] // (1000 * count[t] + 20 * damping)) for t in set(terms(text)) if t in count)
            found += [(-score, i)] if score > 0 else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]
    return out


@pytest.mark.parametrize("block, terms", [(lexical.BLOCK, lexical.QUERY_TERMS), (16, 30)])
def test_search_ranks_as_brute_force_does(spark, docs, texts, monkeypatch, block, terms):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "QUERY_TERMS", terms)
    monkeypatch.setattr(lexical, "TOGETHER", 250 * block)
    items = {1: sentence(7, 12), 2: sentence(20, 60), 3: None, 4: "nowhere", 5: "the A", 6: " ".join(sentence(3, 5000).split()[:9]), 7: "日本" * 900}
    rows = spark.createDataFrame([*items.items(), (1, items[1]), (None, "the")], "item_id long, text string")
    got = [(r.item_id, r["rank"], r.doc_id, r.score) for r in lexical.search(spark, docs, rows, k=7).collect()]
    assert sorted(got) == sorted(ranked(texts, items, 7))
    assert lexical.search(spark, docs.limit(0), rows).count() == lexical.search(spark, docs, rows.limit(0)).count() == 0


def test_signatures_exclude_most_documents(spark):
    """No bound is below a score, and nine documents of ten are excluded though all share the common words."""
    texts = {i: "the of and " + sentence(i, 80) for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index = lexical.signature_index(spark, docs)
    item = spark.createDataFrame([(1, [int(t) for t in lexical.words(np.frombuffer(texts[5].encode(), np.uint8), np.array([0, len(texts[5])]),
                                                                     lexical.SEPARATORS)[0].view(np.int64)])], "id long, terms array<long>")
    queries = lexical._weighed(spark, index, item, 600, sum(len(t.split()) for t in texts.values()))
    best = ranked(texts, {1: texts[5]}, 10)
    rows = index.toArrow().to_pylist()
    bounds = {int(i): b for row in rows for _, ids, bound in lexical._bounds(queries, row) for i, b in zip(ids, bound)}
    assert all(bounds[i] >= score for _, _, i, score in ranked(texts, {1: texts[5]}, 600))
    assert sum(b >= best[-1][3] for b in bounds.values()) < 60


@pytest.mark.parametrize("block, anchors", [(negatives.BLOCK, negatives.ANCHORS), (40, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 20))
    rows = {i: (int(i % 3), (base[i % 6] + 0.4 * rng.standard_normal(20)).tolist()) for i in range(300)}
    rows |= {i: (i % 2, [0.5] * 20) for i in range(300, 330)} | {400: (1, [0.0] * 20)}
    odd = [(900, 1, None), (901, None, [1.0] * 20), (902, 1, [float("nan")] * 20), (903, 1, [None] + [1.0] * 19), (904, 1, []), (905, 1, [1.0, 2.0]), (None, 1, [1.0] * 20)]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "vec_id long, label int, embedding array<double>").withColumn("block", F.lit("x"))
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, (_, v) in rows.items()}
    want = []
    for a in range(0, 401, 10):
        if a in rows:
            score = {i: int(v @ whole[a]) for i, v in whole.items()}
            order = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
                fits = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
                want += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:3])]
    got = negatives.hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 200
    assert negatives.hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0


def test_key_filters_pass_their_own_keys_and_few_others(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 40, 5000)  # their top bits are all zero
    frame = spark.createDataFrame([(int(k),) for k in keys], "key long")
    hashed = frame.select("key", F.xxhash64("key").alias("hash")).toPandas()
    assert (key_hash(hashed["key"].to_numpy()).view(np.int64) == hashed["hash"].to_numpy()).all()
    bitmap = filter_of(spark, frame, 5000).value
    assert passes(bitmap, keys).all() and passes(bitmap, keys + (1 << 41)).mean() < 0.1
    assert not passes(filter_of(spark, frame.limit(0), 0).value, keys).any()


def test_word_table_decodes_some_rows_at_a_time():
    rows = [np.array([i % 3, 2], "<u4").tobytes() for i in range(3 * word_table.ROWS + 1)]
    parts = list(word_table._in_parts(pa.array([b"a", b"b", b"c"]), iter([pa.array(rows), pa.array([None], pa.binary())])))
    assert max(map(len, parts)) == word_table.ROWS
    assert [text for part in parts for text in part.to_pylist()] == [*("abc"[i % 3] + "c" for i in range(len(rows))), ""]
