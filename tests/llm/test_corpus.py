"""The corpus operators against brute force, public libraries and round trips,
on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.llm import bpe, language, repeats
from riskspark.llm import nearest as nearest_vectors
from riskspark.llm.decontamination import items_found
from riskspark.llm.elias_fano import EliasFano
from riskspark.llm.language import fit_languages
from riskspark.llm.neardup import near_duplicates
from riskspark.llm.nearest import nearest
from riskspark.llm.personal_data import redacted, with_personal_data
from riskspark.llm.repeats import without_repeats
from riskspark.llm.sharding import kd_shards
from riskspark.llm.token_files import read_token_files, text_encoder, write_token_files
from riskspark.llm.toxicity import fit_toxicity

# Extra columns with the names that the operators use inside.
DOCS = "doc_id long, text string, id string, value int, component string"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "de", "ki", "lo", "mu", "sta", "ren"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = sentence(1, 120)
    found = {1: base, 2: base, 3: base + " one more", 4: sentence(2, 200), 5: None, 6: "", 7: " \n\t ", 8: "three short words",
             9: "Three SHORT words", 10: "x" * 40_000, 11: sentence(3, 4000), 12: base[:300] + sentence(4, 30), 13: "é🙂 naïve  \x1c ñ"}
    words = base.split()
    for i in range(40):  # a crowd of near copies, each with two words of its own
        copy = list(words)
        for at in random.Random(i).sample(range(120), 2):
            copy[at] = f"own{i}"
        found[100 + i] = " ".join(copy)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None, n: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_near_duplicates_link_as_brute_force_does(spark, docs, none, texts):
    sets, group = {i: shingles(t, 5) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_duplicates(spark, none).count() == 0


@pytest.mark.parametrize("bits", [repeats.FILTER_BITS, 13, 10])
def test_repeats_leave_what_brute_force_leaves(spark, none, texts, monkeypatch, bits):
    monkeypatch.setattr(repeats, "FILTER_BITS", bits)
    texts = texts | {200 + i: sentence(200 + i % 60, 60) for i in range(120)}  # repeated whole, with one content only
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts.items()], DOCS)
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        want[i] = (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in without_repeats(spark, docs).collect()} == want
    assert without_repeats(spark, none).count() == 0


def test_token_ids_equal_the_public_libraries(spark, docs, none, texts):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.vocabulary(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.Vocabulary(ranks.value).ranks, special_tokens={})
    ids = docs.select("doc_id", bpe.encode(ranks, "text").alias("ids")).withColumn("data", bpe.decode(ranks, "ids"))
    for r in ids.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.data) == (texts[r.doc_id] or "").encode()
    both = docs.select("doc_id", bpe.round_trip(ranks, "text").alias("both"))
    assert {r.doc_id: (r.both.ids, r.both.data) for r in both.collect()} == {r.doc_id: (r.ids, r.data) for r in ids.collect()}
    assert str(both.selectExpr("size(both.ids)", "both.data")._jdf.queryExecution().executedPlan()).count("both(text") == 1
    assert none.select(bpe.round_trip(ranks, "text")).count() == 0

    path = f"{folder}/byte_bpe_50k.json"
    library, start = Tokenizer.from_file(path), 0
    got = {r.key: r for r in read_token_files(*write_token_files(spark, docs, path, 2)).collect()}
    for i, t in sorted(texts.items()):
        want = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, want)
        start += len(want)
    assert read_token_files(*write_token_files(spark, none, path, 2)).count() == 0


@pytest.mark.parametrize("together", [1, 3, 4, 1000])
def test_ids_decode_in_blocks_of_any_size(together):
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([b"a", b"b", b"ab", "\u65e5".encode()]))
    rows = [[], [0, 2, 1], [], [3], [], [2, 2, 2, 2, 0], []]
    data = bpe._data(bpe.Vocabulary(lines), pa.array([[9], *rows], pa.list_(pa.int32()))[1:], together)
    tokens = [b"a", b"b", b"ab", "\u65e5".encode()]
    assert data.to_pylist() == [b"".join(tokens[i] for i in row) for row in rows]


@pytest.mark.parametrize("together, remembered", [(bpe.TOGETHER, bpe.REMEMBERED), (300, 40)])
def test_encoders_on_odd_spacing_long_pieces_and_added_tokens(monkeypatch, together, remembered):
    monkeypatch.setattr(bpe, "TOGETHER", together)
    monkeypatch.setattr(bpe, "REMEMBERED", remembered)
    folder, pick = os.environ["TOKENIZER_DIR"], random.Random(4)
    texts = [None, "", " ", "a  b ", " x\n \n y", "it's  'll", "<|endoftext|> a<|endoftext|>", "a" * 9000, "\u65e5\u672c" * 900,
             *("".join(pick.choices("ab e'tsh \n12\u00e9\u65e5", k=pick.randint(1, 400))) for _ in range(300))]
    with open(f"{folder}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ours = bpe.Vocabulary(f.read())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    want = [library.encode_ordinary(t or "") for t in texts]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in ours.texts.encode(texts)] == want
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    library = Tokenizer.from_str(tokenizer)
    text_encoder.cache_clear()
    for end_id, size in ((2, 2), (1 << 16, 4)):
        encode, kind = text_encoder(tokenizer, end_id)
        assert kind.itemsize == size
        got = [np.frombuffer(ids, kind).tolist() for ids in encode(texts)]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def memory_of_words(encode) -> int:
    """Bytes that an encoder still holds for each of many distinct words."""
    texts = [" ".join(f"{a}{b}{c}{d}" for c in "abcdefghijklmno" for d in "abcdefghijklmno") for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    list(encode(texts[:1]))
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    list(encode(texts))
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    return held // 15 ** 4


def test_rank_encoder_remembers_words_in_little_memory():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        assert memory_of_words(bpe.Vocabulary(f.read()).texts.encode) < 80


def test_token_files_remember_words_in_little_memory():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    text_encoder.cache_clear()
    assert memory_of_words(text_encoder(tokenizer)[0]) < 80


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 10 ** 12], list(range(0, 9000, 7))])
def test_elias_fano_returns_every_value(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes())
    assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_nearest_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.standard_normal(12).tolist() for i in range(300)} | {i: [1.0] * 12 for i in range(300, 330)}
    odd = {900: None, 901: [0.0] * 12, 902: [float("nan")] * 12, 903: [None] + [1.0] * 11, 904: []}
    rows = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(spark, rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    distance = lambda a, b: float(np.sqrt(((np.array(vectors[a]) - np.array(vectors[b])) ** 2).sum()))
    assert got == {q: sorted(vectors.keys() - {q}, key=lambda i: (distance(q, i), i))[:10] for q in range(0, 330, 50)}
    assert nearest(spark, rows.limit(0), F.lit(True)).count() == 0


def test_queries_meet_each_block_once_without_a_broadcast(spark, monkeypatch):
    """Many blocks times many queries must neither pass through the driver nor repeat the blocks."""
    for name, size in (("BLOCK", 40), ("QUERIES", 7), ("GROUPS", 2)):
        monkeypatch.setattr(nearest_vectors, name, size)
    points = np.random.default_rng(5).standard_normal((400, 8))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest(spark, rows, F.col("vec_id") % 4 == 0, k=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and " MapInArrow" not in plan
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    apart = np.linalg.norm(points[:, None] - points[None], axis=2) + np.diag(np.full(400, np.inf))
    assert got == {i: apart[i].argsort()[:5].tolist() for i in range(0, 400, 4)}


def test_languages_on_held_out_texts(spark, none):
    # Two made-up languages with syllables of their own.
    make = lambda kinds, seed: " ".join("".join(random.Random(seed * 99 + i + j).choice(kinds) for j in range(3)) for i in range(40))
    one, two = ["tho", "wer", "ing", "sha"], ["qui", "eau", "ion", "lle"]
    rows = [(i, make(one if i % 2 else two, i), "one" if i % 2 else "two") for i in range(60)]
    train = spark.createDataFrame([*rows[:40], (90, None, "one"), (91, "x", None)], "doc_id int, text string, lang string")
    found = fit_languages(spark, train)
    odd = [(100, None, "und"), (101, "123 !", "und"), (102, "", "und")]
    test = spark.createDataFrame([*rows[40:], *odd], "doc_id int, text string, lang string")
    got = test.select("lang", found("text").alias("f")).collect()
    assert all(r.lang == r.f.language and r.f.accepted == (r.lang != "und") and 0 <= r.f.score <= 1 for r in got)
    noise = spark.createDataFrame([("zkxv jjqp wxzk vvkq pzxj kqwv xxjz " * 9,)], "text string")
    assert not noise.select(found("text").alias("f")).first().f.accepted
    unknown = fit_languages(spark, none.withColumn("lang", F.lit("a")))
    assert test.select(unknown("text").alias("f")).first().f.language == "und"


def test_rare_languages_reject_noise_too(spark):
    # Two made-up languages, one of them rare, and letters of the rare one in random order.
    make = lambda kinds, seed: " ".join("".join(random.Random(seed * 99 + i + j).choice(kinds) for j in range(3)) for i in range(60))
    rows = [(make(["tho", "wer", "ing", "sha"], i), "one") for i in range(400)] + [(make(["qui", "eau", "ion", "lle"], i), "two") for i in range(6)]
    found = fit_languages(spark, spark.createDataFrame(rows, "text string, lang string"))
    noise = " ".join("".join(random.Random(i).choices("quieauionlle", k=9)) for i in range(60))
    got = spark.createDataFrame([(noise,), (make(["qui", "eau", "ion", "lle"], 50),)], "text string").select(found("text").alias("f")).collect()
    assert [(r.f.language, r.f.accepted) for r in got] == [("two", False), ("two", True)]


def test_personal_data_spans_and_redaction(spark, docs):
    # Made-up data; the card and bank numbers only pass the checksums.
    text = "Mail a.b@c.de.x+y@z.org, card 4111 1111 1111 1111 not 4111111111111112, ip 10.0.0.7 or 10.0.0.999, +44 20 7946 0958; GB82WEST12345698765432"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a" * 50_000 + "@"), (5, "1." * 20_000)], "doc_id long, text string")
    found = with_personal_data(rows).withColumn("clean", redacted(F.col("text"), F.col("spans")))
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].spans] == [
        ("email", "a.b@c.de.x"), ("email", "+y@z.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7"),
        ("phone", "+44 20 7946 0958"), ("iban", "GB82WEST12345698765432")]
    assert got[1].clean == "Mail [email][email], card [card] not 4111111111111112, ip [ip] or 10.0.0.999, [phone]; [iban]"
    assert got[2].spans == got[3].spans == got[4].spans == [] and got[2].clean is None
    assert with_personal_data(docs).count() == docs.count()


def test_personal_data_side_by_side(spark):
    # Made-up data; the numbers only pass the checksums.
    card, other, phone, iban, at = "4111 1111 1111 1111", "5500-0000-0000-0004", "+44 20 7946 0958", "GB82 WEST 1234 5698 7654 32", "AT61 1904 3002 3457 3201"
    texts = {f"a {card} {other} b": f"{card}|{other}", f"a {phone} {card} b": f"{phone}|{card}", f"a +1 555 123 4567 {card}": f"+1 555 123 4567|{card}",
             "+1 (826) 555-4081 190.10.20.30": "+1 (826) 555-4081|190.10.20.30", f"in 2024 {card} 17": card, f"4111111111111111 {other}": f"4111111111111111|{other}", f"to {iban} now": iban,
             f"to {at} 2024 {iban} NOW": f"{at}|{iban}", f"A {at} TRANSFER": at, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": "", "7 " * 20_000: ""}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in with_personal_data(rows).withColumn("clean", redacted(F.col("text"), F.col("spans"))).collect():
        found = {r.text[s.start:s.end] for s in r.spans}
        assert found >= set(filter(None, texts[r.text].split("|"))) and bool(found) == bool(texts[r.text]), (r.text[:80], found)
        assert not any(number[-4:] in r.clean for number in found), r.clean


def test_shards_are_even_and_numbered(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "100 + pmod(hash(id), 900) as size",
                                        "if(id % 3 = 0, 7, pmod(hash(id, 1), 100000)) as topic", "0 as shard_key")
    got = kd_shards(spark, rows, 7, ["topic", "size"], "size", "doc_id").toPandas()
    total = got.groupby("shard")["size"].sum()
    assert len(got) == 5000 and len(total) == 7 and total.max() < 1.03 * total.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert kd_shards(spark, rows.limit(0), 7, ["topic"], "size", "doc_id").count() == 0


def test_benchmark_items_in_long_documents(spark, texts):
    item = sentence(77, 30)
    part = " ".join(item.split()[:15])
    rows = [(1, sentence(5, 3000) + ". " + item.upper() + "! " + sentence(6, 3000)), (2, sentence(7, 500) + " " + part), (3, None), (4, "")]
    items = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", F.explode(items_found(spark, items)).alias("i")).select("doc_id", "i.*").collect()
    assert [tuple(r) for r in got] == [(1, 9, 1.0)]
    assert docs.select(F.size(items_found(spark, items.limit(0))).alias("n")).where("n > 0").count() == 0


def test_toxicity_learns_words_and_reads_clauses(spark, none):
    # Made-up texts; every toxic one holds a word that starts with "grolk".
    rows = [(i, sentence(i, 60) + (f" grolk{'abcdefgh'[i % 8]} " if i % 4 == 0 else " ") + sentence(i + 999, 30), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = fit_toxicity(spark, docs.drop("toxic"), docs.drop("text").where("doc_id < 300"))
    held = docs.where("doc_id >= 300").select("toxic", found("text")["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in held)
    said = ["you are an idiot", "he is an idiot", "they said idiot", "you are not an idiot", "a chair", "", None]
    got = spark.createDataFrame(list(enumerate(said)), "i int, text string").select("i", found("text")["weight"].alias("w"))
    weight = [r.w for r in got.orderBy("i").collect()]
    assert weight == sorted(weight, reverse=True) or weight[0] > max(weight[2:4]) > 0
    assert weight[4:] == [0, 0, 0]
    plain = fit_toxicity(spark, none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert docs.select(plain("text")["score"].alias("s")).where("s > 0.5").count() == 0


def test_digests_of_repeated_rows(spark, docs):
    """Rows that repeat with their id are returned as often as they come."""
    twice = docs.unionByName(docs.where("doc_id < 5"))
    got = near_duplicates(spark, twice)
    assert got.count() == twice.count()


def test_noise_keeps_the_characters_of_a_text():
    text = "Été, 東京 and 🙂 in one line of words"
    noise = language._shuffled(text)
    assert noise != text and sorted(noise) == sorted(text) and noise == language._shuffled(text)
    assert language._shuffled("") == ""


def test_rank_queue_takes_few_positions_without_sorting(monkeypatch):
    """Most steps of merging offer a few pairs only; they come out as many at a time do."""
    ranks, positions = np.array([700, 3, 700, 3, 41]), np.array([9, 8, 2, 5, 0])
    queues = []
    for few in (0, len(ranks)):
        monkeypatch.setattr(bpe, "FEW", few)
        with monkeypatch.context() as patch:
            if few:
                patch.setattr(np, "argsort", None)
            queue = bpe.RankQueue()
            queue.push_many(ranks, positions)
            queue.push_many(ranks[:2], positions[:2] + 10)
        queues.append([(rank, sorted(at)) for rank, at in iter(queue.pop_bucket, None)])
    assert queues[0] == queues[1] == [(3, [5, 8, 18]), (41, [0]), (700, [2, 9, 19])]
