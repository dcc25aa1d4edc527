"""Toxic texts by a weighted finite-state grammar over the clauses of a text.

Two transducers are composed.  The first turns words into symbols: insults and
threats with a weight, targets, negations and reporting verbs.  The second runs
over the symbols of one clause and scales each insult's or threat's weight by
the state it is met in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import PrefixHash, text_blocks
from .storage import stored

#: Insults and threats that need no labelled example.
INSULTS = """idiot moron stupid dumb trash scum loser worthless pathetic disgusting clown imbecile
    vermin filth bastard bitch asshole cretin""".split()
THREATS = "kill murder hurt strangle stab shoot destroy".split()
#: Words that change what a clause says: whom it addresses, denies or quotes.
TARGETS = "you your yourself they them he she du ihr tu vous usted ustedes".split()
NEGATIONS = "not never no nobody isn aren nicht kein keine ne pas jamais nunca jamás".split()
REPORTS = "said says called quoted wrote reported sagte schrieb dit disait dijo escribió".split()

#: Weight of a listed insult; a listed threat counts only in an addressed clause.
LISTED = 6.0
#: State: symbol: (next state, factor on the weight of an insult or threat).
GRAMMAR = {
    "plain": {"insult": ("plain", 1.0), "threat": ("plain", 0.0), "target": ("addressed", 0.0),
              "negation": ("denied", 0.0), "report": ("quoted", 0.0)},
    "addressed": {"insult": ("addressed", 1.2), "threat": ("addressed", 1.0), "target": ("addressed", 0.0),
                  "negation": ("denied", 0.0), "report": ("quoted", 0.0)},
    "denied": {"insult": ("plain", 0.3), "threat": ("plain", 0.0), "target": ("denied", 0.0),
               "negation": ("plain", 0.0), "report": ("quoted", 0.0)},
    "quoted": {"insult": ("quoted", 0.5), "threat": ("quoted", 0.2), "target": ("quoted", 0.0),
               "negation": ("quoted", 0.0), "report": ("quoted", 0.0)},
}
SYMBOLS = ["insult", "threat", "target", "negation", "report"]

#: Labelled texts of each class from which insults are learned, about.
SAMPLE = 10_000
#: Bytes of the word beginnings that may become an insult; a whole word may too.
STEMS = range(4, 10)
#: A stem is learned if its log odds exceed this even two deviations lower.
LEAST_ODDS = 2.0
LEXICON = 50_000

_SEPARATORS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))
RESULT = "struct<score: double, weight: double, clauses: int>"


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.concatenate([[False], ~_SEPARATORS[data], [False]])
    cut = np.zeros(len(word), bool)
    cut[offsets + 1] = True
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[1:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | cut[2:])) + 1
    return start, end


def _stems(hashed: PrefixHash, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, hash) of every stem: beginnings of each length, then whole words."""
    for size in STEMS:
        some = np.flatnonzero(end - start > size)
        yield some, hashed.stretches(start[some], start[some] + size)
    yield np.arange(len(start)), hashed.stretches(start, end) ^ np.uint64(1)


def word_key(word: str) -> int:
    """The hash under which a whole word is looked up."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(PrefixHash(data, fold_case=True).stretches(np.array([0]), np.array([len(data)]))[0] ^ np.uint64(1))


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold each stem, counted within a batch."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, data, offsets in text_blocks(batch.column(0)):
            start, end = _word_bounds(data, offsets)
            text = np.searchsorted(offsets, start, side="right") - 1
            keys, texts = [], []
            for some, key in _stems(PrefixHash(data, fold_case=True), start, end):
                keys.append(key)
                texts.append(text[some])
            keys, texts = np.concatenate(keys), np.concatenate(texts)
            order = np.lexsort((texts, keys))
            keys, texts = keys[order], texts[order]
            once = np.ones(len(keys), bool)
            once[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
            keys, is_toxic = keys[once], toxic[first + texts[once]]
            kinds, at = np.unique(keys, return_index=True)
            if len(kinds):
                total, bad = np.diff(at, append=len(keys)), np.add.reduceat(is_toxic.astype(np.int64), at)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(bad), pa.array(total - bad)],
                                                 ["stem", "toxic", "clean"])


class Grammar:
    """The composed transducers, as sorted arrays of word hashes, and the fitted scale."""

    def __init__(self, learned: list[tuple[int, float]]):
        entries = {key & (1 << 64) - 1: (0, weight) for key, weight in learned}
        for kind, words in enumerate((INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)):
            entries |= {word_key(w): (kind, LISTED) for w in words}
        self.keys = np.array(sorted(entries), dtype=np.uint64)
        self.kind = np.array([entries[k][0] for k in sorted(entries)])
        self.weight = np.array([entries[k][1] for k in sorted(entries)])
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys >> np.uint64(44)] = True
        self.slope, self.offset = 1.0, -4.0

    def weigh(self, column: pa.Array) -> Iterator[tuple[float, int]]:
        """Total weight, and number of clauses that carry any, of each text."""
        for _, data, offsets in text_blocks(column):
            start, end = _word_bounds(data, offsets)
            kind, weight = np.full(len(start), -1), np.zeros(len(start))
            for some, key in _stems(PrefixHash(data, fold_case=True), start, end):
                hit = np.flatnonzero(self.known[key >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
                real = self.keys[at] == key[hit]
                word, at = some[hit[real]], at[real]
                more = (self.weight[at] > weight[word]) | (self.kind[at] > 0)
                kind[word[more]], weight[word[more]] = self.kind[at[more]], self.weight[at[more]]
            clause = np.cumsum(_CLAUSE_ENDS[data])[start] if len(start) else start
            text = np.searchsorted(offsets, start, side="right") - 1
            sums, clauses = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
            marked = np.flatnonzero((kind == 0) | (kind == 1))
            groups = set(zip(text[marked].tolist(), clause[marked].tolist()))
            tagged = np.flatnonzero(kind >= 0)
            state, last, scored = "plain", None, None
            for w, t, c in zip(tagged.tolist(), text[tagged].tolist(), clause[tagged].tolist()):
                if (t, c) not in groups:
                    continue
                if (t, c) != last:
                    state, last = "plain", (t, c)
                state, factor = GRAMMAR[state][SYMBOLS[kind[w]]]
                sums[t] += factor * weight[w]
                if factor and scored != last:
                    clauses[t] += 1
                    scored = last
            yield from zip(sums.tolist(), clauses.tolist())

    def fit_scale(self, weight: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Logistic regression of the label on the root of the weight, by Newton steps,
        with each class weighted to its share of all labels."""
        x = np.stack([np.sqrt(weight), np.ones(len(weight))], axis=1)
        each = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
        beta, prior = np.array([1.0, -2.0]), np.array([0.1, 0.01])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + np.diag(prior), x.T @ (each * (toxic - p)) - prior * beta)
            beta = beta + np.clip(step, -1, 1)
        self.slope, self.offset = max(float(beta[0]), 1e-3), float(beta[1])


def _scored(shared):
    @F.arrow_udf(RESULT)
    def toxicity(column: pa.Array) -> pa.Array:
        g = shared.value
        return pa.array([{"score": float(1 / (1 + np.exp(-np.clip(g.slope * np.sqrt(w) + g.offset, -30, 30)))), "weight": w, "clauses": n}
                         for w, n in g.weigh(column)],
                        pa.struct([("score", pa.float64()), ("weight", pa.float64()), ("clauses", pa.int32())]))

    return toxicity


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic"):
    """Learn insults from labelled texts; returns a function from a text column
    to a struct: score (0 to 1), weight, and clauses that carry weight.

    Words, and word beginnings, that occur in far more toxic than clean texts
    join the listed insults, weighted by their log odds.  They are learned from
    a sample of about SAMPLE texts a class, equal texts counting once; half of
    it fits how a text's weight becomes a score.

    Null and empty texts have weight 0 and the lowest score.  Without labelled
    texts of both classes the listed words alone count.  Rows with a null id or
    label teach nothing.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")).where(
        "id is not null and toxic is not null").distinct()
    total = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not total.get(True) or not total.get(False):
        return _scored(spark.sparkContext.broadcast(Grammar([])))
    share = F.when(F.col("toxic"), min(1.0, SAMPLE / total[True])).otherwise(min(1.0, SAMPLE / total[False]))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most about 2 * SAMPLE ids, so every task can hold them.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = stored(spark, texts.where("text is not null").dropDuplicates(["text"]).select(
        "text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("learn")), "labelled-texts")
    n = {r["toxic"]: r["n"] for r in texts.where("learn").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    odds = lambda count, of: F.log((F.col(count) + 0.5) / (n.get(of, 0) + 1))
    stems = (texts.where("learn").select("text", "toxic").mapInArrow(_documents_with, "stem long, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2")
             .withColumn("odds", odds("toxic", True) - odds("clean", False))
             .where(F.col("odds") - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)) > LEAST_ODDS)
             .orderBy(F.desc(F.col("odds") * F.col("toxic")), "stem").limit(LEXICON))
    grammar = Grammar([(r["stem"], r["odds"]) for r in stems.select("stem", "odds").collect()])
    rest = texts.select("toxic", "learn", _scored(spark.sparkContext.broadcast(grammar))("text")["weight"].alias("weight")).toPandas()
    held = rest[~rest["learn"]]
    held = held if held["toxic"].nunique() == 2 else rest
    if held["toxic"].nunique() == 2:
        grammar.fit_scale(held["weight"].to_numpy(), held["toxic"].to_numpy().astype(float), total[True] / sum(total.values()))
    return _scored(spark.sparkContext.broadcast(grammar))
