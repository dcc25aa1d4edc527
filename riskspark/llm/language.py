"""Language of texts by interpolated Kneser-Ney character models."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hashing import mix
from .storage import stored

#: Characters in the longest n-gram.  Words are modelled apart, between two ends.
ORDER = 4
#: Bits of an n-gram's key, which bound a model to 2**KEY_BITS entries an order.
KEY_BITS = 22
#: A text is rejected this far on the way from a language's own cross-entropy to
#: that of the same texts with their characters shuffled.
REJECT_AT = 0.6
#: Characters handled at a time; a longer text is taken whole.
BLOCK = 1 << 18
#: Chances of n-grams that a task remembers at most, about.
REMEMBERED = 1 << 20
UNKNOWN = "und"
#: Key of the empty context.
NOTHING = -1

_order = np.random.default_rng(11).integers(1, 1 << 63, size=ORDER + 1, dtype=np.uint64) | np.uint64(1)
RESULT = "struct<language: string, score: double, cross_entropy: double, accepted: boolean>"


@functools.cache
def _letter_codes() -> np.ndarray:
    """Each character's lower case if it is a letter, else a space."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint32)


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The letters of consecutive texts, with one space before and after every
    word, and where each text begins in them."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") <= BLOCK):
            size += len(texts[last] or "") + 1
            last += 1
        some = [t or "" for t in texts[first:last]]
        code = _letter_codes()[np.frombuffer(" ".join(["", *some, ""]).encode("utf-32-le"), dtype=np.uint32)]
        kept = np.ones(len(code), bool)
        kept[1:] = (code[1:] != 32) | (code[:-1] != 32)
        starts = np.cumsum([1, *(len(t) + 1 for t in some)])
        yield code[kept], np.cumsum(kept)[starts - 1]
        first = last


def _grams(code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For n = 1, 2...: n, keys of the n-grams that end at each character, and
    whether they lie within one word and its ends."""
    ends, code = code == 32, code.astype(np.uint64)
    raw, inside = np.zeros(len(code), np.uint64), np.ones(len(code), bool)
    for n in range(1, ORDER + 1):
        raw[n - 1:] += code[:len(code) - n + 1] * _order[n]
        inside = inside.copy()
        inside[:n - 1] = False
        if n > 2:  # an inner space would join two words
            inside[n - 1:] &= ~ends[1:len(code) - n + 2]
        yield n, (mix(raw + np.uint64(n)) >> np.uint64(64 - KEY_BITS)).astype(np.int32), inside


def _merged(n: int, parts: list[np.ndarray]) -> np.ndarray:
    """Rows of (key, context, suffix, count), one for each key."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.diff(rows[0], prepend=-1))
    return np.concatenate([rows[:3, first], np.add.reduceat(rows[3], first)[None]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = np.zeros(1 << KEY_BITS, np.int32)
    for batch in batches:
        by_language: dict[tuple[str, int], list] = {}
        for language, fold, text in zip(*(c.to_pylist() for c in batch.columns)):
            by_language.setdefault((language, fold), []).append(text)
        for (language, fold), texts in by_language.items():
            found: dict[int, list[np.ndarray]] = {}
            for code, _ in _blocks(texts):
                before = None
                for n, key, inside in _grams(code):
                    at = np.flatnonzero(inside)[1 if n == 1 else 0:]
                    if not len(at):
                        break
                    place[key[at]] = at
                    ordered = np.sort(key[at])
                    first = np.flatnonzero(np.diff(ordered, prepend=-1))
                    kinds = ordered[first]
                    ends = place[kinds]
                    none = np.full(len(kinds), NOTHING)
                    found.setdefault(n, []).append(np.stack([
                        kinds, none if n == 1 else before[ends - 1], none if n == 1 else before[ends],
                        np.diff(first, append=len(ordered))]).astype(np.int64))
                    before = key
            for n, parts in found.items():
                key, context, suffix, count = _merged(n, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(key), pa.string()), *(pa.array(np.full(len(key), x, np.int32)) for x in (fold, n)),
                     *map(pa.array, (key, context, suffix, count))], ["language", "fold", "n", "key", "context", "suffix", "count"])


class LanguageModels:
    """One interpolated Kneser-Ney model a language, in shared sorted hash arrays.

    ``keys`` is sorted; for each key and language ``own`` is the discounted
    probability of the n-gram and ``rest`` the weight that its continuations
    leave to the shorter context.
    """

    def __init__(self, languages: list[str], table: pa.Table):
        self.languages = languages
        column = {c: table.column(c).to_numpy() for c in table.column_names}
        self.keys = np.unique(np.concatenate([column["key"], column["context"]])).astype(np.int32)
        shape = (len(self.keys), len(languages))
        self.own, self.rest = np.zeros(shape, np.float32), np.ones(shape, np.float32)
        self.own[np.searchsorted(self.keys, column["key"]), column["language"]] = column["own"]
        self.rest[np.searchsorted(self.keys, column["context"]), column["language"]] = column["rest"]
        self.floor = 1 / (1 + len(np.unique(column["key"][column["n"] == 1])))
        self.mean, self.limit = np.zeros(len(languages)), np.full(len(languages), np.inf)
        self._forget()

    def _forget(self) -> None:
        self._row = self._chances = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_row", "_chances")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _log_chances(self, code: np.ndarray) -> np.ndarray:
        """Log probability of every character after the first, by language."""
        grams = list(_grams(code))
        longest = grams[0][1]
        for _, key, inside in grams[1:]:
            longest = np.where(inside, key, longest)
        longest = longest[1:]
        if self._row is None or len(self._chances) > REMEMBERED:
            self._row, self._chances = np.full(1 << KEY_BITS, -1, np.int32), np.empty((0, len(self.languages)), np.float32)
        rows = self._row[longest]
        new = np.flatnonzero(rows < 0)
        if len(new):  # equal n-grams have equal chances, so each is worked out once
            keys, first = np.unique(longest[new], return_index=True)
            self._row[keys] = np.arange(len(self._chances), len(self._chances) + len(keys))
            self._chances = np.concatenate([self._chances, self._worked_out(grams, new[first] + 1)])
            rows = self._row[longest]
        return self._chances[rows]

    def _worked_out(self, grams: list, at: np.ndarray) -> np.ndarray:
        """The same for the characters ``at``, from the shortest context to the longest."""
        find = lambda key: np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        context, seen, chance, before = find([NOTHING]), np.ones(len(at), bool), self.floor, None
        for n, key, inside in grams:
            if n > 1:
                context = find(before[at - 1])
                seen = inside[at] & (self.keys[context] == before[at - 1])
            row = find(key[at])
            own = np.where((inside[at] & (self.keys[row] == key[at]))[:, None], self.own[row], 0)
            chance = own + np.where(seen[:, None], self.rest[context], 1) * chance
            before = key
        return np.log(chance).astype(np.float32)

    def identify(self, texts: list[str | None]) -> Iterator[dict]:
        """Language of lowest length-normalised cross-entropy of each text."""
        if not self.languages:
            yield from ({"language": UNKNOWN, "score": 0.0, "cross_entropy": None, "accepted": False} for _ in texts)
            return
        for code, starts in _blocks(texts):
            sizes = np.diff(starts)
            if len(code) < 2:
                sizes[:] = 0
            filled = np.flatnonzero(sizes)
            sums = np.add.reduceat(self._log_chances(code), starts[filled] - 1, axis=0, dtype=np.float64) if len(filled) else []
            found = dict(zip(filled.tolist(), sums))
            for i, size in enumerate(sizes.tolist()):
                if i not in found:
                    yield {"language": UNKNOWN, "score": 0.0, "cross_entropy": None, "accepted": False}
                    continue
                entropy = -found[i] / size
                best = int(entropy.argmin())
                share = np.exp((entropy[best] - entropy) * min(size, 50)).sum()
                yield {"language": self.languages[best], "score": float(1 / share), "cross_entropy": float(entropy[best]),
                       "accepted": bool(entropy[best] <= self.limit[best] + self.mean[best] / np.sqrt(size))}


def _fold(text: Column | str, folds: int) -> Column:
    """The fold of a text; equal texts share one."""
    return F.pmod(F.xxhash64(text), F.lit(folds)).cast("int")


def _shuffled(text: str) -> str:
    """The characters of a text in an order that depends on their number alone."""
    return np.random.default_rng(1).permutation(np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()).tobytes().decode("utf-32-le")


def _identify(shared, noise: bool = False):
    """From a text column and its fold: the verdict of that fold's models on the text,
    or on its ``noise``: the same characters shuffled."""
    @F.arrow_udf(RESULT)
    def language(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold, found = folds.to_numpy(zero_copy_only=False), [None] * len(texts)
        for k, models in enumerate(shared.value):
            at = np.flatnonzero(fold == k)
            some = texts.take(pa.array(at)).to_pylist()
            for i, verdict in zip(at.tolist(), models.identify([_shuffled(t or "") for t in some] if noise else some)):
                found[i] = verdict
            if len(shared.value) > 1:  # a task remembers the chances of one fold at a time
                models._forget()
        return pa.array(found, pa.struct([("language", pa.string()), ("score", pa.float64()),
                                          ("cross_entropy", pa.float64()), ("accepted", pa.bool_())]))

    return language


def _models(counts: DataFrame) -> LanguageModels:
    """The models that n-gram counts by language give."""
    counts = counts.groupBy("language", "n", "key").agg(
        F.min("context").alias("context"), F.min("suffix").alias("suffix"), F.sum("count").alias("count"))
    # A shorter n-gram counts by what it follows, not how often; one that begins a word follows nothing.
    follows = (counts.where("n > 1").groupBy("language", F.col("suffix").alias("key")).agg(F.count("*").alias("before")))
    uses = counts.join(follows, ["language", "key"], "left").withColumn(
        "uses", F.when(F.col("n") == ORDER, F.col("count")).otherwise(F.coalesce("before", "count")))
    of_order = uses.groupBy("language", "n").agg(F.count_if(F.col("uses") == 1).alias("once"), F.count_if(F.col("uses") == 2).alias("twice"))
    discount = of_order.select("language", "n", F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.expr(
        "(once + 1) / (once + 2 * twice + 1)"))).alias("discount"))
    context = Window.partitionBy("language", "n", "context")
    model = uses.join(discount, ["language", "n"]).select(
        "language", "n", "key", "context", ((F.col("uses") - F.col("discount")) / F.sum("uses").over(context)).alias("own"),
        (F.col("discount") * F.count("*").over(context) / F.sum("uses").over(context)).alias("rest"))
    table = model.toArrow()
    languages = sorted(set(table.column("language").to_pylist()))
    place = {x: i for i, x in enumerate(languages)}
    return LanguageModels(languages, table.set_column(0, "language", pa.array([place[x] for x in table.column(0).to_pylist()], pa.int32())))


def fit_languages(spark: SparkSession, labelled: DataFrame, text_col: str = "text", language_col: str = "lang", folds: int = 1):
    """Learn a model of each label from all labelled texts; returns a function
    from a text column to a struct: language, score, cross_entropy, accepted.

    The score, from 0 to 1, weighs the language's cross-entropy against the
    others'.  A text is accepted unless even the best language predicts its
    letters nearly as badly as those of shuffled texts, with more room for short
    texts (see REJECT_AT).  A null text, or one without a
    letter, is UNKNOWN with score 0 and not accepted.  Only letters count, in
    lower case.  Rows with a null label teach nothing.  Without any labelled
    text every text is UNKNOWN.

    With several ``folds`` no text is judged by models that learned from it or
    from a copy: the labelled texts themselves can then be judged, as what is
    rare among them does not vouch for itself.  A language needs texts in another
    fold to be known.  Limits are calibrated on such verdicts as well.

    n-gram counts and limits come from every labelled text.  The models they give are
    bounded by KEY_BITS, whatever the size of the corpus.
    """
    rows = labelled.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).where("language is not null")
    counts = stored(spark, rows.select("language", _fold("text", folds).alias("fold"), "text")
                    .mapInArrow(_count, "language string, fold int, n int, key long, context long, suffix long, count long")
                    .groupBy("language", "fold", "n", "key").agg(F.min("context").alias("context"), F.min("suffix").alias("suffix"),
                                                                 F.sum("count").alias("count")), "n-grams")
    fitted = [_models(counts.where(F.col("fold") != k) if folds > 1 else counts) for k in range(folds)]

    # Every labelled text counts, copies once.  Only hashes and results are shuffled.
    shared, fold = spark.sparkContext.broadcast(fitted), _fold("text", folds)
    judged = rows.where(F.col("text").rlike(r"\p{L}")).select(
        "language", F.xxhash64("text").alias("copy"), _identify(shared)("text", fold)["cross_entropy"].alias("own"),
        _identify(shared, noise=True)("text", fold)["cross_entropy"].alias("noise"))
    once = judged.groupBy("language", "copy").agg(F.avg("own").alias("own"), F.avg("noise").alias("noise"))
    for name, own, shuffled in once.groupBy("language").agg(F.avg("own"), F.avg("noise")).collect():
        if own is not None and shuffled is not None:
            for models in fitted:
                if name in models.languages:
                    at = models.languages.index(name)
                    models.mean[at], models.limit[at] = own, own + REJECT_AT * max(shuffled - own, 0)
    judge = _identify(spark.sparkContext.broadcast(fitted))
    return lambda text: judge(text, _fold(text, folds))
