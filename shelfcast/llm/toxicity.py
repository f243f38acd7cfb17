"""Toxicity from class-conditional Kneser-Ney models of words and their stems.

Two models, of toxic and of ordinary labelled documents, give each expression
(a word, or its first 4 to 10 bytes, so that the stem of a toxic word counts
in all its inflections) the share of documents that hold it, less a discount.
Both back off to shared counts, taken over the documents of both classes. The
shared counts weigh as much as BACKOFF documents that hold the expression, so
a rare expression says little after one document and much after dozens,
however many documents there are.

A document's evidence is the difference of the two log-likelihoods per word,
over its whole text and for its two most toxic words, so that an insult in a
long text isn't diluted. A logistic curve, fitted on labelled documents that
the models have not seen, turns the evidence into a score from 0 to 1.

Tasks receive the weights of all expressions of the labelled documents in a
fixed amount of memory, so texts are scored where they are read. Common
expressions, whose number is limited because a document holds a limited number
of words on average, have entries of their own. Rarer ones are dealt over the
slots of two tables (see `_Slots`), where they only share a weight once there
are millions of them; a filter tells expressions that no labelled document holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sieve import filter_words, may_hold
from shelfcast.llm.words import distinct, find_words, mix, text_runs
from shelfcast.session import stored

#: Bytes of the shortest and longest stem, and the discount of every count.
STEMS, DISCOUNT = (4, 10), 0.75
#: Documents holding an expression that the shared counts add to each class.
BACKOFF = 0.5
#: Share of the labelled documents from which an expression is common: it has an entry of its own.
COMMON = 3e-5
#: Slots of each of the two tables of rarer expressions, as a power of two.
SLOT_BITS = 20
#: Labelled documents that the score curve is fitted on at most, taken in the order of a hash.
FIT_ROWS = 200_000

_COUNTS = "expression long, toxic long, ordinary long"
_EVIDENCE = "doc_id long, text_evidence double, top_evidence double, next_evidence double"

# All but letters parts words.
_APART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class _Words:
    """The distinct words of a run of texts and their expressions."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        data = data | (32 * ((data >= 65) & (data <= 90))).astype(np.uint8)
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
        data[accented] += 32  # capitals such as É
        h, start, end, self.bounds = find_words(data, at, _APART)
        whole, first, self.each = np.unique(h, return_index=True, return_inverse=True)
        start, size = start[first], (end - start)[first]
        owner, found = [np.arange(len(whole))], [whole]
        long_enough, stem = owner[0], np.zeros(len(whole), np.uint64)
        for k in range(STEMS[1]):
            here = size[long_enough] > k
            long_enough, stem = long_enough[here], stem[here] * np.uint64(257) + data[start[long_enough[here]] + k]
            if k + 1 >= STEMS[0]:
                owner.append(long_enough)
                found.append(mix(stem + np.uint64(k)))
        self.owner, self.expression = np.concatenate(owner), np.concatenate(found).view(np.int64)
        self.n = len(whole)


class _Lexicon:
    """Places of known expressions in a sorted array."""

    def __init__(self, expressions: np.ndarray):
        self.known = expressions
        self.flags = np.zeros(1 << 22, bool)
        self.flags[expressions & (1 << 22) - 1] = True

    def find(self, expressions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, place) of each of the expressions that is known."""
        maybe = np.flatnonzero(self.flags[expressions & (1 << 22) - 1])
        wanted = expressions[maybe]
        place = np.searchsorted(self.known, wanted).clip(max=max(len(self.known) - 1, 0))
        hit = self.known[place] == wanted if len(self.known) else np.zeros(0, bool)
        return maybe[hit], place[hit]


class _Slots:
    """Weights of the rarer expressions, each of which has a slot in two tables.

    A slot's weight is the mean of its expressions' weights by the documents
    that hold them, so an expression in dozens of documents outweighs the many
    that occur once. Of an expression's two slots the less crowded one counts.
    """

    def __init__(self, place: np.ndarray, weight: np.ndarray, held: np.ndarray, seen: np.ndarray):
        self.weight, self.held, self.seen = np.zeros(2 << SLOT_BITS), np.zeros(2 << SLOT_BITS, np.float32), seen
        self.weight[place], self.held[place] = weight, held

    @staticmethod
    def dealt(rarer: DataFrame) -> DataFrame:
        """(place, weight, held) of the slots that expressions fall into."""
        places = [F.shiftrightunsigned("expression", 64 - SLOT_BITS), F.shiftrightunsigned("expression", 64 - 2 * SLOT_BITS) % (1 << SLOT_BITS) + (1 << SLOT_BITS)]
        each = rarer.select(F.explode(F.array(*places).cast("array<int>")).alias("place"), "weight", "holders")
        held = F.sum("holders")
        return each.groupBy("place").agg((F.sum(F.col("weight") * F.col("holders")) / held).alias("weight"), held.cast("float").alias("held"))

    def find(self, expressions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, weight) of each of the expressions that a labelled document holds."""
        index = np.flatnonzero(may_hold(self.seen, expressions))
        bits = expressions[index].view(np.uint64)
        one = (bits >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        two = ((bits >> np.uint64(64 - 2 * SLOT_BITS)).astype(np.int64) & (1 << SLOT_BITS) - 1) + (1 << SLOT_BITS)
        place = np.where(self.held[two] < self.held[one], two, one)
        known = np.minimum(self.held[one], self.held[two]) > 0
        return index[known], self.weight[place[known]]


def _members(owner: np.ndarray, n: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index in `wanted`, index in `owner`) of all members of the wanted owners, which are numbered below `n`."""
    order = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[order], np.arange(n + 1))
    size = np.diff(first)[wanted]
    at = np.repeat(first[wanted] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return np.repeat(np.arange(len(wanted)), size), order[at]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    types = [pa.float64() if t == "double" else pa.int64() for _, t in fields]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[f for f, _ in fields])


def _count(batches):
    """Labelled documents of each class that hold each expression; expression 0 stands for the documents themselves."""
    for batch in batches:
        classes = batch.column("toxic").to_numpy()
        for first, data, at in text_runs(batch.column("text")):
            words, toxic = _Words(data, at), classes[first : first + len(at) - 1] == 1
            text = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
            text, own = np.divmod(distinct(text * words.n + words.each), max(words.n, 1))
            known, place = np.unique(words.expression, return_inverse=True)
            pair, member = _members(words.owner, words.n, own)
            text, place = np.divmod(distinct(text[pair] * len(known) + place[member]), max(len(known), 1))
            held = [np.bincount(place[chosen[text]], minlength=len(known)) for chosen in (toxic, ~toxic)]
            yield _batch(_COUNTS, known, *held)
            yield _batch(_COUNTS, [0], [toxic.sum()], [(~toxic).sum()])


def expression_evidence(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Each expression of the labelled documents, its toxic minus ordinary log-likelihood (`weight`), its `holders` and whether it is common.

    classes: doc_id, each once, and toxic, 0 or 1.
    """
    # Labels grow with the documents and are much smaller in files than in memory: never sent whole to every task.
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(classes.hint("merge"), "doc_id").select("text", "toxic")
    counts = labelled.mapInArrow(_count, _COUNTS).groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    counts = stored(counts, "toxicity-counts")
    sizes = counts.filter("expression = 0").first() or {"toxic": 0, "ordinary": 0}
    everyone = max(sizes["toxic"] + sizes["ordinary"], 1)
    holders = F.col("toxic") + F.col("ordinary")

    def likelihood(c):
        # The backoff adds BACKOFF documents among as many as hold that number by the shared counts.
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + BACKOFF) / (sizes[c] + BACKOFF * everyone / holders)

    weight = F.log(likelihood("toxic") / likelihood("ordinary"))
    return counts.filter("expression <> 0").select("expression", weight.alias("weight"), holders.alias("holders"), (holders >= COMMON * everyone).alias("common"))


def _evidence(batches, common: _Lexicon, weights: np.ndarray, slots: _Slots):
    for batch in batches:
        ids = batch.column("doc_id")
        for first, data, at in text_runs(batch.column("text")):
            words, n = _Words(data, at), len(at) - 1
            hit, place = common.find(words.expression)
            best = np.full(words.n, -np.inf)
            np.maximum.at(best, words.owner[hit], weights[place])  # a word is as toxic as its most toxic stem
            rest = np.ones(len(words.expression), bool)
            rest[hit] = False
            rest = np.flatnonzero(rest)
            index, weight = slots.find(words.expression[rest])
            np.maximum.at(best, words.owner[rest[index]], weight)
            best[np.isinf(best)] = 0  # a word without any known expression says nothing
            each, size = best[words.each], np.diff(words.bounds)
            some = np.flatnonzero(size)
            total, top, after = np.zeros((3, n))
            if len(some):
                start = words.bounds[some]
                total[some] = np.add.reduceat(each, start)
                top[some] = np.maximum.reduceat(each, start)
                after[some] = np.maximum.reduceat(np.where(each == np.repeat(top[some], size[some]), 0, each), start)
            after = np.where(top > 0, np.maximum(after, 0), top)
            yield _batch(_EVIDENCE, ids[first : first + n].cast(pa.int64()), total / np.maximum(size, 1), top, after)


def evidence(docs: DataFrame, expressions: DataFrame) -> DataFrame:
    """Per document: evidence per word of the whole text, and that of its two most toxic distinct words."""
    common = expressions.filter("common").select("expression", "weight").toArrow()
    order = np.argsort(common["expression"].to_numpy())
    rarer = expressions.filter("not common")
    slots = _Slots.dealt(rarer).toArrow()
    model = docs.sparkSession.sparkContext.broadcast((
        [common[c].to_numpy()[order] for c in common.column_names], [*(slots[c].to_numpy() for c in slots.column_names), filter_words(rarer, "expression")],
    ))

    def run(batches):
        (known, weights), rare = model.value
        yield from _evidence(batches, _Lexicon(known), weights, _Slots(*rare))

    return docs.select("doc_id", "text").mapInArrow(run, _EVIDENCE)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve over standardised columns, as weights of the columns and a constant."""
    if len(set(y)) < 2:
        return np.array([0.0] * x.shape[1] + [-50.0])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z, w = np.column_stack(((x - mean) / scale, np.ones(len(x)))), np.zeros(x.shape[1] + 1)
    ridge = penalty * np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of `docs` for toxicity.

    docs: doc_id and text; other columns are ignored. labels: doc_id and
    toxic, 0 or 1; rows with nulls are ignored. Labels are only learned from
    documents whose CRC-32 of the id's decimal text isn't divisible by 5.

    Returns doc_id, held_out (the id is divisible so), score and predicted (1
    from a score of 0.5). Null and empty texts have no evidence and score low
    where toxic documents are the fewer. Repeated rows have equal scores.
    Without labels of both classes every score is 0.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), fold.alias("fold")).filter("fold <> 0 and toxic in (0, 1)")
    classes = usable.groupBy("doc_id", "fold").agg(F.max("toxic").alias("toxic"))
    known = expression_evidence(docs, classes.filter("fold < 4").select("doc_id", "toxic"))
    found = stored(evidence(docs, known), "toxicity")
    features = found.columns[1:]
    curve = classes.filter("fold = 4").orderBy(F.xxhash64("doc_id")).limit(FIT_ROWS).select("doc_id", "toxic")
    rows = np.array(found.join(F.broadcast(curve), "doc_id").select(*features, "toxic").limit(FIT_ROWS).collect(), float).reshape(-1, len(features) + 1)
    *weights, constant = map(float, fit_logistic(rows[:, :-1], rows[:, -1]))
    total = sum((F.col(f) * w for f, w in zip(features, weights)), F.lit(constant))
    return found.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"), *features
    ).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)).select("doc_id", "held_out", "score", "predicted", *features)
