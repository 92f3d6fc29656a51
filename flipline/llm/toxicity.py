"""Toxicity of texts, read through attempts to hide toxic words.

Writers disguise a word by look-alike signs, by signs or spaces between its
letters, and by repeating letters.  Such words pass through a noisy-channel
decoder: a lattice holds the letters that each sign may stand for, and the
Viterbi path under a character model of all texts restores the word.  The score
then combines the restored words and word beginnings that labelled texts show
to be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, split_words, text_slices
from flipline.sources.tables import materialize

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i"}
#: Logarithm of the chance that a writer puts a look-alike, or one letter too many.
DISGUISE, REPEAT = math.log(0.1), math.log(0.2)
#: Symbols of the character model: a word's edge, a to z, any other letter.
SYMBOLS = 28
#: Most labelled documents that the word list is learned from, and words remembered by a worker.
LABELLED_DOCUMENTS, REMEMBERED = 20_000, 500_000
BEGINNINGS = (4, 5, 6)
#: Signs that can stand beside a word written with spaces without being part of it: words of
#: one letter, numbers and punctuation; and how many of them are tried on either side.
STAND_ALONE, BESIDE = frozenset("aeiouyràèéòó") | LOOK_ALIKES.keys(), 3

EDGE_SIGNS = re.compile(r"^[^\w@$€£|+]+|[^\w]+$")
HIDDEN = re.compile(r"[^\W\d_][^\s]*[^\w\s'’,;:/][^\s]*[^\W\d_]|[^\W\d_][^\s]*\d[^\s]*[^\W\d_]|^[\d@$€£|+]{1,2}[^\W\d_]{2}|([^\W\d_])\1\1")
THRICE = re.compile(r"(.)\1\1")
SENTENCE_SIGNS = ".,;:?\"'()#%&*"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else SYMBOLS - 1


def symbol_table() -> np.ndarray:
    """The model's symbol for each byte of lower- or upper-case UTF-8 text."""
    table = np.zeros(256, np.int64)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = SYMBOLS - 1
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after two others, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = symbol_table(), np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = filled(part, "text")
                size = int(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)[-1])
                s = table[np.frombuffer(texts.buffers()[2], np.uint8, size)] if size else np.zeros(0, np.int64)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["place", "n"])

    counts = np.full(SYMBOLS ** 3, 0.1)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


@dataclass
class Restorer:
    """Restores disguised words, remembering those it has seen."""

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.chances = self.model.tolist()

    def word(self, written: str) -> str:
        """The letters of a word as its writer meant it; most words are plain."""
        found = self.known.get(written)
        if found is None:
            core = written.lower().strip(SENTENCE_SIGNS)
            if not core.isalpha() or THRICE.search(core):
                core = EDGE_SIGNS.sub("", core)
                core = self.decoded(core) if HIDDEN.search(core) else NOT_LETTERS.sub("", core)
            found = core
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[written] = found
        return found

    def decoded(self, written: str) -> str:
        """Best path through the lattice.  A state is the last two letters, which decide how
        likely the next one is; a sign means two letters at most, so all states are kept."""
        paths = {"": (0.0, "")}
        for sign in written:
            letter = sign.isalpha()
            options = [(sign, 0.0)] if letter else [(c, DISGUISE) for c in LOOK_ALIKES.get(sign, "")]
            ahead: dict[str, tuple[float, str]] = {}
            for state, (score, text) in paths.items():
                if not options or letter and text.endswith(sign):
                    dropped = score + (REPEAT if letter else 0.0)
                    ahead[state] = max(ahead.get(state, (-math.inf, "")), (dropped, text))
                for c, cost in options:
                    reached = score + cost + self.chance(state, c)
                    ahead[(state + c)[-2:]] = max(ahead.get((state + c)[-2:], (-math.inf, "")), (reached, text + c))
            paths = ahead
        return max((score + self.chance(state, ""), text) for state, (score, text) in paths.items())[1]

    def chance(self, before: str, letter: str) -> float:
        """Log-probability of a letter, or of the word's end, after up to two others."""
        a, b = (0, 0, *map(symbol, before))[-2:]
        return self.chances[a][b][symbol(letter) if letter else 0]

    def lone_sign(self, written: str, restored: str) -> str:
        """The letter or look-alike that a word consists of; empty for any other word."""
        if restored:
            return restored if len(restored) == 1 else ""
        core = written.strip(SENTENCE_SIGNS)
        core = core.rstrip("!") or core
        return core if core in LOOK_ALIKES else ""

    def spaced(self, signs: str) -> list[str]:
        """What a run of single signs may mean: the whole as one word, and without what may stand beside it."""
        before = after = 0
        while before < BESIDE and signs[before:before + 1] in STAND_ALONE:
            before += 1
        while after < BESIDE and signs[len(signs) - after - 1:len(signs) - after] in STAND_ALONE:
            after += 1
        parts = {signs[a:len(signs) - b] for a in range(before + 1) for b in range(after + 1) if len(signs) - a - b > 2 or a == b == 0}
        found = {p if p.isalpha() and not THRICE.search(p) else self.decoded(p) for p in parts if any(map(str.isalpha, p))}
        return sorted(found - {""})

    def of_texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Restored distinct words, and pairs (text, word) that say which stand where."""
        distinct, which, starts = split_words(texts)
        words = [self.word(w) for w in distinct]
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        signs = [self.lone_sign(w, r) for w, r in zip(distinct, words)]
        single = np.fromiter(map(bool, signs), bool, len(signs))[which] if len(which) else np.zeros(0, bool)
        # Three or more single letters or look-alikes in a row are one word written with spaces.
        edge = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
        extra, places = {}, {}
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            for text in np.unique(owner[a:b]).tolist() if b - a > 2 else ():
                run = which[a:b][owner[a:b] == text]
                if len(run) > 2:
                    for word in self.spaced("".join(signs[i] for i in run)):
                        if word not in places:
                            places[word] = len(words)
                            words.append(word)
                        extra[text, places[word]] = None
        pairs = np.unique(owner * (len(words) + 1) + which)
        more = np.array(list(extra), np.int64).reshape(-1, 2)
        return words, np.append(pairs // (len(words) + 1), more[:, 0]), np.append(pairs % (len(words) + 1), more[:, 1])


def traits(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings (marked by a star)."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)] if word else []


def toxic_words(labelled: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Words and beginnings that mark toxic texts, with the share of toxic ones among the texts that hold them.

    ``labelled`` has ``text`` and ``toxic``.  A trait counts if most texts with it
    are toxic and chance would hardly bring that about for any of the traits.  All that
    count are kept; the labelled texts, of which there are so many at most, bound them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, text, word = restorer.of_texts(filled(part, "text"))
                toxic = np.array(part.column(1).to_pylist(), np.int64)
                numbers: dict[str, int] = {}
                own = [[numbers.setdefault(t, len(numbers)) for t in traits(w)] for w in words]
                sizes = np.fromiter(map(len, own), np.int64, len(own))
                flat = np.fromiter((i for o in own for i in o), np.int64)
                first = np.cumsum(sizes) - sizes
                there = np.repeat(first[word] - (np.cumsum(sizes[word]) - sizes[word]), sizes[word]) + np.arange(sizes[word].sum())
                pairs = np.unique(np.repeat(text, sizes[word]) * (len(numbers) + 1) + flat[there])
                holder, trait = pairs // (len(numbers) + 1), pairs % (len(numbers) + 1)
                all_n = np.bincount(trait, minlength=len(numbers))
                bad_n = np.bincount(trait, toxic[holder], len(numbers)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.string()), pa.array(all_n), pa.array(bad_n)],
                                                 ["trait", "n", "bad"])

    n, bad = labelled.agg(F.count("toxic"), F.sum("toxic")).first()
    if not n or not bad or bad == n:
        return {}
    base = bad / n
    counts = materialize(labelled.select("text", "toxic").mapInArrow(count, "trait string, n long, bad long").groupBy("trait").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("bad > 1"))
    share = (F.col("bad") + 0.5) / (F.col("n") + 1)
    gain = F.col("bad") * F.log(share / base) + (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - base))
    rows = counts.where(share > 0.5).select("trait", share.alias("share"), gain.alias("gain"))
    tried = max(2, counts.count())
    best = rows.where(F.col("gain") > math.log(tried)).select("trait", "share")
    return {r["trait"]: r["share"] for r in best.collect()}


def evidence(words: list[str], text: np.ndarray, word: np.ndarray, texts: int, toxic: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's summed and strongest evidence (as log-odds) and the logarithm of its
    number of distinct words; and for each pair of text and word whether the word counts."""
    starts = {t.rstrip("*")[:BEGINNINGS[0]] for t in toxic}  # most words begin like no toxic one
    chance = np.fromiter((max(toxic.get(t, 0.0) for t in traits(w)) if w and w[:BEGINNINGS[0]] in starts else 0.0 for w in words), np.float64, len(words))
    hit = chance[word] > 0
    odds = np.log(chance[word[hit]] / (1 - chance[word[hit]]))
    strongest = np.zeros(texts)
    np.maximum.at(strongest, text[hit], odds)
    sizes = np.log1p(np.bincount(text, minlength=texts))
    return np.stack([np.log1p(np.bincount(text[hit], odds, texts)), strongest, sizes, np.ones(texts)], axis=1), hit


def weigh_evidence(labelled: DataFrame, model: np.ndarray, toxic: dict[str, float]) -> np.ndarray:
    """Weights of the evidence by logistic regression on the labelled texts: a long clean
    text holds more words that look toxic by chance, so it takes more to convict it."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, text, word = restorer.of_texts(filled(part, "text"))
                x = evidence(words, text, word, part.num_rows, toxic)[0]
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), part.column(1).cast(pa.float64())], ["a", "b", "c", "d", "toxic"])

    rows = np.array(labelled.select("text", "toxic").mapInArrow(gather, "a double, b double, c double, d double, toxic double").collect())
    x, y = rows[:, :4], rows[:, 4]
    weights = np.zeros(4)
    for _ in range(25):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.05 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(4), slope)
    return weights


@dataclass
class ToxicityModel:
    """What scoring needs: the character model, toxic words and beginnings, and the weights of their evidence."""

    characters: np.ndarray
    toxic: dict[str, float]
    weights: np.ndarray


def fit(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Fit the character model to all of ``docs`` and the rest to ``labelled`` (``text``, ``toxic``).
    Without labelled texts of both kinds, every text will score 0."""
    characters = character_model(docs)
    toxic = toxic_words(labelled, characters)
    return ToxicityModel(characters, toxic, weigh_evidence(labelled, characters, toxic) if toxic else np.array([0, 0, 0, -30.0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and ``toxic_words``, the restored words behind it.

    A text without words scores 0.  Other columns stay, ones with these names are replaced.
    """
    docs = docs.drop("score", "predicted", "toxic_words")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.characters)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, text, word = restorer.of_texts(filled(part, "text"))
                x, hit = evidence(words, text, word, part.num_rows, model.toxic)
                found: list[list[str]] = [[] for _ in range(part.num_rows)]
                for i, w in zip(text[hit].tolist(), word[hit].tolist()):
                    found[i].append(words[w])
                worded = x[:, 2] > 0
                scores = worded / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(found, pa.list_(pa.string()))],
                    [*part.schema.names, "score", "predicted", "toxic_words"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double, predicted int, toxic_words array<string>")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, at most ``LABELLED_DOCUMENTS``, chosen by a hash of their id."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    return docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
