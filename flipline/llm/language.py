"""Language of documents, from a language for every word.

A linear-chain conditional random field labels the words of a text.  A word
speaks for a language through its character pairs and triples, its beginning
and end, and its entry in a lexicon of the training words; learned transitions
say how often the language changes from one word to the next.  Forward-backward
gives each word's probabilities, and a document's are their mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, split_words, starts_of, take, text_slices

#: Words in a chain; a longer text is labelled chain by chain, to its end.
CHAIN = 32
#: Most letters of a word; a longer one, as in scripts without spaces, is read as several.
WIDTH = 16
BUCKETS = 1 << 16
NO_LANGUAGE = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def spelled(word: str) -> list[str]:
    """The letters of a word, in pieces of ``WIDTH``; none for a word without letters."""
    letters = NOT_LETTERS.sub("", word).lower()
    if not letters.isalpha():  # numbers beyond the digits, such as fractions
        letters = "".join(filter(str.isalpha, letters))
    return [letters[i:i + WIDTH] for i in range(0, len(letters), WIDTH)]


def word_features(words: list[str], lexicon: np.ndarray) -> np.ndarray:
    """Feature numbers of each word, one row per word; ``BUCKETS`` fills the places left over."""
    codes = np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    size = (codes != 0).sum(axis=1)
    framed = np.zeros((len(words), WIDTH + 2), np.uint64)
    framed[:, 0], framed[:, 1:-1] = 1, codes
    framed[np.arange(len(words)), size + 1] = 2

    def bucket(hashed: np.ndarray, kind: int) -> np.ndarray:
        mixed = (hashed + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(48)).astype(np.int64)

    columns = []
    for n in (2, 3):
        grams = framed[:, :WIDTH + 3 - n].copy()
        for k in range(1, n):
            grams = grams * np.uint64(1_000_003) + framed[:, k:WIDTH + 3 - n + k]
        there = np.arange(WIDTH + 3 - n) + n <= (size + 2)[:, None]
        columns.append(np.where(there, bucket(grams, n), BUCKETS))
    whole = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        whole = whole * np.uint64(1_000_003) + codes[:, k]
    known = np.isin(whole, lexicon)
    columns.append(np.where(known, bucket(whole, 5), BUCKETS)[:, None])
    for n in (4, 5):  # longer affixes than the triples
        ends = np.take_along_axis(framed, np.maximum(size[:, None] + 1 - np.arange(n), 0), axis=1)
        for kind, part in ((10, framed[:, :n]), (20, ends)):
            hashed = np.zeros(len(words), np.uint64)
            for k in range(n):
                hashed = hashed * np.uint64(1_000_003) + part[:, k]
            columns.append(np.where(size + 1 >= n, bucket(hashed, kind + n), BUCKETS)[:, None])
    return np.concatenate(columns, axis=1)


def word_hashes(words: list[str]) -> np.ndarray:
    codes = np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    whole = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        whole = whole * np.uint64(1_000_003) + codes[:, k]
    return whole


def forward_backward(emitted: np.ndarray, there: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``emitted``: (place, chain, label) log scores; ``there``: (place, chain), False
    behind a chain's last word; ``moves``: (from, to) log scores.
    """
    e = np.exp(emitted - emitted.max(axis=2, keepdims=True))
    a = np.exp(moves - moves.max())
    fore, back = np.empty_like(e), np.ones_like(e)
    fore[0] = e[0] / e[0].sum(axis=1, keepdims=True)
    for t in range(1, len(e)):
        step = fore[t - 1] @ a * e[t]
        fore[t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros_like(a)
    for t in range(len(e) - 1, 0, -1):
        ahead = e[t] * back[t]
        pairs = there[t] / np.maximum(np.einsum("ci,ij,cj->c", fore[t - 1], a, ahead), 1e-30)
        expected += a * ((fore[t - 1] * pairs[:, None]).T @ ahead)
        step = ahead @ a.T
        back[t - 1] = np.where(there[t][:, None], step / step.sum(axis=1, keepdims=True), 1)
    both = fore * back
    return both / both.sum(axis=2, keepdims=True) * there[:, :, None], expected


@dataclass
class LanguageModel:
    """A fitted field: languages, lexicon, feature weights and transitions."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def emitted(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), len(self.languages)), np.float32)
        for column in features.T:
            out += self.weights[column]
        return out

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's mean label probabilities, and how many words had letters."""
        distinct, which, starts = split_words(texts, unicode=True)
        pieces = [spelled(w) for w in distinct]
        words = [p for word in pieces for p in word]
        which, ends = take(np.arange(len(words)), starts_of(np.fromiter(map(len, pieces), np.int64, len(pieces))), which)
        kept = ends[starts]
        counts = np.diff(kept)
        total = np.zeros((len(texts), len(self.languages)))
        if not len(which):
            return total, counts
        scores = self.emitted(word_features(words, self.lexicon))
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(which)) - np.repeat(kept[:-1], counts)
        chains = -(-counts // CHAIN)
        chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
        emitted = np.zeros((CHAIN, int(chains.sum()), len(self.languages)), np.float32)
        there = np.zeros(emitted.shape[:2], bool)
        emitted[place % CHAIN, chain], there[place % CHAIN, chain] = scores[which], True
        found = forward_backward(emitted, there, self.moves)[0][place % CHAIN, chain]
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner, found[:, k], len(texts))
        return total / np.maximum(counts, 1)[:, None], counts


def fit(samples: list[tuple[str, str]], rounds: int = 40, chains: int = 3000, seed: int = 7) -> LanguageModel | None:
    """Fit the field to ``(text, language)`` samples; None without any word.

    Half of the training chains change from one sample to another on the way, as
    code-switched text does, which is what the transitions are learned from.
    """
    words = [([p for w in text.split() for p in spelled(w)], lang) for text, lang in samples]
    words = [(w, lang) for w, lang in words if w]
    if not words:
        return None
    languages = sorted({lang for _, lang in words})
    by_language = {lang: [w for w, x in words if x == lang] for lang in languages}
    rng = np.random.default_rng(seed)
    places: list[list[str]] = []
    labels = np.full((CHAIN, chains), -1)
    for c in range(chains):
        chain: list[str] = []
        while len(chain) < CHAIN:
            k = c % len(languages) if not chain else int(rng.integers(len(languages)))
            pool = by_language[languages[k]]
            source = pool[int(rng.integers(len(pool)))]
            size = int(rng.integers(4, CHAIN)) if c % 2 else CHAIN
            at = int(rng.integers(max(1, len(source) - size + 1)))
            part = source[at:at + size][:CHAIN - len(chain)]
            labels[len(chain):len(chain) + len(part), c] = k
            chain += part
            if not c % 2:
                break
        places.append(chain)
    counted = Counter(w for chain in places for w in chain)
    number = {w: i for i, w in enumerate(counted)}
    lexicon = np.unique(word_hashes([w for w, n in counted.items() if n > 2] or list(counted)))
    features = word_features(list(counted), lexicon)
    which = np.zeros(labels.shape, np.int64)
    for c, chain in enumerate(places):
        which[:len(chain), c] = [number[w] for w in chain]
    there, size = labels >= 0, len(languages)
    truth = np.eye(size, dtype=np.float32)[np.maximum(labels, 0)] * there[:, :, None]
    seen = np.zeros((size, size))
    both = there[1:]
    np.add.at(seen, (labels[:-1][both], labels[1:][both]), 1)
    model = LanguageModel(languages, lexicon, np.zeros((BUCKETS + 1, size), np.float32), np.zeros((size, size), np.float32))
    moments = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
    for _ in range(rounds):  # AdaGrad on the log-likelihood, with a little decay
        found, expected = forward_backward(model.emitted(features)[which], there, model.moves)
        missing, slope = truth - found, np.zeros_like(model.weights)
        for k in range(size):
            per_word = np.bincount(which[there], missing[:, :, k][there], len(features))
            slope[:, k] = np.bincount(features.ravel(), np.repeat(per_word, features.shape[1]), BUCKETS + 1)
        slope[BUCKETS] = 0
        for weights, s, m in ((model.weights, slope - 0.01 * model.weights, moments[0]), (model.moves, seen - expected, moments[1])):
            m += s * s
            weights += 0.1 * s / np.sqrt(m + 1e-6)
    return model


def training_samples(labelled: DataFrame, per_language: int = 300, characters: int = 1500) -> list[tuple[str, str]]:
    """A bounded sample to fit on: at most ``per_language`` rows of each language, chosen
    by a hash of the text, and of each a passage of ``characters`` from a hashed place."""
    hashed = F.xxhash64("text")
    order = Window.partitionBy("lang").orderBy("h", "text")
    rows = labelled.where("lang is not null and text is not null").select("lang", hashed.alias("h"), F.substring(
        F.col("text"), (1 + F.pmod(hashed, F.greatest(F.length("text") - characters, F.lit(0)) + 1)).cast("int"), F.lit(characters)).alias("text"))
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    return [(r["text"], r["lang"]) for r in chosen.orderBy("lang", "n").collect()]


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's words in that language.

    Every other column stays (ones with these names are replaced).  A text that is
    null or has no letter, and any text without a model, gets ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                names, scores = [NO_LANGUAGE] * part.num_rows, np.zeros(part.num_rows)
                if model:
                    shares, counts = model.of_texts(filled(part, "text"))
                    names = [model.languages[k] if n else NO_LANGUAGE for k, n in zip(shares.argmax(axis=1), counts)]
                    scores = np.where(counts > 0, np.minimum(shares.max(axis=1), 1), 0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")
