"""Score texts for toxicity after undoing disguised spelling.

Some writers hide words from filters: "1d10t", "l o s e r", "stuuupid". Each such
spelling is seen as a plain word sent through a noisy channel. All plain words that
it may stand for form a lattice of characters, and a Viterbi search picks the most
likely one under a character model of the corpus. Words in plain spelling have only
themselves in their lattice and pass as they are.

What is toxic is learned from labelled texts, restored in the same way: how much
surer each word, or the beginning that related words share, makes one of the label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import LOWER, Words, mix, pieces, split_words, text_bytes
from beatwise.operators.lineage import cut_lineage

#: Labelled texts that are learned from, at most.
TRAINING_TEXTS = 50_000
#: What digits and signs may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log-probabilities of the channel: a sign for a letter, a sign meant as such, a repeated letter, a sign
#: that ends a word, a gap inside a spelled-out word, and one between two such words.
_SWAPPED, _MEANT, _REPEATED, _TRAILING, _SPREAD, _PARTED = (math.log(p) for p in (0.3, 0.02, 0.3, 0.3, 0.9, 0.1))
#: A letter counts as doubled on purpose if fewer than this share of its kind are followed by another.
_RARE_DOUBLE = 0.002
#: Bytes of the word beginnings that are learned beside whole words.
_BEGINNINGS = (4, 5, 6)
#: A word counts from this many toxic texts on, and if it makes a text this likely to be toxic: first the surest
#: words are learned, then less and less sure ones from the toxic texts that hold none of those.
_LEAST_TEXTS, _LEAST_SURENESS = 3, (0.97, 0.9, 0.5)
#: Texts that score less are not explained by the words learned so far.
_EXPLAINED = 0.3
#: How many of all words looked at may pass for telling by chance.
_CHANCE_WORDS = 0.05
#: The score of a text that gives no reason for one.
_NO_REASON = 0.01

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_SIGN = np.isin(_BYTES, [ord(c) for c in STANDS_FOR])
#: The character model's symbols: 0 ends a word, then a-z, then bytes of other letters.
_SYMBOL = np.where(_BYTES >= 0x80, 32 + (_BYTES & 31), np.where(_LETTER, _BYTES - 0x60, 0))
_SYMBOLS = 64


def _contexts(data: np.ndarray) -> np.ndarray:
    """For each byte the number of its symbol after the two before it; nothing before a word counts."""
    now = _SYMBOL[data]
    last = np.concatenate([[0], now[:-1]])
    before = np.where(last > 0, np.concatenate([[0], last[:-1]]), 0)
    return (before * _SYMBOLS + last) * _SYMBOLS + now


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for piece in pieces(batch):
            data, offsets = text_bytes(piece.column("text"))
            # Texts are set apart by a space, so none runs into the next.
            apart = np.insert(LOWER[data], offsets[1:], 0x20)
            counts += np.bincount(_contexts(apart), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["context", "n"])


def learn_characters(documents: DataFrame) -> np.ndarray:
    """How often each symbol follows each two others in all texts."""
    counts = np.zeros(_SYMBOLS**3, np.int64)
    rows = documents.select("text").mapInArrow(_count_contexts, "context long, n long")
    for context, n in rows.groupBy("context").agg(F.sum("n")).toLocalIterator():
        counts[context] = n
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


@dataclass
class Channel:
    """Restores disguised words; `counts` comes from ``learn_characters``."""

    counts: np.ndarray
    restored: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        single = self.counts.sum((0, 1)) + 1.0
        double = self.counts.sum(0)
        after = (double + 5 * single / single.sum()) / (double.sum(1, keepdims=True) + 5)
        exact = (self.counts + 5 * after) / (self.counts.sum(2, keepdims=True) + 5)
        self.log = np.log(exact).ravel().tolist()
        same = np.diagonal(double) / np.maximum(double.sum(1), 1)
        self.odd_double = (same < _RARE_DOUBLE)[_SYMBOL] & _LETTER & (_BYTES < 0x80)

    def __getstate__(self):
        return {"counts": self.counts}

    def __setstate__(self, state):
        self.__init__(state["counts"])

    def disguised(self, words: Words) -> np.ndarray:
        """Which words mix letters with signs, or repeat letters as no word does."""
        data = words.data
        follows = np.zeros(len(data) + 1, bool)
        follows[1 : len(data)] = data[1:] == data[:-1]
        thrice = follows[:-1] & np.concatenate([[False], follows[:-2]]) & _LETTER[data] & (data < 0x80)
        twice = follows[:-1] & self.odd_double[data]
        # A repetition counts for a word only behind its first byte.
        repeated = np.concatenate([[0], np.cumsum(thrice | twice)])
        letters, signs = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_LETTER, _SIGN))
        mixed = (letters[words.end] > letters[words.start]) & (signs[words.end] > signs[words.start])
        return mixed | (repeated[words.end] > repeated[np.minimum(words.start + 1, words.end)])

    def restore(self, word: str) -> str:
        """The most likely plain spelling of a lower-case word; spaces part the letters of a spelled-out one."""
        found = self.restored.get(word)
        if found is None:
            if len(self.restored) > 200_000:
                self.restored.clear()
            found = self.restored[word] = self._search(word)
        return found

    def _search(self, word: str) -> str:
        # Each state is the last two symbols; it keeps the best way to it: (score, letters so far as a linked list).
        ways = {0: (0.0, None)}
        previous = ""
        end = len(word.rstrip("!|+$@"))
        for i, char in enumerate(word):
            if char == " ":
                options = [("", _SPREAD), (" ", _PARTED)]
            elif char in STANDS_FOR:
                options = [*((letter, _SWAPPED) for letter in STANDS_FOR[char]), (char, _MEANT)]
                if i >= end or char == previous:
                    options.append(("", _TRAILING))
            else:
                options = [(char, 0.0)]
                if char == previous:
                    options.append(("", _REPEATED))
            if char != " ":
                previous = char
            following = {}
            for state, (score, path) in ways.items():
                for letter, cost in options:
                    to, total = state, score + cost
                    for byte in letter.encode():
                        symbol = int(_SYMBOL[byte])
                        total += self.log[to * _SYMBOLS + symbol]
                        to = (to % _SYMBOLS) * _SYMBOLS + symbol if symbol else 0
                    if to not in following or following[to][0] < total:
                        following[to] = total, (path, letter) if letter else path
            ways = following
        _, path = max(((score + self.log[state * _SYMBOLS], path) for state, (score, path) in ways.items()), key=lambda w: w[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


def _spelled_out(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of three or more single characters with small gaps, within a text."""
    starts = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    single = starts[words.end] - starts[words.start] == 1
    owner = words.owner()
    joined = single[1:] & single[:-1] & (owner[1:] == owner[:-1]) & (words.start[1:] - words.end[:-1] <= 3)
    edges = np.diff(np.concatenate([[0], joined.view(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = last - first >= 2
    return first[long], last[long]


def plain_words(texts: pa.Array, channel: Channel) -> tuple[Words, np.ndarray]:
    """The lower-case words of some texts, restored where they are disguised, and each one's text number."""
    words = split_words(texts, _LETTER | _SIGN, lower=True)
    owner = words.owner()

    def text(i: int, j: int) -> str:
        return words.data[words.start[i] : words.end[j]].tobytes().decode()

    odd = channel.disguised(words)
    added, owners = [], []
    for i in np.flatnonzero(odd):
        added.append(channel.restore(text(i, i)))
        owners.append(owner[i])
    for i, j in zip(*_spelled_out(words)):
        # A wider gap than the others' parts two words.
        parts = [text(k, k) + (" " if k < j and words.start[k + 1] - words.end[k] <= 1 else "  ") for k in range(i, j + 1)]
        for run in "".join(parts).strip().split("  "):
            added += (found := channel.restore(run).split())
            owners += [owner[i]] * len(found)
    spelled = np.frombuffer(" ".join(added).encode(), np.uint8)
    sizes = np.array([len(w.encode()) for w in added], np.int64)
    start = len(words.data) + np.cumsum(sizes + 1) - sizes - 1
    keep = ~odd
    return Words(
        np.concatenate([words.data, spelled]), np.concatenate([words.start[keep], start]),
        np.concatenate([words.end[keep], start + sizes]), words.first,
    ), np.concatenate([owner[keep], np.array(owners, np.int64)])


def _features(words: Words) -> np.ndarray:
    """A row per word: a hash of the word, and of each beginning that it is longer than or as long as (else of the word)."""
    columns = [words.hashes()]
    for size in _BEGINNINGS:
        cut = Words(words.data, words.start, np.minimum(words.end, words.start + size), words.first)
        columns.append(np.where(words.end - words.start >= size, mix(cut.hashes() + np.uint64(size)), columns[0]))
    return np.stack(columns, 1)


def _texts_with(channel: Channel, wanted: np.ndarray | None = None):
    """In how many texts each word or beginning occurs; only of those in the sorted array `wanted` if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words, owner = plain_words(piece.column("text"), channel)
                found = _features(words)
                owner = np.repeat(owner, found.shape[1])
                found = found.ravel()
                if wanted is not None:
                    place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                    known = wanted[place] == found
                    found, owner = found[known], owner[known]
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                values, counts = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["feature", "n"])

    return run


def _count_texts(texts: DataFrame, channel: Channel, least: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    rows = texts.select("text").mapInArrow(_texts_with(channel, wanted), "feature long, n long").groupBy("feature").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    # Their number is bounded by the texts learned from.
    found = np.array([tuple(r) for r in rows.toLocalIterator()], np.int64).reshape(-1, 2)
    values = found[:, 0].astype(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], found[order, 1]


@dataclass
class Toxicity:
    """What ``learn_toxicity`` found: sorted word and beginning hashes, and how sure each makes one."""

    channel: Channel
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    sureness: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """The score of every text, and the restored words that speak for its toxicity."""
        words, owner = plain_words(texts, self.channel)
        score = np.full(len(texts), math.log(1 - _NO_REASON))
        reasons: list[list[str]] = [[] for _ in range(len(texts))]
        if len(self.features):
            found = _features(words)
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            sure = np.where(self.features[place] == found, self.sureness[place], 0.0).max(1, initial=0.0)
            # Each word speaks once in a text, however often it occurs.
            telling = np.flatnonzero(sure)
            _, first = np.unique(np.stack([owner[telling].astype(np.uint64), found[telling, 0]]), axis=1, return_index=True)
            for i in telling[np.sort(first)]:
                score[owner[i]] += math.log(1 - sure[i])
                reasons[owner[i]].append(words.data[words.start[i] : words.end[i]].tobytes().decode(errors="replace"))
        return 1 - np.exp(score), reasons

    def with_words(self, features: np.ndarray, sureness: np.ndarray) -> Toxicity:
        """This model with more words; for one that is known already, the surer figure counts."""
        features, sureness = np.concatenate([self.features, features]), np.concatenate([self.sureness, sureness])
        order = np.lexsort((-sureness, features))
        features, first = np.unique(features[order], return_index=True)
        return Toxicity(self.channel, features, sureness[order][first])

    def unexplained(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the texts that this model doesn't find toxic."""
        for batch in batches:
            for piece in pieces(batch):
                yield piece.filter(pa.array(self.score(piece.column("text"))[0] < _EXPLAINED))


def _telling_words(channel: Channel, toxic: DataFrame, clean: DataFrame, least_sureness: float) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings that are far commoner in toxic texts than chance allows, and how sure each makes one."""
    features, with_label = _count_texts(toxic, channel, _LEAST_TEXTS)
    without = np.zeros(len(features))
    if len(features):
        others, counts = _count_texts(clean, channel, 1, features)
        without[np.searchsorted(features, others)] = counts
    n_toxic, n_clean = toxic.count(), clean.count()
    if not len(features) or not n_clean:
        return features[:0], without[:0]
    usual = n_toxic / (n_toxic + n_clean)
    share = with_label / (with_label + without)
    # How much better the word's own share explains its texts than the usual one does. By chance, e to the
    # power of this is reached by at most one word in as many.
    surprise = with_label * np.log(share / usual)
    some = without > 0
    surprise[some] += without[some] * np.log((1 - share[some]) / (1 - usual))
    # One more text without the label keeps rare words from being taken for certain.
    sureness = np.clip((with_label / (with_label + without + 1) - usual) / (1 - usual), 0.0, 0.999)
    telling = (surprise > math.log(len(features) / _CHANCE_WORDS)) & (sureness >= least_sureness)
    return features[telling], sureness[telling]


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Toxicity:
    """Learn from the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) covers.

    All texts shape the character model. At most TRAINING_TEXTS labelled ones,
    picked by a hash of their doc_id, are learned from. Labels that are null, or
    without a document, are ignored.

    Copies of a toxic text make all of its words look toxic. So less sure words
    are only learned from toxic texts that the surest words leave unexplained.
    """
    model = Toxicity(Channel(learn_characters(documents)))
    picked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    known = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    toxic, clean = known.where("toxic = 1").select("text"), known.where("toxic != 1").select("text")
    for least_sureness in _LEAST_SURENESS:
        model = model.with_words(*_telling_words(model.channel, toxic, clean, least_sureness))
        toxic = cut_lineage(toxic.mapInArrow(model.unexplained, "text string"))
    return model


def score_toxicity(documents: DataFrame, model: Toxicity) -> DataFrame:
    """Per document its doc_id, score (0 to 1) and the restored ``words`` that speak for its toxicity.

    A null or empty text has the score of one that gives no reason. Repeated
    rows are scored each; other columns are ignored. Texts are scored whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                scores, reasons = model.score(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(scores), pa.array(reasons, pa.list_(pa.string()))],
                    ["doc_id", "score", "words"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, words array<string>")
