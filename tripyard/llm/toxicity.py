"""Toxicity by a learned lexicon, found despite misspellings and weighed by its context.

The lexicon is a trie of terms and word stems that labelled toxic texts have and
others lack. Levenshtein automata of all terms run over the trie at once: a
word's letters drive one automaton whose states are made when first reached.
"""

import math
import re

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.labelled import held_out, training_texts
from tripyard.llm.quality_classifier import fit_sigmoid
from tripyard.llm.tables import map_texts, read_documents, texts, written

WORD = re.compile(r"[^\W_]+(?:[$@!*'][^\W_]+)*")
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
QUOTES = re.compile(r"[\"“”„«»]")
REPORTING = frozenset("said says say wrote writes called quote quoted quotes term word insult reported alleged "
                      "dit écrit mot sagte schrieb wort dijo escribió palabra".split())
ADDRESS = frozenset("you your youre u ur du dich dein ihr tu toi ton vous votre tú usted eres".split())


class LexiconAutomaton:
    """Finds the term that a word starts with, give or take a few edits.

    An edit is one letter inserted, left out or replaced, or two neighbours swapped. Terms
    of up to 4 letters allow none, up to 8 letters one, longer ones two.
    """

    def __init__(self, terms: list[str], max_states: int = 200_000):
        self.terms, self.max_states = terms, max_states
        self.next, self.term_at, self.room = [{}], {}, [0]
        for number, term in enumerate(terms):
            allowed, node = 0 if len(term) <= 4 else 1 if len(term) <= 8 else 2, 0
            self.room[0] = max(self.room[0], allowed)
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.room.append(0)
                node = self.next[node][letter]
                self.room[node] = max(self.room[node], allowed)
            self.term_at[node] = number, allowed
        self._forget()

    def _forget(self) -> None:
        start = self._closed({(0, ""): 0})
        self.states, self.number, self.steps = [start], {start: 0}, {}
        self.hits = [None]

    def _closed(self, reached: dict) -> frozenset:
        """Add the places reached by leaving letters of a term out."""
        todo = list(reached.items())
        while todo:
            (node, swap), edits = todo.pop()
            for child in self.next[node].values() if not swap else ():
                if edits < self.room[child] and reached.get((child, ""), 9) > edits + 1:
                    reached[child, ""] = edits + 1
                    todo.append(((child, ""), edits + 1))
        return frozenset((node, swap, edits) for (node, swap), edits in reached.items())

    def _step(self, state: int, letter: str) -> int:
        """The next state; -1 when no term can match any more."""
        reached = {}

        def reach(node: int, edits: int, swap: str = "") -> None:
            if edits <= self.room[node] and edits < reached.get((node, swap), 9):
                reached[node, swap] = edits

        for node, swap, edits in self.states[state]:
            if swap:  # the letter before was the term's next but one; now the skipped letter has to come
                if letter == swap[0] and swap[1] in self.next[self.next[node].get(swap[0], 0)]:
                    reach(self.next[self.next[node][swap[0]]][swap[1]], edits)
                continue
            reach(node, edits + 1)
            for expected, child in self.next[node].items():
                reach(child, edits + (letter != expected))
                if letter != expected and letter in self.next[child] and edits < self.room[self.next[child][letter]]:
                    reach(node, edits + 1, expected + letter)
        if not reached:
            return -1
        after = self._closed(reached)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            ends = [(edits, *self.term_at[node]) for node, swap, edits in after if not swap and node in self.term_at]
            fits = [(edits, term) for edits, term, allowed in ends if edits <= allowed]
            self.hits.append(min(fits, default=None))
        return self.number[after]

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the closest term at the start of the word, or None."""
        if len(self.states) > self.max_states:
            self._forget()
        state, best, steps = 0, None, self.steps
        for letter in word:
            key = (state, letter)
            state = steps.get(key)
            if state is None:
                state = steps[key] = self._step(key[0], letter)
            if state < 0:
                break
            hit = self.hits[state]
            if hit is not None and (best is None or hit < best):
                best = hit
        return best


def context_factor(text: str, start: int, end: int, reach: int = 80) -> float:
    """How much a term counts where it stands: less when it is quoted or reported, more when it addresses someone."""
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    around = {w.lower() for w in before.split()[-6:] + after.split()[:3]}
    around = {w.strip(".,;:!?\"'“”„«»") for w in around}
    factor = 0.25 if quoted else 1.0
    if around & REPORTING:
        factor *= 0.5
    if around & ADDRESS and not quoted:
        factor *= 1.5
    return factor


def term_hits(text: str, automaton: LexiconAutomaton, known: dict) -> dict[tuple[int, int], float]:
    """(term, 1 if misspelled) to the sum of its context factors in the text."""
    found = {}
    for match in WORD.finditer(text):
        word = match.group()
        hit = known.get(word, 0)
        if hit == 0:
            lower = word.lower()
            hit = automaton.find(lower)
            plain = lower.translate(LOOKALIKES)
            if plain != lower and hit is None:
                hit = automaton.find(plain)
            if len(known) > 500_000:
                known.clear()
            known[word] = hit
        if hit is not None:
            key = hit[1], int(hit[0] > 0)
            found[key] = found.get(key, 0.0) + context_factor(text, match.start(), match.end())
    return found


@dataclass
class ToxicityModel:
    """Terms, a weight for each as it is spelled and misspelled, and the sigmoid over their sum."""

    terms: list[str] = field(default_factory=list)
    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -4.0

    def scorer(self) -> Callable[[str], float]:
        automaton, known = LexiconAutomaton(self.terms), {}

        def score(text: str) -> float:
            total = sum(self.weights.get(k, 0.0) * v for k, v in term_hits(text, automaton, known).items())
            return float(1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -30, 30))))
        return score


def learn_lexicon(sample: DataFrame, by_chance: float = 0.01, min_ratio: float = 6.0) -> list[str]:
    """Words and stems that mark toxic texts, each in its longest useful form.

    Toxic texts have them ``min_ratio`` times as often as others. Among all stems tested, fewer
    than ``by_chance`` are expected to look as telling without being so (Chernoff's
    bound on the binomial tail). There is no least share of texts, so a language with few toxic texts gets its terms too.
    A stem has 4 to 24 letters and gives way to a longer one that nearly all of its texts share.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]{4,})"), 1))
    stems = F.transform(F.sequence(F.lit(4), F.least(F.lit(24), F.length("word"))), lambda n: F.substring("word", F.lit(1), n))
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    totals = sample.agg(toxic, clean).first()
    if not totals[0] or not totals[1]:
        return []
    per_text = (sample.withColumn("row", F.monotonically_increasing_id()).select("row", "label", F.explode(words).alias("word"))
                .select("row", "label", F.explode(stems).alias("stem")).distinct())
    counted = written(per_text.groupBy("stem").agg(toxic.alias("toxic"), clean.alias("clean")), "stem-counts")
    share = totals[0] / (totals[0] + totals[1])
    texts_with = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / texts_with / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / texts_with / (1 - share))).otherwise(0.0))
    rows = (counted.where((F.col("toxic") / totals[0] >= min_ratio * (F.col("clean") + 0.5) / totals[1])
                          & (surprise >= math.log(max(counted.count(), 1) / by_chance)))
            .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "stem").collect())
    counts = {r.stem: r.toxic for r in rows}
    longer = {}
    for stem, n in counts.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), n)
    kept = [s for s, n in counts.items() if longer.get(s, 0) < 0.9 * n]
    inside = set(kept)
    return [s for s in kept if not any(s[:k] in inside for k in range(4, len(s)))]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000) -> ToxicityModel:
    """Learn lexicon and weights from ``rows_per_class`` labelled documents of each class at most.

    Without toxic or without other rows no term is known and every text scores low.
    """
    sample = training_texts(docs, labels, "toxic", rows_per_class)
    terms = learn_lexicon(sample)
    if not terms:
        return ToxicityModel()

    def make():
        automaton, known = LexiconAutomaton(terms), {}

        def hits(text: str) -> tuple:
            found = term_hits(text, automaton, known)
            return [t for t, _ in found], [e for _, e in found], list(found.values())
        return lambda text: hits(text)

    found = map_texts(sample.select("doc_id", "text"), make, "term array<int>, misspelled array<int>, times array<double>")
    rows = found.join(F.broadcast(sample.select("doc_id", "label").distinct()), "doc_id").drop("doc_id").collect()
    y = np.array([r.label for r in rows])
    counts = {}
    for r in rows:
        for key in zip(r.term, r.misspelled):
            counts.setdefault(key, [0.5, 0.5])[r.label] += 1
    toxic_per_clean, weights = (np.sum(y == 1) + 1) / (np.sum(y == 0) + 1), {}
    for term in range(len(terms)):
        clean, toxic = counts.get((term, 0), (0.5, 0.5))
        weights[term, 0] = max(0.0, float(np.log(toxic / (clean * toxic_per_clean))))
        # a misspelling weighs like its term until clean texts turn out to have words like it
        clean, toxic = counts.get((term, 1), (0.5, 0.5))
        expected = 2 * np.exp(-weights[term, 0])
        weights[term, 1] = max(0.0, float(np.log((toxic + 1.5) / ((clean - 0.5) * toxic_per_clean + expected))))
    totals = np.array([sum(weights[t, e] * v for t, e, v in zip(r.term, r.misspelled, r.times)) for r in rows])
    slope, offset = fit_sigmoid(totals, y, np.ones(len(y)))
    return ToxicityModel(terms, weights, slope, offset)


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, rows_per_class: int = 4000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Only texts enter a score; a null or empty text scores low. Rows that
    ``held_out`` marks are never learned from.
    """
    docs = texts(documents, id_col, text_col)
    model = train_toxicity(docs, labels, rows_per_class)

    def make():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, make, "score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of a folder, learned from its labels."""
    return toxicity_scores(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
