"""Model backends and their deterministic offline defaults.

A backend is created on each Python worker from a picklable factory (a class
or a function without arguments) and reused for every batch that worker
sees.  Four kinds are used:

* sentiment: ``score(texts) -> list of [(label, score), ...]``
* embedding: ``embed(texts) -> (float32 matrix, token counts)``
* chat: ``complete(system, user) -> Completion`` (raises on failure)
* generation: ``generate(prompts, max_new_tokens, repetition_penalty,
  no_repeat_ngram_size) -> list of texts`` (the continuation only)

The defaults need no network and no model files.  They keep the schemas and
the data flow of real models but not their answers.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?", re.UNICODE)

# Small English sentiment lexicon of the default classifier.
POSITIVE_WORDS = [
    "amazing", "awesome", "best", "easy", "excellent", "fantastic", "fast", "good", "great",
    "happy", "impressed", "love", "loves", "nice", "perfect", "recommend", "reliable",
    "satisfied", "solid", "sturdy", "superb", "useful", "value", "well", "wonderful", "works",
]
NEGATIVE_WORDS = [
    "awful", "bad", "broke", "broken", "cheap", "dead", "defective", "disappointed",
    "disappointing", "died", "difficult", "fails", "failed", "hate", "junk", "poor",
    "problem", "problems", "return", "returned", "slow", "stopped", "terrible", "useless",
    "waste", "worse", "worst",
]
NEGATIONS = ["not", "no", "never", "don't", "doesn't", "didn't", "isn't", "wasn't", "won't", "can't"]

# Words left out of the default topic and keyword answers.
STOP_WORDS = [
    "a", "about", "after", "all", "also", "am", "an", "and", "any", "are", "as", "at", "be",
    "because", "been", "but", "by", "can", "could", "did", "do", "does", "for", "from", "get",
    "got", "had", "has", "have", "he", "her", "his", "i", "if", "in", "into", "is", "it", "its",
    "just", "me", "my", "name", "no", "not", "of", "on", "one", "or", "our", "out", "review",
    "she", "so", "than", "that", "the", "their", "them", "then", "there", "they", "this",
    "title", "to", "too", "up", "very", "was", "we", "were", "what", "when", "which", "will",
    "with", "would", "you", "your",
]


def words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text or "")]


class LexiconSentiment:
    """Default classifier: lexicon hits with negation flipping, turned into
    three class probabilities (negative, neutral, positive)."""

    labels = ("negative", "neutral", "positive")

    def __init__(self) -> None:
        self.pos = set(POSITIVE_WORDS)
        self.neg = set(NEGATIVE_WORDS)
        self.negations = set(NEGATIONS)

    def _polarity(self, text: str) -> float:
        score, flip = 0.0, 0
        for w in words(text):
            if w in self.negations:
                flip = 3
                continue
            hit = 1.0 if w in self.pos else -1.0 if w in self.neg else 0.0
            if hit and flip:
                hit = -hit
            score += hit
            flip = max(0, flip - 1)
        return score

    def score(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        out = []
        for t in texts:
            s = self._polarity(t)
            logits = np.array([-s, 0.5 - abs(s) * 0.5, s])
            p = np.exp(logits - logits.max())
            p = p / p.sum()
            out.append([(lab, round(float(v), 4)) for lab, v in zip(self.labels, p)])
        return out


class HashingEmbedder:
    """Default embedder: signed feature hashing of lower-case words into
    ``dim`` buckets (CRC-32, stable across processes), L2-normalized.
    ``tokens`` is the number of words."""

    def __init__(self, dim: int = 16) -> None:
        self.dim = dim

    def embed(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        mat = np.zeros((len(texts), self.dim), dtype=np.float64)
        counts = []
        for r, t in enumerate(texts):
            ws = words(t)
            counts.append(len(ws))
            for w in ws:
                h = zlib.crc32(w.encode("utf-8"))
                mat[r, h % self.dim] += 1.0 if (h >> 31) & 1 else -1.0
        norms = np.linalg.norm(mat, axis=1, keepdims=True)
        mat = np.divide(mat, norms, out=np.zeros_like(mat), where=norms > 0)
        return mat.astype(np.float32), counts


@dataclass
class Completion:
    text: str
    prompt_tokens: int
    completion_tokens: int

    @property
    def total_tokens(self) -> int:
        return self.prompt_tokens + self.completion_tokens


class KeywordTopics:
    """Default chat backend for topic questions: the ``k`` most frequent
    non-stop words of the user text (ties to the first seen), comma-separated."""

    def __init__(self, k: int = 6) -> None:
        self.k = k
        self.stop = set(STOP_WORDS)

    def complete(self, system: str, user: str) -> Completion:
        ws = [w for w in words(user) if len(w) > 2 and w not in self.stop]
        counts = Counter(ws)
        first = {}
        for i, w in enumerate(ws):
            first.setdefault(w, i)
        top = sorted(counts, key=lambda w: (-counts[w], first[w]))[: self.k]
        answer = ", ".join(top)
        return Completion(answer, len(words(system)) + len(words(user)), len(top))


class TopicVotes:
    """Default chat backend for merging topic lists: counts how many lines
    (batch answers) name each item, case-insensitively, and answers with the
    ``k`` most named, written as first seen, ties to the first seen."""

    def __init__(self, k: int = 6) -> None:
        self.k = k

    def complete(self, system: str, user: str) -> Completion:
        votes: Counter = Counter()
        shown: dict[str, str] = {}
        first: dict[str, int] = {}
        seen = 0
        for line in user.splitlines():
            items = {}
            for piece in line.split(","):
                item = piece.strip().strip(".").strip()
                if item:
                    key = item.lower()
                    items.setdefault(key, item)
            for key, item in items.items():
                votes[key] += 1
                shown.setdefault(key, item)
                first.setdefault(key, seen)
                seen += 1
        top = sorted(votes, key=lambda k: (-votes[k], first[k]))[: self.k]
        answer = ", ".join(shown[k] for k in top)
        return Completion(answer, len(words(system)) + len(words(user)), len(top))


class ExtractiveSummarizer:
    """Default generator: the leading sentence of the first and of the last
    review in the prompt's review section, cut to ``max_words`` words."""

    def __init__(self, max_words: int = 50) -> None:
        self.max_words = max_words

    @staticmethod
    def _reviews(prompt: str) -> list[str]:
        section = prompt.split("Reviews: ", 1)[1] if "Reviews: " in prompt else prompt
        section = section.split("\n\n", 1)[0]
        parts = [p.strip() for p in section.split(" Review: ")[1:]]
        return [p.split(" Name: ", 1)[0] for p in parts if p]

    @staticmethod
    def _lead(text: str) -> str:
        m = re.search(r"(.+?[.!?])(\s|$)", text, re.S)
        return (m.group(1) if m else text).strip()

    def generate(self, prompts: list[str], max_new_tokens: int = 120, repetition_penalty: float = 1.15,
                 no_repeat_ngram_size: int = 6) -> list[str]:
        out = []
        for p in prompts:
            revs = self._reviews(p)
            if not revs:
                out.append("")
                continue
            picked = [self._lead(revs[0])]
            if len(revs) > 1:
                picked.append(self._lead(revs[-1]))
            ws = " ".join(picked).split()
            limit = min(self.max_words, max_new_tokens)
            out.append(" ".join(ws[:limit]))
        return out


_CACHE: dict[Callable, object] = {}


def backend_from(factory: Callable[[], object]) -> object:
    """The worker's instance for ``factory``, created on first use."""
    inst = _CACHE.get(factory)
    if inst is None:
        inst = factory()
        _CACHE[factory] = inst
    return inst


def chunks(n: int, size: int):
    """``(start, stop)`` slices of ``range(n)`` of at most ``size``."""
    size = max(1, int(size))
    for start in range(0, n, size):
        yield start, min(n, start + size)


def token_estimate(text: str) -> int:
    return int(math.ceil(len(words(text)) * 1.3))
