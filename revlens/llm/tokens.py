"""Token ids of whole texts, cut into pieces.

Text corpora repeat their words, and a word's ids do not depend on the words
around it when the vocabulary drops white space.  So a worker encodes each
distinct word once and puts the texts' ids together from those.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revlens.llm.texts import runs, words

KEPT_WORDS = 500_000  # frequent words come early, so a full cache keeps what it has
KEPT_PARTS = 100_000  # what words have in common; a full cache starts afresh
RUN_BYTES = 1 << 19  # longer runs repeat more of their words
PIECES = [
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
]


class _ByteCharacters(dict):
    """Each character as the byte-level vocabulary spells it, for str.translate."""

    def __missing__(self, point: int) -> str:
        self[point] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(point))[0][0]
        return self[point]


class WordEncoder:
    """Ids of single words by a tokenizer file that lower-cases text, splits it
    by a pattern and drops white space.  Words are split into parts here, and
    each new part goes to the tokenizer's model.  The tokenizer itself gets words
    with a special token, with letters whose lower case depends on their neighbours,
    or with characters that only later versions of Unicode know."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        described = json.loads(self.tokenizer.to_str())
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(f"(?:{pattern})|\\n")
        special = [regex.escape(t["content"]) for t in described["added_tokens"]]
        self.odd = regex.compile("|".join([*special, "Σ", "İ"]))
        self.characters = _ByteCharacters()
        self.parts: dict[str, list[int]] = {}
        # Known words by hash: where their ids begin in ``flat``, and how many they are.
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def lookup(self, hashes: np.ndarray, spell: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begins and sizes in an array of ids for the words with these increasing
        hashes; ``spell`` gives the i-th of them, and is asked for new words only."""
        slot = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[slot] != hashes) if len(self.hashes) else np.arange(len(hashes))
        own = self.encode([spell(i) for i in new.tolist()])
        size = np.fromiter(map(len, own), np.int64, len(own))
        flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(own), np.uint32, int(size.sum()))])
        begin = len(self.flat) + np.cumsum(size) - size
        merged = [np.insert(old, slot[new], added) for old, added in ((self.hashes, hashes[new]), (self.begins, begin), (self.sizes, size))]
        if len(merged[0]) <= KEPT_WORDS:
            (self.hashes, self.begins, self.sizes), self.flat = merged, flat
        at = np.searchsorted(merged[0], hashes)
        return merged[1][at], merged[2][at], flat

    def is_odd(self, text: str) -> bool:
        return bool(self.odd.search(text)) or any(unicodedata.category(c) == "Cn" for c in set(text))

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each of some words without line breaks."""
        odd = {i for i, word in enumerate(words) if self.is_odd(word)} if self.is_odd("".join(words)) else set()
        lines = "".join("\n" if i in odd else word + "\n" for i, word in enumerate(words)) if odd else "\n".join([*words, ""])
        parts = self.split.findall(unicodedata.normalize("NFC", lines).lower())
        if len(self.parts) > KEPT_PARTS:
            self.parts = {}
        for part in set(parts) - self.parts.keys():
            plain = part.isascii() and part.isprintable()
            self.parts[part] = [t.id for t in self.tokenizer.model.tokenize(part if plain else part.translate(self.characters))]
        out: list[list[int]] = []
        ids: list[int] = []
        for part in parts:
            if part == "\n":
                out.append(ids)
                ids = []
            else:
                ids += self.parts[part]
        for i in odd:
            out[i] = self.tokenizer.encode(words[i], add_special_tokens=False).ids
        return out


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_ids(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with ``end_id`` last, and the texts' offsets."""
    w = words(column)
    hashes, at, which = np.unique(w.hashes, return_index=True, return_inverse=True)
    data, start, end = w.data.tobytes(), w.start[at], w.end[at]
    begins, sizes, flat = encoder(path).lookup(hashes, lambda i: data[start[i] : end[i]].decode("utf-8", "replace"))
    # The end of a text is one more word after its last.
    ends = w.first[1:]
    size = np.insert(sizes[which], ends, 1)
    begin = np.insert(begins[which], ends, len(flat))
    total = np.cumsum(size)
    source = np.repeat(begin - (total - size), size) + np.arange(total[-1] if len(total) else 0)
    ids = np.append(flat, np.uint32(end_id))[source]
    last = ends + np.arange(len(ends))
    return ids, np.concatenate([[0], total[last]]).astype(np.int64)


def token_pieces(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", most: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of at most ``most`` ids, with their checksum, for every document.

    Rows are ``key``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens``.  A null or empty
    text is one piece with the end id only.  Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(1), RUN_BYTES):
                part = batch.slice(lo, hi - lo)
                ids, offsets = token_ids(part.column(1), tokenizer_file, end_id)
                n = np.diff(offsets)
                pieces = -(-n // most)
                doc = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
                length = np.minimum(most, n[doc] - start)
                at, raw = (offsets[doc] + start) * 4, ids.astype("<u4").tobytes()
                sums = [zlib.crc32(raw[a : a + 4 * k]) for a, k in zip(at.tolist(), length.tolist(), strict=True)]
                columns = [part.column(0).take(pa.array(doc)), *(pa.array(np.asarray(x, np.int64)) for x in (start, length, sums, n[doc]))]
                yield pa.RecordBatch.from_arrays(columns, names=[key, *(f.name for f in PIECES)])

    rows = documents.select(key, text)
    return rows.mapInArrow(cut, T.StructType([rows.schema[0], *PIECES]))
