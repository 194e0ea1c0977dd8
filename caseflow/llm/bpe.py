"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary file.

`Bpe` is built on the Spark driver from a `tokenizers` JSON file (a vocabulary of bounded size)
and travels to the tasks. A batch of texts is cut into chunks that never share a token, distinct
chunks are found by hash, and only those not met before are merged: the symbols of many words lie
in one flat array, and each round finds the lowest-rank pair of every word by binary search over
the sorted pair keys.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from caseflow.llm.spans import ranges, slices, span_hashes, utf8

_WIDE_SPACE = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
"""White space characters beyond ASCII, in UTF-8."""
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_CHUNKS = 3 << 19
"""Distinct chunks whose ids a task remembers; it starts afresh beyond that."""

_SPACE, _LETTER, _MARK, _APOSTROPHE = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)  # digits, the bar and bytes beyond ASCII are of no kind
_KIND[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "|"]] = _MARK
_KIND[ord("'")] = _APOSTROPHE


def _latin_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to letters of ASCII or Latin-1, and the bytes with those letters in lower case."""
    plain = _KIND[data] == _LETTER
    folded = np.where(plain, data | 32, data)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs of multiplication and division
    plain[lead] = plain[lead + 1] = True
    capital = lead[data[lead + 1] < 0x9F] + 1
    folded[capital] = data[capital] + 32
    return plain, folded


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Cache:
    """Ids of the chunks that a Python worker has met, by sorted hash; tasks of one worker share it."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and which of them are missing."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, np.uint64(0))[at] != hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        start = len(self.ids) + np.cumsum(length) - length
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.start = np.concatenate([self.start, start])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, ids])


_caches: dict[int, _Cache] = {}


class Bpe:
    """Encoder and decoder of one vocabulary; equal to the `tokenizers` library without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            source = file.read()
        spec = json.loads(source)
        self.key = zlib.crc32(source.encode())
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        splitters = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [spec["pre_tokenizer"]]
        own = [s["pattern"]["Regex"] for s in splitters if s["type"] == "Split"]
        self.drops_space = bool(own)  # words are found by a pattern that skips white space
        self.folds = spec["normalizer"] is not None
        self.pattern = own[0] if own else BYTE_LEVEL_PATTERN
        self.joins_bytes = spec["decoder"] is not None
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        cut = len(suffix)
        made = np.array([vocab[(a[:-cut] if cut and a.endswith(suffix) else a) + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.specials.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one uint32 array, and the len + 1 offsets of each text's ids; null is an empty text."""
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        distinct, example, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        cache = _caches.setdefault(self.key, _Cache())
        if len(cache.hashes) > CACHED_CHUNKS:
            cache = _caches[self.key] = _Cache()
        at, new = cache.find(distinct)
        if new.any():
            cache.add(distinct[new], *self._encode_chunks(data, start[example[new]], end[example[new]]))
            at, _ = cache.find(distinct)
        slot = at[which]
        length = cache.length[slot]
        total = np.concatenate([[0], np.cumsum(length)])
        return cache.ids[ranges(cache.start[slot], length)], total[np.searchsorted(start, offsets)]

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the chunks: places that no token of either pattern spans.

        A chunk starts at a text's start, at a single space before a word, and between an ASCII letter
        and an ASCII mark. An apostrophe stays with the letters after it, and a bar with its neighbours,
        so that contractions and special tokens stay whole. White space beyond ASCII and a text's end
        count as white space here, since a run of white space before either is one token.
        """
        kind = _KIND[data]
        for wide in _WIDE_SPACE.finditer(data.tobytes()):
            kind[wide.start() : wide.end()] = _SPACE
        before, after = kind[:-1], kind[1:].copy()
        after[offsets[(offsets > 0) & (offsets < len(data))] - 1] = _SPACE
        cut = np.ones(len(data), bool)
        cut[1:] = (before == _LETTER) & (after >= _MARK) | (before == _MARK) & (after == _LETTER)
        spaced = (data[:-1] == 0x20) & (after != _SPACE)
        cut[1:] &= ~spaced
        cut[:-1] |= spaced
        lines = (data[1:-1] == 0x0A) & (kind[:-2] != _SPACE) & (after[1:] != _SPACE)  # a single line break is a token
        cut[1:-1] |= lines
        cut[2:] |= lines
        cut[offsets[offsets < len(data)]] = True
        return np.flatnonzero(cut)

    def _encode_chunks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each chunk: a chunk of Latin letters is one word, others are split by the pattern."""
        spaced = (data[start] == 0x20) & (end - start > 1)
        plain, folded = _latin_letters(data)
        others = np.concatenate([[0], np.cumsum(~plain)])
        whole = others[end] == others[start + spaced]
        text = data.tobytes()
        spans = zip(start[~whole].tolist(), end[~whole].tolist(), strict=True)
        words, used, pieces = self._split([text[a:b].decode("utf-8", "replace") for a, b in spans])
        first = start[whole] + spaced[whole] * self.drops_space
        size = end[whole] - first
        raw = (folded if self.folds else data)[ranges(first, size)]
        ids, length = self._merge(np.concatenate([raw, np.frombuffer(b"".join(words), np.uint8)]), np.concatenate([size, np.array([len(w) for w in words], np.int64)]))
        for content, one in self.specials.items():
            if content.encode() in words:  # no pattern yields it whole, so it was split off as a special token
                at = len(size) + list(words).index(content.encode())
                begin = int(length[:at].sum())
                ids = np.concatenate([ids[:begin], [one], ids[begin + length[at] :]])
                length[at] = 1
        count = np.ones(len(start), np.int64)
        count[~whole] = pieces
        word = np.zeros(int(count.sum()), np.int64)
        own = np.repeat(whole, count)
        word[own], word[~own] = np.arange(len(size)), used + len(size)
        begin, each = np.cumsum(length) - length, length[word]
        total, upto = np.concatenate([[0], np.cumsum(each)]), np.cumsum(count)
        return ids[ranges(begin[word], each)].astype(np.uint32), total[upto] - total[upto - count]

    def _split(self, chunks: list[str]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
        """Distinct words of the chunks, the words of each chunk in a row by number, and how many each chunk has."""
        find = regex.compile(self.pattern).findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split
        words: dict[bytes, int] = {}
        used, pieces = [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            before = len(used)
            for part in special(chunk) if "<|" in chunk else (chunk,):
                if part in self.specials:
                    used.append(words.setdefault(part.encode(), len(words)))
                    continue
                if self.folds:
                    part = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                for word in find(part):
                    used.append(words.setdefault(word.encode(), len(words)))
            pieces[i] = len(used) - before
        return words, np.array(used, np.int64), pieces

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of ids, or the number of merges where there is none, and the id that it makes."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys)), self.made[at]

    def _merge(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array and each word's number of ids, by merge rounds over all words at once."""
        ids, word = self.inner[data], np.repeat(np.arange(len(size)), size)
        last = np.cumsum(size)[size > 0] - 1
        ids[last] = self.final[data[last]]
        never = len(self.keys)
        rank, made = self._ranked(ids, np.append(ids[1:], 0))
        rank[last] = never
        done = [(word[:0], ids[:0])]
        while len(ids):
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(ids))))
            over = best == never
            done.append((word[over], ids[over]))
            joins = np.flatnonzero((rank == best) & ~over)
            if not len(joins):
                break
            run = np.append(True, np.diff(joins) != 1)  # of "aaa" only the first pair joins, of "aaaa" both
            joins = joins[(joins - np.repeat(joins[run], np.diff(np.append(np.flatnonzero(run), len(joins))))) % 2 == 0]
            ids[joins] = made[joins]
            keep = ~over
            keep[joins + 1] = False
            ends = np.append(word[1:] != word[:-1], True)
            ends[joins] = ends[joins + 1]
            place = (np.cumsum(keep) - 1)[joins]
            ids, word, rank, made, ends = (x[keep] for x in (ids, word, rank, made, ends))
            rank[place] = never
            stale = np.concatenate([place, place[place > 0] - 1])  # only pairs beside a merge have changed
            stale = stale[~ends[stale]]
            rank[stale], made[stale] = self._ranked(ids[stale], ids[stale + 1])
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(size))

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids, special tokens included; unknown ids give nothing."""
        names = self.names
        tokens = [names[i] for i in ids.tolist() if i < len(names)]
        if not self.joins_bytes:
            return " ".join(tokens)
        value = {s: b for b, s in enumerate(byte_symbols())}
        raw = b"".join(t.encode() if t in self.specials else bytes(map(value.__getitem__, t)) for t in tokens)
        return raw.decode("utf-8", "replace")


def encode_column(docs: DataFrame, bpe: Bpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the ids of each whole text as an array<int> column, in place of one of that name; null counts as empty."""
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values, offsets = bpe.encode(batch.column(text))
            made = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_column(docs: DataFrame, bpe: Bpe, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text of each array of ids, in place of a column of that name; a null array gives an empty text."""
    kept = docs.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([bpe.decode(np.array(x.as_py() or [], np.int64)) for x in batch.column(ids)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, text])

    return kept.mapInArrow(run, schema)
