"""Byte-level BPE by merge replay: all words of a batch are merged together, rank by rank, through an index of pairs."""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table, tokenizer_file, with_computed

#: Words that are merged separately, as the vocabulary files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are split and encoded together, and words remembered with their ids.  Neither changes a result.
CHARS_AT_ONCE, WORDS_KEPT = 4_000_000, 500_000


class Vocabulary:
    """Ranks of a vocabulary file, with a sorted table of every pair of tokens that joins into a token."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins into, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], -1)

    def merge_alone(self, word: bytes) -> list[int]:
        """One word, always merging its lowest-ranked pair."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.tokens)), i) for i in range(len(parts) - 1))
            if rank == len(self.tokens):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, packed as little-endian unsigned 32-bit integers.

        An inverted index holds, for each merge, the positions where its pair
        stands.  Merges are applied in rank order to all positions at once; each
        one changes only the pairs to its left and right.
        """
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        token = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        before, after = np.arange(-1, n - 1), np.arange(1, n + 1)
        before[ends - sizes], after[ends - 1] = -1, -1
        joins = np.full(n, -1, np.int64)  # what the pair that starts here joins into
        inner = np.flatnonzero(after >= 0)
        joins[inner] = self.join(token[inner], token[after[inner]])

        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def enter(at: np.ndarray) -> None:
            at = at[joins[at] >= 0]
            if not len(at):
                return
            at = at[np.argsort(joins[at], kind="stable")]
            ranks = joins[at]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                if rank not in index:
                    heapq.heappush(due, rank)
                index[rank].append(at[a:b])

        due: list[int] = []
        if len(inner):
            enter(inner)
        odd: list[np.ndarray] = []  # positions in words where a merge made a pair of lower rank
        while due:
            rank = heapq.heappop(due)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[joins[at] == rank]
            if not len(at):
                continue
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():  # in a run such as "aaaa", every other pair
                start = np.flatnonzero(np.r_[True, ~chained])
                place = np.arange(len(at)) - np.repeat(start, np.diff(np.r_[start, len(at)]))
                at = at[place % 2 == 0]
            gone = after[at]
            token[at], token[gone], joins[gone] = rank, -1, -1
            after[at] = right = after[gone]
            before[right[right >= 0]] = at[right >= 0]
            joins[at] = -1
            has = at[right >= 0]
            joins[has] = self.join(token[has], token[after[has]])
            left = before[at]
            left = left[left >= 0]
            joins[left] = self.join(token[left], token[after[left]])
            changed = np.concatenate([has, left])
            if len(changed):
                if (low := (joins[changed] >= 0) & (joins[changed] <= rank)).any():
                    odd.append(changed[low])
                enter(np.unique(changed))
        ids = token[token >= 0].astype("<u4")
        cuts = np.cumsum(np.add.reduceat(token >= 0, ends - sizes)) * 4
        packed = ids.tobytes()
        out = [packed[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]
        for i in set(np.searchsorted(ends, np.concatenate(odd), "right").tolist()) if odd else ():
            out[i] = np.array(self.merge_alone(words[i]), "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids`` (token ids, packed as little-endian unsigned 32-bit integers) in place of its text.

    Every match of ``pattern`` is encoded separately and special tokens are
    plain text.  A null or empty text has no ids.  Work is local to each task:
    its distinct words are encoded once, and nothing is shuffled.  Other columns
    pass through, except one named ``ids``; the vocabulary file must be readable on every executor.
    """
    split = regex.compile(pattern)

    def start() -> Callable[[pa.RecordBatch], dict[str, list[bytes]]]:
        vocab, known = vocabulary(ranks_path), {}

        def encode(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
            texts, out, done = batch.column(text_col).to_pylist(), [], 0
            while done < len(texts):
                words, chars = [], 0
                while done < len(texts) and chars < CHARS_AT_ONCE:
                    text = texts[done] or ""
                    words.append(split.findall(text))
                    chars += len(text)
                    done += 1
                if len(known) > WORDS_KEPT:
                    known.clear()
                new = list({w for some in words for w in some if w not in known})
                known.update(zip(new, vocab.merge_all([w.encode() for w in new]), strict=True))
                out += [b"".join(map(known.__getitem__, some)) for some in words]
            return {"ids": out}

        return encode

    return with_computed(docs, "ids binary", start, drop=(text_col,))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded`` (the UTF-8 bytes of the ids) added, in place of any column of that name."""

    def decode(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
        token = vocabulary(ranks_path).tokens.__getitem__
        return {"decoded": [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column(ids_col).to_pylist()]}

    return with_computed(docs, "decoded binary", lambda: decode)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and hashes of the ids and of the decoded bytes for every document."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, path), path)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
