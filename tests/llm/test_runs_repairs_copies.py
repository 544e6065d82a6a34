"""Periodic runs, conversation repair and near copies against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pytest

from demandlens.llm import conversation_repair, minhash_copies, periodic_runs
from demandlens.llm.conversation_repair import Endings

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Periodic runs


def all_runs(words, min_length, min_repeats):
    """Every maximal run, found by trying each period at each place."""
    n, found = len(words), []
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            run = words[start : start + length]
            if i > start and length >= max(min_length, min_repeats * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd, size):
    words = []
    while len(words) < size:
        part = [rnd.randrange(rnd.choice([1, 2, 3, 30])) for _ in range(rnd.randrange(1, 12))]
        words += part * rnd.choice([1, 1, 2, 3, 9])
    return words


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (6, 2), (12, 3), (7, 2)])
def test_runs_of_repetitive_sequences(min_length, min_repeats):
    rnd = random.Random(min_length)
    for size in [0, 1, 23, *(rnd.randrange(20, 200) for _ in range(300))]:
        words = repetitive(rnd, size)
        assert periodic_runs.periodic_runs(np.array(words, np.uint64), min_length, min_repeats) == all_runs(words, min_length, min_repeats)


def test_collapsed_texts(spark):
    rnd = random.Random(3)
    texts = [None, "", " \t", "a " * 23, "a " * 24, "a\x0b" * 60_000, "é\x85x " * 30, "Ab ab " * 30]
    texts += [" ".join(f"w{w}" for w in repetitive(rnd, 150)) for _ in range(40)]
    rows = [((1 << 62) + i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "b c " * 20, "x", 1), (None, "b c " * 20, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    want = []
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        runs = [(0, len(words), 1)] if len(words) > 1000 else all_runs(words, 24, 3)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, sha(lines), sha(" ".join(w for k, w in enumerate(words) if k not in dropped))))
    got = periodic_runs.run_summary(periodic_runs.collapse_runs(docs)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


# Conversation repair


@lru_cache(None)
def cheapest(word, state=0, inserted=0):
    """(cost, edits) of the best repair of a word of rows, by trying every edit; states: start, system, user, assistant."""
    then, found = {0: 2, 1: 2, 2: 3, 3: 2}[state], [(99_999, "")]
    if not word and state in (0, 3):
        found.append((0, ""))

    def take(cost, edit, rest):
        found.append((cost + rest[0], edit + rest[1]))

    if inserted < 2:
        take(5, "I", cheapest(word, then, inserted + 1))
    if word:
        take(2, "D", cheapest(word[1:], state))
        role, extra = word[0].lower(), 5 if word[0].isupper() else 0
        if not word[0].isdigit():
            take(1 + extra, "R", cheapest(word[1:], then))
            if role == "s" and state == 0:
                take(extra, "K", cheapest(word[1:], 1))
            if role == ("a" if state == 2 else "u"):
                take(extra, "K", cheapest(word[1:], then))
    return min(found)


def test_edits_are_the_cheapest_and_first_in_order():
    rnd, endings = random.Random(5), Endings()
    words = ["".join(rnd.choice("suaxSUAX1234uauaua") for _ in range(rnd.randrange(10))) for _ in range(2000)]
    for word in sorted(words, key=lambda w: w[::-1]):
        assert endings.repair(word) == cheapest(word)


def repaired(rows):
    """What one conversation's row of the summary must hold, worked out row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
    turns = [t for t, _, _ in rows if t is not None]
    faults, word, seen = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, "", set()
    for _, role, text in rows:
        visible = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
        word += kind if not fault else kind.upper() if fault == "truncated" else "1"
    cost, audit = cheapest(word)
    lines, last, left = [], "", iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, sha("\n".join(lines)))


def test_repaired_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", 7)  # so that some conversations have several pieces
    rnd, talks = random.Random(6), {}
    for conv in [None, *range((1 << 60), (1 << 60) + 80)]:
        talks[conv] = [
            (rnd.choice([None, k, k, k, k + 3]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rnd.choice([f"Made-up words {k}.", f"Really {k}?\n", "Same.", "cut off", "cut off", " \t", "", None, "é" * 50 + str(k)]))
            for k in range(rnd.choice([1, 2, 8, 20]))
        ]
    talks[5] = [(k, "ua"[k % 2].replace("u", "user").replace("a", "assistant"), "long " * 2000 + f"{k}.") for k in range(30)]
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, word string")
    every = spark.createDataFrame([(c,) for c in [*talks, 7, 7]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_summary(turns, every).collect()}
    assert got == {c: repaired(talk) for c, talk in talks.items()} | {7: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert conversation_repair.repair_summary(turns.limit(0), every.limit(0)).count() == 0


# Near copies


def copies_by_brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    ids, root = sorted(sets), {i: i for i in sets}
    for i in ids:
        for j in ids:
            if i < j and root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return sorted((i, len(sets[i]), root[i], root[i] == i) for i, _ in rows)


@pytest.mark.parametrize("width, percent, part", [(3, 85, minhash_copies.PART), (5, 80, 2000)])
def test_near_copies(spark, width, percent, part):
    """Two families of copies with a few changed words each, of which only some link directly; a small ``part`` splits them."""
    rnd = random.Random(width)
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two  WORDS", "x " * 50_000]
    for size, changes in ((120, 5), (30, 1)):
        base = [f"b{k}" for k in range(size)]
        for _ in range(60):
            copy = list(base)
            for k in rnd.sample(range(size), rnd.randint(0, changes)):
                copy[k] = f"c{rnd.randrange(9)}"
            texts.append(" ".join(copy))
    texts += [" ".join(f"u{rnd.randrange(300)}" for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    rows = [((1 << 61) + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keys string")
    assert sorted(map(tuple, minhash_copies.near_copies(docs, width=width, percent=percent, part=part).collect())) == copies_by_brute_force(rows, width, percent)


def test_near_copies_of_an_empty_table(spark):
    assert minhash_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
