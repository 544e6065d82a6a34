"""Toxicity by two Kneser-Ney models of how words are spelled: one of toxic texts, one of ordinary texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.common import table, window_hashes, with_computed
from demandlens.sources.workspace import staged

WORD = re.compile(r"[^\W\d_]+")
ORDER, DISCOUNT = 4, 1.0
START, END = 2, "\x03"
#: The model sent to the executors has this many slots of 4 bytes for letter sequences, and as many for contexts.
SLOTS = 1 << 20
WORDS_KEPT = 400_000
FEATURES = ["first", "second", "third", "mean", "size"]


def letter_windows(words: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For each letter of the words and their ends: the word's number, and hashes of the letter with its context and of contexts."""
    pad = chr(START) * (ORDER - 1)
    codes = np.frombuffer((pad + (END + pad).join(words) + END).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = codes.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9)
    real = codes[ORDER - 1 :] != START
    grams = {
        "gram": window_hashes(letters, ORDER),
        "context": window_hashes(letters, ORDER - 1)[:-1],
        "low": window_hashes(letters, ORDER - 1)[1:],
        "low_context": window_hashes(letters, ORDER - 2)[1:-1],
    }
    number = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
    return number, {name: hashes[real].view(np.int64) for name, hashes in grams.items()}


def letter_counts(labelled: DataFrame) -> DataFrame:
    """Letter sequences of the words in ``labelled`` (text, toxic), with the number of toxic and ordinary texts behind each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[int(toxic)].update(set(WORD.findall((text or "").lower())))
            words = list(seen[0].keys() | seen[1].keys())
            if words:
                number, grams = letter_windows(words)
                rows = pd.DataFrame(grams)
                for name, counts in (("ordinary", seen[0]), ("toxic", seen[1])):
                    rows[name] = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))[number]
                yield rows.groupby(["gram", "context", "low", "low_context"], as_index=False, sort=False).sum()

    keys = ["gram", "context", "low", "low_context"]
    rows = labelled.select("text", "toxic").mapInPandas(count, ", ".join(f"{k} long" for k in [*keys, "ordinary", "toxic"]))
    return rows.groupBy(*keys).agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def log_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio of each letter after its context, and of any unseen letter after a context.

    Both classes back off to one shared Kneser-Ney estimate: in how many
    contexts a letter occurs after the last few letters.  For letters that
    neither class has seen, the shared estimate cancels out, and only the mass
    that each class leaves for backing off remains.
    """
    over = Window.partitionBy
    sums = counts.withColumn("kinds", F.count("*").over(over("low", "low_context")))
    shared = (F.col("kinds") - 0.75) / F.count("*").over(over("low_context")) + 1e-4
    sums = sums.withColumn("shared", F.least(shared, F.lit(1.0)))
    for name in ("toxic", "ordinary"):
        total, kinds = F.sum(name).over(over("context")), F.count_if(F.col(name) > 0).over(over("context"))
        left = F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)
        own = F.when(total > 0, F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0)
        sums = sums.withColumn(f"{name}_left", left).withColumn(f"{name}_p", own + left * F.col("shared"))
    sums = staged(sums.select("gram", "context", F.log(F.col("toxic_p") / F.col("ordinary_p")).alias("seen"), F.log(F.col("toxic_left") / F.col("ordinary_left")).alias("unseen")), "letter_ratios")
    out = []
    for key, value in (("gram", "seen"), ("context", "unseen")):
        slots = sums.groupBy(F.pmod(key, F.lit(SLOTS)).cast("int").alias("slot")).agg(F.avg(value).cast("float").alias("value")).toPandas()
        ratios = np.full(SLOTS, np.nan if key == "gram" else 0, np.float32)
        ratios[slots["slot"]] = slots["value"]
        out.append(ratios)
    return out[0], out[1]


def word_ratios(words: list[str], seen: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of each word, divided by the square root of its length."""
    number, grams = letter_windows(words)
    ratio = seen[grams["gram"] % SLOTS]
    ratio = np.where(np.isnan(ratio), unseen[grams["context"] % SLOTS], ratio)
    sizes = np.bincount(number, minlength=len(words))
    return np.bincount(number, ratio, len(words)) / np.sqrt(sizes)


def fitted(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, with a small penalty; both classes count equally."""
    x = np.c_[rows, np.ones(len(rows))]
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (weight * (p - toxic)) + 1e-4 * w)
    return w


def labelled_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` joined with their labels in ``known``.

    Labels may be few or as many as the texts.  A first join with the slots that
    labelled ids fall into, never more than ``SLOTS``, leaves out most texts
    without a label, so that only the others are shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    likely = texts.withColumn("slot", slot).join(F.broadcast(known.select(slot).distinct()), "slot", "left_semi")
    return likely.drop("slot").join(known.hint("merge"), "doc_id")


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample_rows: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) from 0 to 1 by ``labels`` (doc_id, toxic); toxic texts score high.

    The letter counts come from every labelled text for which ``learn_from`` (a
    condition on doc_id) holds.  A text is then described by the ratios of its
    three most toxic words and by the average of all.  A logistic regression,
    fitted on at most ``sample_rows`` labelled texts, turns these into a score.

    Null and empty texts have no toxic word and score low.  If the labels lack
    one of the classes, every text scores 0.  Returns doc_id and score, one row
    per input row; extra columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = (known.filter(learn_from) if learn_from is not None else known).groupBy("doc_id").agg(F.max(F.col("toxic") == 1).cast("int").alias("toxic"))
    if known.select("toxic").distinct().count() < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(letter_counts(labelled_texts(texts, known))))

    def start() -> Callable[[pa.RecordBatch], dict[str, np.ndarray]]:
        known_words: dict[str, float] = {}

        def describe(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            rows = []
            for text in batch.column("text").to_pylist():
                words = set(WORD.findall((text or "").lower()))
                if len(known_words) > WORDS_KEPT:
                    known_words.clear()
                if new := [w for w in words if w not in known_words]:
                    known_words.update(zip(new, word_ratios(new, *ratios.value).tolist(), strict=True))
                found = sorted(map(known_words.__getitem__, words), reverse=True)
                rows.append([*(found[:3] + [0.0] * 3)[:3], sum(found) / max(1, len(found)), np.log1p(len(found))])
            return dict(zip(FEATURES, np.array(rows, float).reshape(-1, len(FEATURES)).T, strict=True))

        return describe

    features = staged(with_computed(texts, ", ".join(f"{name} double" for name in FEATURES), start, drop=("text",)), "toxic_words")
    sample = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows).toPandas()
    *weights, shift = fitted(sample[FEATURES].to_numpy(float), sample["toxic"].to_numpy() == 1).tolist()
    logit = sum((F.col(name) * w for name, w in zip(FEATURES, weights, strict=True)), F.lit(shift))
    return features.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; every fifth document's label, by a hash of its id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~fold)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
