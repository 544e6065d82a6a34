"""Benchmark decontamination: windows of text whose numbers, names and units are replaced by typed placeholders."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table, window_hashes, with_computed
from demandlens.sources.workspace import staged

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n]")
#: Units of measure that count as such after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms hz khz mhz ghz w kw mw v a j kj cal kcal pa bar c f k usd eur gbp kb mb gb tb "
    "meter meters metre metres mile miles foot feet inch inches yard yards gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees".split()
)
PLAIN, NAME, NUMBER, UNIT, STOP = range(5)
SLOT = np.array([0, 11, 13, 17], np.uint64)
#: The filter of benchmark windows that is sent to the executors has this many bits, whatever the size of the benchmark.
FILTER_BITS = 1 << 23
TOKENS_KEPT = 1_000_000
#: Sets hashes of windows with their own words apart from those of templates.
VERBATIM = np.uint64(0x9E3779B97F4A7C15)


class Tokens(dict):
    """Kind and hash of each token, packed in one number; remembered while a task runs."""

    def __missing__(self, token: str) -> int:
        if len(self) > TOKENS_KEPT:
            self.clear()
        low = token.lower()
        kind = STOP if token in ".!?:\n" else NUMBER if token[0].isdigit() else UNIT if low in UNITS else NAME if token[0].isupper() and not token.isupper() else PLAIN
        self[token] = packed = xxhash.xxh64_intdigest(low) << 3 & (1 << 64) - 1 | kind
        return packed


def template(text: str, known: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Hashes of the template's words and of the text's own, which words are slots, all tokens, and which tokens the words are."""
    found = TOKEN.findall(text)
    packed = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    kind = (packed & np.uint64(7)).astype(np.int8)
    before = np.r_[np.int8(STOP), kind[:-1]]
    # A capital marks a name unless a sentence starts there; a unit needs a number before it.
    kind[(kind == NAME) & (before == STOP) | (kind == UNIT) & (before != NUMBER)] = PLAIN
    real = np.flatnonzero(kind != STOP)
    kind, words = kind[real], packed[real] >> np.uint64(3)
    slots = kind != PLAIN
    return np.where(slots, SLOT[kind], words), words, slots, found, real


def template_windows(texts: DataFrame, width: int, wanted: object = None, widths: tuple[int, ...] = ()) -> DataFrame:
    """Windows of ``texts`` (id, text) as rows id, position, window, slots (the words behind the placeholders) and words (the window's length).

    Each window has a row for its own words, with null slots, and one for its
    template unless placeholders prevail in it.  Without ``widths``, a text
    shorter than ``width`` is one window.  With the filter ``wanted``, repeats of
    a window word for word are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tokens()
        bits = None if wanted is None else wanted.value

        def used(hashes: np.ndarray) -> np.ndarray:
            if bits is None:
                return np.ones(len(hashes), bool)
            place = hashes % np.uint64(FILTER_BITS)
            return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                hashes, own, slots, tokens, places = template(text or "", known)
                count = np.cumsum(np.r_[0, slots])
                for n in widths or (min(width, len(own)),):
                    if not 0 < n <= len(own):
                        continue
                    same = window_hashes(own, n) ^ VERBATIM
                    seen = set()
                    for i in np.flatnonzero(used(same)).tolist():
                        if bits is None or same[i] not in seen:
                            seen.add(same[i])
                            rows.append((row, i, int(same[i].view(np.int64)), None, n))
                    like = window_hashes(hashes, n)
                    for i in np.flatnonzero(used(like) & (2 * (count[n:] - count[:-n]) <= n)).tolist():
                        rows.append((row, i, int(like[i].view(np.int64)), [tokens[places[k]].lower() for k in range(i, i + n) if slots[k]], n))
            of, *values = zip(*rows, strict=True) if rows else ((),) * 5
            columns = [pa.array(some, kind) for some, kind in zip(values, (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of, pa.int64())), *columns], ["id", "position", "window", "slots", "words"])

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, position long, window long, slots array<string>, words int")


def consistent_windows(hits: list, size: int) -> int:
    """How many of an item's ``size`` windows one place of a document holds, if each value of the item stands for one value there.

    ``hits`` are matching windows (position, at, own, slots) of the document and
    the item.  An unbroken copy keeps the distance between position and at; words
    put in or left out shift it by less than the item's length.
    """
    shifts = defaultdict(list)
    for hit in hits:
        shifts[hit["position"] - hit["at"]].append(hit)
    order, best = sorted(shifts), 0
    for start in order:
        near = order[bisect_right(order, start - size) : bisect_left(order, start + size)]
        positions, places, values, same = set(), set(), {}, True
        for shift in sorted(near, key=lambda s: (s != start, -len(shifts[s]), abs(s - start))):
            for hit in [h for h in shifts[shift] if h["position"] not in positions and h["at"] not in places]:
                positions.add(hit["position"])
                places.add(hit["at"])
                same = same and all(values.setdefault(a, b) == b for a, b in zip(hit["own"], hit["slots"], strict=True))
        if same:
            best = max(best, len(places))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5, least_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that contain benchmark items (item_id, text), also with other numbers, names or units.

    Texts are reduced to lower-case words; numbers, capitalised words inside a
    sentence and units after a number become placeholders.  A window of ``width``
    words matches if the templates are equal.  A document is reported if matching
    windows make up ``least_share`` of an item's, either word for word or at one
    place where the slots are consistent: what stands for a value of the item is
    the same wherever that value occurs in the item.

    The benchmark sends a bit filter of fixed size to all tasks; only document
    windows that pass it are joined with the benchmark's windows.

    Windows in which placeholders prevail match only word for word.  Items with
    fewer than ``width`` words are one window.  Items with fewer than
    ``least_words`` words, such as "Yes", stand in any text by chance and match
    nothing, like null and empty texts.  Items with the same id count as one, and so
    do documents; extra columns are ignored.  Returns doc_id, item_id, n_windows and share for each match.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text").filter("id is not null")
    items = staged(template_windows(items, width), "benchmark_windows").select(F.col("id").alias("item_id"), F.col("position").alias("at"), "window", F.col("slots").alias("own"), "words")
    items = items.filter(F.col("words") >= least_words)
    widths = tuple(sorted(r.words for r in items.select("words").distinct().collect())) or (width,)
    items = items.drop("words")
    places = items.select(F.pmod("window", F.lit(FILTER_BITS)).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
    filtered = docs.sparkSession.sparkContext.broadcast(bits)

    found = staged(template_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), width, filtered, widths), "matching_windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("size"), F.count_distinct(F.when(F.col("own").isNotNull(), F.col("at"))).alias("alike"))
    hits = found.join(items, "window").groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.collect_list(F.struct("position", "at", "own", "slots")).alias("hits"))
    hits = hits.join(sizes, "item_id").filter(F.size(F.array_distinct("hits.at")) >= least_share * F.when(F.col("alike") > 0, F.col("alike")).otherwise(F.col("size")))

    def judge(batch: pa.RecordBatch) -> dict[str, list]:
        best = []
        for found, size, alike in zip(*(batch.column(name).to_pylist() for name in ("hits", "size", "alike")), strict=True):
            like = [h for h in found if h["own"] is not None]
            copied = len({h["at"] for h in found if h["own"] is None})
            n = max(len({h["at"] for h in like if h["own"] == h["slots"]}), consistent_windows(like, size))
            best.append(max((copied / size, copied), (n / max(1, alike), n)))
        return {"n_windows": [n for _, n in best], "share": [share for share, _ in best]}

    matches = with_computed(hits.select("doc_id", "item_id", "hits", "size", "alike"), "n_windows long, share double", lambda: judge, drop=("hits", "size", "alike"))
    return matches.filter(F.col("share") >= least_share)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
