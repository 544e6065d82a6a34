"""Conversations mended into alternating user and assistant turns at the least cost.

Every row becomes one letter for its role and fault, so a conversation is a word.
Words that end alike need the same edits there: an automaton that shares suffixes
holds each ending once, and the cheapest way to finish is computed once per node
and grammar state for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.common import SPACES
from demandlens.sources.workspace import staged

#: What a kept, given another role, deleted or inserted row costs, and a cut-off text that stays.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5
#: Letters of rows by role (system, user, assistant, other): sound ones, cut-off ones, and those that must go.
SOUND, CUT_OFF, UNFIT = "suax", "SUAX", "1234"
#: Grammar states: nothing yet, after the system turn, after a user, after an assistant.  A repair may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the one user or assistant turn that may follow each state.
THEN = (USER, USER, ASSISTANT, USER)
#: Rows of a conversation whose letters are first joined to a piece, so that no sort holds a long conversation.
PIECE_TURNS = 10_000


def with_inserts(plain: list[dict[str, int]]) -> tuple[tuple[int, str], ...]:
    """Cheapest cost and first edit per state, once rows may also be inserted; ties take the first edit in ASCII order."""
    least = [min(edits.values(), default=1 << 60) for edits in plain]
    for _ in plain:
        least = [min(cost, INSERT + least[THEN[q]]) for q, cost in enumerate(least)]
    return tuple(
        (cost, min(e for e, c in {**edits, "I": INSERT + least[THEN[q]]}.items() if c == cost))
        for q, (edits, cost) in enumerate(zip(plain, least, strict=True))
    )


@cache
def node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, str], ...]:
    """Costs and edits per state at a row, from the costs behind it (relative to their least, so few differ)."""
    sound = letter.lower() if letter not in UNFIT else ""
    plain = []
    for q in range(4):
        edits = {"D": DELETE + after[q]}
        if sound:
            extra = CUT if letter in CUT_OFF else 0
            if sound == "s" and q == START:
                edits["K"] = KEEP + extra + after[SYSTEM]
            elif sound == ("a" if q == USER else "u"):
                edits["K"] = KEEP + extra + after[THEN[q]]
            edits["R"] = REROLE + extra + after[THEN[q]]
        plain.append(edits)
    return with_inserts(plain)


END = with_inserts([{"": 0}, {}, {}, {"": 0}])


class Endings:
    """The automaton's nodes along one word, from its end; the next word reuses those of the ending they share."""

    def __init__(self) -> None:
        self.word = ""
        self.nodes = [END]
        self.least = [0]

    def repair(self, word: str) -> tuple[int, str]:
        """The least cost to mend a word of rows, and its edits in order."""
        backwards, shared = word[::-1], 0
        for a, b in zip(self.word, backwards, strict=False):
            if a != b:
                break
            shared += 1
        del self.nodes[shared + 1 :], self.least[shared + 1 :]
        self.word = backwards
        for letter in backwards[shared:]:
            costs = [cost for cost, _ in self.nodes[-1]]
            low = min(costs)
            self.nodes.append(node(letter, tuple(c - low for c in costs)))
            self.least.append(self.least[-1] + low)
        at, state, edits = len(word), START, []
        cost = self.nodes[at][state][0] + self.least[at]
        while edit := self.nodes[at][state][1]:
            edits.append(edit)
            if edit != "D":
                state = SYSTEM if edit == "K" and word[-at] in "sS" else THEN[state]
            at -= edit != "I"
        return cost, "".join(edits)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    for batch in batches:
        words = batch.column(0).to_pylist()
        found = [endings.repair(w) for w in words]
        columns = [pa.array(words, pa.string()), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "cost", "audit"])


def _keyed(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with the keys that order a conversation: turn, role, then the text's start and hash."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("_start", F.left("text", F.lit(40))).withColumn("_hash", F.xxhash64("text"))


ORDER = ["turn", "role", "_start", "_hash"]


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation (conv_id, turn, role, text), one row per conv_id.

    Rows are taken by turn, null first; those of one turn by role, then text.  A
    row's fault is the first that holds: ``blank`` (no text but white space),
    ``duplicate`` (role and text came before) or ``truncated`` (its last visible
    character is none of ``.!?``).  ``illegal`` counts neighbours whose roles don't
    follow each other, ``gaps`` the missing turn numbers.

    A repaired conversation is empty, or an optional system turn and then user and
    assistant in turns.  Edits are Keep (0), Rerole (1), Delete (2; blank and
    duplicate rows must go) and Insert of an empty turn (5); a truncated row that
    stays costs 5 more.  ``audit`` holds their initials in order, the first in ASCII
    order among the cheapest.  Null roles are no known role; null texts are blank; a
    null conv_id is a conversation of its own.  Other columns are not read.

    Only letters are brought together per conversation, one byte a row.
    """
    rows = _keyed(turns)
    solid = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    # Equal rows of one turn stand side by side: one group says how many there are.
    rows = rows.select("conv_id", *ORDER, kind.alias("kind"), (solid == "").alias("blank"), F.right(solid, F.lit(1)).isin(".", "!", "?").alias("ended"))
    same = rows.groupBy("conv_id", *ORDER, "kind", "blank", "ended").agg(F.count("*").alias("n"))
    same = staged(same, "turn_faults")
    repeated = same.groupBy("conv_id", "role", "_start", "_hash").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns"))
    repeated = repeated.filter("turns > 1").drop("turns")
    keys = ["role", "_start", "_hash"]
    told = same.alias("s").join(repeated.alias("r"), F.expr("s.conv_id <=> r.conv_id") & F.expr(" and ".join(f"s.{k} = r.{k}" for k in keys)), "left")
    told = told.select("s.*", F.coalesce(F.struct("s.turn") > F.col("r.first"), F.lit(False)).alias("before"))
    unfit = F.translate("kind", SOUND, UNFIT)
    first = F.when(F.col("blank") | F.col("before"), unfit).when(~F.col("ended"), F.upper("kind")).otherwise(F.col("kind"))
    letters = F.concat(first, F.repeat(unfit, (F.col("n") - 1).cast("int")))
    fresh = ~F.col("blank") & ~F.col("before")
    told = told.withColumn("letters", letters).withColumn("piece", F.expr(f"turn div {PIECE_TURNS}"))
    count = {
        "blank": F.when(F.col("blank"), F.col("n")).otherwise(0),
        "duplicate": F.when(F.col("blank"), 0).when(F.col("before"), F.col("n")).otherwise(F.col("n") - 1),
        "truncated": (fresh & ~F.col("ended")).cast("long"),
    }

    def joined(order: list[str]):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*[F.struct(F.col(c).isNotNull(), c) for c in order], "letters"))), lambda r: r["letters"]), "")

    pieces = told.groupBy("conv_id", "piece").agg(
        joined(ORDER).alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("turns"),
        *[F.sum(c).alias(name) for name, c in count.items()])
    words = pieces.groupBy("conv_id").agg(
        joined(["piece"]).alias("word"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in count])
    words = staged(words, "turn_words")
    # Words are sorted by their endings, so that each task meets an ending once.
    distinct = words.select("word").distinct().withColumn("_end", F.reverse("word")).repartitionByRange("_end").sortWithinPartitions("_end")
    repairs = staged(distinct.select("word").mapInArrow(_repairs, "word string, cost long, audit string"), "turn_repairs")
    roles = F.translate("word", "SUAX1234", "suaxsuax")
    legal = sum(F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit("-"))) for pair in ("su", "ua", "au"))
    return words.join(repairs, "word").select(
        "conv_id", "gaps", *count, (F.length("word") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows (conv_id, role, text, edit) that :func:`repair_plans` leaves, each conversation's in order.

    Rows that were inserted have an empty text.  Rows of a conversation follow each
    other in one partition.  They are read as a stream, so a long conversation is
    never held whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _keyed(turns).withColumn("_audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", F.col("audit").alias("_audit"))
    both = rows.unionByName(heads, allowMissingColumns=True).withColumn("_row", F.col("_audit").isNull())
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "_row", *ORDER)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last = "", 0, ""
        for batch in batches:
            out = []

            def inserted(conv, out=out):
                nonlocal at, last
                while at < len(audit) and audit[at] == "I":
                    last = "assistant" if last[:1] == "u" else "user"
                    out.append((conv, last, "", "I"))
                    at += 1

            for conv, role, text, plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if plan is not None:
                    audit, at, last = plan, 0, ""
                else:
                    action = audit[at]
                    at += 1
                    if action != "D":
                        last = role if action == "K" else "assistant" if last[:1] == "u" else "user"
                        out.append((conv, last, text, action))
                inserted(conv)
            columns = zip(*out, strict=True) if out else [[]] * 4
            types = [batch.schema.field(0).type, pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "role", "text", "edit"])

    return both.select("conv_id", "role", "text", "_audit").mapInArrow(edit, f"conv_id {kind}, role string, text string, edit string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, as lines ``role:text`` joined by newlines."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for conv, rows in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=lambda r: r[0]):
                if state is None or conv != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state, line = conv, hashlib.sha256(), ""
                for _, role, text in rows:
                    state.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            yield packed(done, batch.schema.field(0).type)
        if state:
            yield packed([(current, state.hexdigest())], batch.schema.field(0).type)

    def packed(done: list, id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], id_type), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of every conv_id in ``conversations``; one without rows in ``turns`` needs no repair."""
    plans = staged(repair_plans(turns), "turn_plans")
    digests = repaired_digests(repaired_turns(turns, plans))
    known = conversations.select("conv_id").distinct()
    found = known.join(plans.withColumnRenamed("conv_id", "_conv"), F.expr("conv_id <=> _conv"), "left").drop("_conv")
    found = found.join(digests.withColumnRenamed("conv_id", "_conv"), F.expr("conv_id <=> _conv"), "left").drop("_conv")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
