"""Find and repair faults in the structure of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstat.llm.common import field, python_ready, stored
from rollstat.llm.sums import running_sums

VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# What each edit costs: a row that stays can also be cut short, which costs more.
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

# A repaired conversation is empty or an optional system turn and then pairs of
# user and assistant turns.  Its states are the start, after the system turn,
# after a user turn and after an assistant turn; it may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ADDED = (USER, USER, ASSISTANT, USER)    # state after a new or renamed turn of the only role that may follow
NEVER = 1 << 60
ROWS_AT_ONCE = 4096


def row_edits(code: str, after: list[int]) -> list[list[tuple[int, str, int]]]:
    """For each state before a row, the edits that use it up: cost to the end, initial and state afterwards.

    ``code`` is the row's role initial, upper case if its text is cut short, or
    ``x`` if it must go; ``.`` stands for the end, which needs no edit.
    """
    if code == ".":
        return [[(after[state], ".", state)] for state in range(4)]
    edits = [[(DELETE + after[state], "D", state)] for state in range(4)]
    if code != "x":
        extra = CUT_SHORT * code.isupper()
        for state in range(4):
            if (kept := FOLLOWS.get((state, code.lower()))) is not None:
                edits[state].append((extra + after[kept], "K", kept))
            edits[state].append((REROLE + extra + after[ADDED[state]], "R", ADDED[state]))
    return edits


def costs_before(edits: list[list[tuple[int, str, int]]]) -> list[int]:
    """Least cost to the end from each state before a row, new turns before it included."""
    own = [min(edit[0] for edit in choices) for choices in edits]
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return [min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant]


def least_path(codes: str, after: list[int], state: int) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits of ``codes`` from ``state`` on, and the state they end in.

    Each optimal edit is a node.  A node's rank is its place in the order of
    the audits that begin with it, seen up to a length that doubles each time;
    it points that many edits ahead.  Edits out of one state differ in their
    initials, so ranks by one letter show which edit follows each node.
    """
    letters, targets, first = ["."], [None], {}
    for row in range(len(codes) - 1, -1, -1):
        edits = row_edits(codes[row], after)
        after = costs_before(edits)
        for before in range(4):
            new = (INSERT + after[ADDED[before]], "I", ADDED[before])
            best = [edit for edit in (*edits[before], new) if edit[0] == after[before] < NEVER]
            first[row, before] = range(len(letters), len(letters) + len(best))
            for _, letter, then in best:
                letters.append(letter)
                targets.append((row if letter == "I" else row + 1, then))
    ranks = np.frombuffer("".join(letters).encode(), dtype=np.uint8).astype(np.int64)
    ahead = np.array([min(first.get(target, [0]), key=ranks.__getitem__) for target in targets])
    jumps = [ahead]
    while jumps[-1].any():
        ranks = np.unique(ranks * (ranks.max() + 1) + ranks[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    path = np.array([min(first[0, state], key=ranks.__getitem__)])
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=1).ravel()
    path = path[path > 0]
    return "".join(letters[node] for node in path), targets[path[-1]][1]


def plan_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; the audit is the first in the alphabet if several are as cheap.

    Long conversations are planned in parts: costs are kept where parts meet
    and worked out again inside each.
    """
    parts = [codes[start:start + ROWS_AT_ONCE] for start in range(0, len(codes), ROWS_AT_ONCE)]
    parts.append(".")
    costs = [[0, NEVER, NEVER, 0]]
    for part in reversed(parts):
        after = costs[-1]
        for code in reversed(part):
            after = costs_before(row_edits(code, after))
        costs.append(after)
    state, audit = START, []
    for part, after in zip(parts, reversed(costs[:-1]), strict=True):
        edits, state = least_path(part, after, state)
        audit.append(edits)
    return costs[-1][START], "".join(audit).rstrip(".")


@F.pandas_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def repair_plan(codes: pd.Series) -> pd.DataFrame:
    """``plan_edits`` of each conversation, worked out once for equal ones."""
    plans = {code: plan_edits(code) for code in codes.unique()}
    return pd.DataFrame([plans[code] for code in codes], columns=["cost", "audit"])


def _marks(turns: DataFrame) -> DataFrame:
    """Place, role and fault of every row, without its text; ``same`` is a digest of role and text."""
    text = F.col("text")
    role = F.substring("role", 1, 1)
    rows = turns.select(
        "group", "id", "turn", "role", F.substring(text, 1, 100).alias("opening"), "same", F.when(role.isin("s", "u", "a"), role).otherwise("o").alias("initial"),
        (~text.rlike(VISIBLE)).alias("blank"), (~text.rlike(ENDED)).alias("unended"))
    placed = stored(running_sums(rows, "group", ["turn", "role", "opening", "same"], F.lit(1)).withColumnRenamed("before", "place"), "turns")
    firsts = placed.groupBy("group", "same").agg(F.min("place").alias("place")).select("group", "place", F.lit(True).alias("first"))
    return placed.join(firsts, ["group", "place"], "left").withColumn(
        "fault", F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("unended"), "truncated"))


def _joined(parts: str, name: str) -> Column:
    return F.array_join(F.transform(F.sort_array(parts), lambda part: part[name]), "")


def _conversations(marks: DataFrame) -> DataFrame:
    """Counts of faults per conversation, and its rows as text of one letter each."""
    kept = F.when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(kept)
    rows = F.collect_list(F.struct("place", "initial", code.alias("code"))).alias("rows")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    parts = marks.groupBy("group", F.floor(F.col("place") / ROWS_AT_ONCE).alias("part")).agg(F.first("id").alias("id"), rows, *faults)
    strings = F.struct("part", _joined("rows", "initial").alias("initials"), _joined("rows", "code").alias("codes"))
    whole = parts.select("group", "id", strings.alias("part"), "blank", "duplicate", "truncated").groupBy("group").agg(
        F.first("id").alias("id"), F.collect_list("part").alias("parts"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    initials = _joined("parts", "initials")
    legal = F.regexp_count(initials, F.lit(f"(?={'|'.join(LEGAL_NEIGHBOURS)})"))
    turns = marks.groupBy("group", "turn").agg(F.lit(1)).groupBy("group").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return whole.join(turns, "group").select(
        "group", "id", "gaps", "blank", "duplicate", "truncated",
        (F.length(initials) - 1 - legal).cast("long").alias("illegal"), _joined("parts", "codes").alias("codes"))


def _edited(audits: DataFrame) -> DataFrame:
    """One row per turn of the repaired conversations: the place it had, null for a new one, and the role of changed ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, audit, codes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                place, state, turns = 0, START, []
                for step, edit in enumerate(audit):
                    if edit != "D":
                        state = FOLLOWS[state, codes[place].lower()] if edit == "K" else ADDED[state]
                        role = None if edit == "K" else "user" if state == USER else "assistant"
                        turns.append((group, step, None if edit == "I" else place, role))
                    place += edit != "I"
                    if len(turns) == ROWS_AT_ONCE or step == len(audit) - 1:
                        yield pa.RecordBatch.from_pylist(
                            [dict(zip(schema.names, turn, strict=True)) for turn in turns], schema)
                        turns = []

    schema = pa.schema([("group", pa.string()), ("step", pa.int64()), ("place", pa.int64()), ("new_role", pa.string())])
    return audits.select("group", "audit", "codes").mapInArrow(read, "group string, step long, place long, new_role string")


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of each conversation, and the repaired turns.

    The first table has ``(id_column, gaps, blank, duplicate, truncated, illegal,
    cost, audit)``.  Rows are taken by turn number, null first, then by role
    and opening words, with equal ones together.  ``gaps`` counts
    missing turn numbers.  Each row has at most one fault, the first of: no
    visible character, role and text seen before, no closing mark at the end.
    ``illegal`` counts neighbours whose roles can't follow each other.

    The repair leaves nothing or an optional system turn and pairs of user and
    assistant turns.  ``audit`` lists its edits: K keeps a row, R changes its
    role, D deletes it, I inserts a turn without text.

    The second table has ``(id_column, step, role, text)``, in order of ``step``.
    Null roles and texts count as empty, rows with a null id form one
    conversation, and other columns are not read.  A conversation may hold most
    of the rows: only one letter per row of it ever comes together.
    """
    text, role = F.coalesce(text_column, F.lit("")), F.coalesce(role_column, F.lit(""))
    rows = turns.select(field(id_column).alias("group"), F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        role.alias("role"), text.alias("text"), F.sha2(F.concat(field(role), text), 256).alias("same"))
    marks = stored(_marks(rows), "faults")
    plan = repair_plan("codes")
    found = stored(python_ready(_conversations(marks)).withColumn("plan", plan).select("*", "plan.*").drop("plan"), "repairs")
    edited = _edited(found).join(marks.where("first").select("group", "place", "same"), ["group", "place"], "left")
    texts = rows.where(F.col("text").rlike(VISIBLE)).groupBy("group", "same").agg(
        F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = edited.join(texts, ["group", "same"], "left").join(found.select("group", "id"), "group").select(
        F.col("id").alias(id_column), "step", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    report = found.select(F.col("id").alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, repaired


def text_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Rows ``(id_column, sha256)``: a digest of each conversation's ``role:text`` lines, joined by line feeds.

    A digest needs its text in order, so one task reads each conversation, line by line.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for number, (role, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                identity = batch.column(0)[number]
                if state is None or not identity.equals(current):
                    if state is not None:
                        ids.append(current.as_py())
                        digests.append(state.hexdigest())
                    current, state = identity, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(digests, pa.string())], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current.as_py()], current.type), pa.array([state.hexdigest()])], names)

    names = [id_column, "sha256"]
    lines = repaired.repartition(id_column).sortWithinPartitions(id_column, "step").select(id_column, "role", "text")
    return python_ready(lines).mapInArrow(digest, f"`{id_column}` {lines.schema[0].dataType.simpleString()}, sha256 string")
