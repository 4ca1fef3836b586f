"""Repair of chat conversations: the cheapest edits that make roles take turns.

Each message becomes one symbol, its role's initial and its fault; a
conversation is a word of such symbols. The words share their endings in an
acyclic word graph that is read from the end. A node stands for all endings
that leave the same choices: per state of the role grammar, the cost still to
come and the order of the best edit strings, both relative to each other.
There are few such nodes. Each is worked out once per task, whatever the
number of conversations, and following a word through the graph then takes one
lookup per message.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardlake.llm.tables import keep

WHITE = " \t\n\x0b\x0c\r"

# Grammar of role initials, s?(ua)+ or nothing: where each state goes.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
FINAL = (START, ASSISTANT)
# The role that an inserted or renamed message takes in each state.
NEXT_ROLE = ["user", "user", "assistant", "user"]
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1


class Endings:
    """The word graph. ``add`` puts a symbol in front of a node and returns the node for both."""

    def __init__(self):
        self.tables: dict[tuple, int] = {}
        self.nodes: list[list[tuple[str, int]]] = []  # per grammar state: edits before the next message, next state
        self.ranks: list[tuple] = []                  # per grammar state: relative cost, order of the edit string
        self.added: dict[tuple[str, int], tuple[int, int]] = {}
        self.end, self.end_cost = self._node([[(0, "", 0, s)] if s in FINAL else [] for s in range(4)])

    def _node(self, choices: list[list[tuple]]) -> tuple[int, int]:
        """Node of the best choice per state, and its least cost; a choice is (cost, edits, rank of the rest, next state)."""
        best = []
        for state in range(4):
            options, at = list(choices[state]), state
            for inserted in (1, 2):  # a third message in a row would lead back to a state already passed
                at = MOVES[at]["a" if at == USER else "u"]
                options += [(cost + INSERT * inserted, "I" * inserted + edits, rank, to) for cost, edits, rank, to in choices[at]]
            best.append(min(options))
        least = min(b[0] for b in best)
        strings = sorted({b[1:3] for b in best})
        ranks = tuple((b[0] - least, strings.index(b[1:3])) for b in best)
        edges = [(b[1], b[3]) for b in best]
        node = self.tables.setdefault((ranks, tuple(edges)), len(self.nodes))
        if node == len(self.nodes):
            self.nodes.append(edges)
            self.ranks.append(ranks)
        return node, least

    def add(self, symbol: str, node: int) -> tuple[int, int]:
        """(node, cost that all states have in common beyond that of ``node``)."""
        known = self.added.get((symbol, node))
        if known is None:
            rest, role = self.ranks[node], symbol.lower()
            fault = TRUNCATED if symbol.isupper() else 0
            choices = []
            for state in range(4):
                to = [(DELETE, "D", state)]
                if symbol != "-":
                    to += [(fault, "K", MOVES[state][role])] if role in MOVES[state] else []
                    to.append((RENAME + fault, "R", MOVES[state][NEXT_ROLE[state][0]]))
                choices.append([(cost + rest[s][0], edit, rest[s][1], s) for cost, edit, s in to])
            known = self.added[symbol, node] = self._node(choices)
        return known

    def cheapest(self, word: str) -> tuple[int, str]:
        """Least cost of repairing ``word``, and the first of its cheapest edit strings."""
        node, cost = self.end, self.end_cost
        path = array("I", [node])
        for symbol in reversed(word):
            node, more = self.add(symbol, node)
            cost += more
            path.append(node)
        cost += self.ranks[node][START][0]
        state, edits = START, []
        for node in reversed(path):
            letters, state = self.nodes[node][state]
            edits.append(letters)
        return cost, "".join(edits)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """(True at a conversation's first row, row) for rows sorted by conversation."""
    last = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv"] != last, row
            last = row["conv"]


def messages(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """conv, turn, role, text and the text's digest; a null role or text counts as one space."""
    plain = conversations.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"),
                                 F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return plain.withColumn("hash", F.unhex(F.sha2("text", 256)))


def judged(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``messages``: its faults, the least cost of repair and the edits."""
    kind = rows.schema["conv"].dataType.simpleString()
    schema = f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    ended = F.rtrim("text", F.lit(WHITE))
    short = rows.select("conv", "turn", "role", "hash", (ended == "").alias("blank"), (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    # Texts stay behind: only digests and flags are shuffled and sorted.
    earlier = Window.partitionBy("conv", "role", "hash").orderBy("turn")
    short = short.repartition("conv").withColumn("again", F.row_number().over(earlier) > 1)
    short = short.select("conv", "turn", "role", "hash", "blank", "again", "truncated").sortWithinPartitions("conv", "turn", "role", "hash")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, done, now, word = Endings(), [], None, []

        def closed() -> dict:
            low, high, turns = now.pop("turns")
            now.pop("turn"), now.pop("initial")
            now["gaps"] = high - low + 1 - turns if turns else 0
            now["cost"], now["audit"] = endings.cheapest("".join(word))
            return now

        for first, row in by_conversation(batches):
            if first:
                if now:
                    done.append(closed())
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_pylist(done, arrow)
                    done = []
                now, word = {"conv": row["conv"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
                             "turns": (0, 0, 0), "turn": None, "initial": None}, []
            initial, turn = row["role"][:1], row["turn"]
            if turn is not None and turn != now["turn"]:
                low, _, turns = now["turns"]
                now["turns"] = (low if turns else turn, turn, turns + 1)
                now["turn"] = turn
            now["illegal"] += now["initial"] is not None and (now["initial"], initial) not in (("s", "u"), ("u", "a"), ("a", "u"))
            now["initial"] = initial
            fault = "blank" if row["blank"] else "duplicate" if row["again"] else "truncated" if row["truncated"] else None
            if fault:
                now[fault] += 1
            symbol = initial if initial in ("s", "u", "a") else "o"
            word.append("-" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
        if now:
            done.append(closed())
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    return short.mapInArrow(judge, schema)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str, str]]:
    """(verdict, role, text, edit) of each repaired message; the end of a conversation has no role.

    Each conversation comes as its verdict, followed by its messages in order.
    """
    verdict, at, state = None, 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while verdict["audit"][at:at + 1] == "I":
            role = NEXT_ROLE[state]
            at, state = at + 1, MOVES[state][role[0]]
            yield verdict, role, "", "I"

    for first, row in by_conversation(batches):
        if first:
            if verdict:
                yield from inserted()
                yield verdict, None, "", ""
            verdict, at, state = row, 0, START
            continue
        yield from inserted()
        edit = verdict["audit"][at]
        at += 1
        if edit != "D":
            role = NEXT_ROLE[state] if edit == "R" else row["role"]
            state = MOVES[state][role[0]]
            yield verdict, role, row["text"], edit
    if verdict:
        yield from inserted()
        yield verdict, None, "", ""


def with_verdicts(rows: DataFrame) -> DataFrame:
    """The messages in order, each conversation after a row with its verdict."""
    verdicts = keep(judged(rows), "verdicts").withColumn("message", F.lit(False))
    both = verdicts.unionByName(rows.withColumn("message", F.lit(True)), allowMissingColumns=True)
    return both.repartition("conv").sortWithinPartitions("conv", "message", "turn", "role", "hash").drop("hash")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_reports(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    Messages are taken by ``turn`` (nulls first; those of one turn by role,
    then by the text's digest). The first fault of each counts: blank, an
    earlier message with the same role and text, or a text whose last character
    other than white space is none of ``.!?``. illegal counts neighbours whose
    roles do not follow each other, gaps the turn numbers left out.

    Repair keeps a message (0), gives it the role user or assistant (2), drops
    it (3; a must for blank and repeated ones) or inserts an empty one (2); a
    truncated message that stays adds 1. The result has an optional system
    message and then user and assistant by turns, or nothing. audit lists the
    initials of the cheapest edits (Keep, Rerole, Delete, Insert), the first in
    ASCII order among equals. repaired_sha256 is the digest of the repaired
    ``role:text`` lines.

    A null role or text counts as one space, a null ``conv_id`` as a
    conversation. A conversation streams through one task, as its digest
    demands, in constant memory but for a few bytes per message. An empty table
    gives an empty result; other columns are not read.
    """
    kind = conversations.schema[conv_id].dataType.simpleString()
    schema = f"`{conv_id}` {kind}, {', '.join(c + ' long' for c in COUNTS)}, audit string, repaired_sha256 string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, hashed, started = [], hashlib.sha256(), False
        for verdict, role, content, _ in edited(batches):
            if role is not None:
                hashed.update(f"{chr(10) if started else ''}{role}:{content}".encode())
                started = True
                continue
            done.append({conv_id: verdict["conv"], **{c: verdict[c] for c in COUNTS}, "audit": verdict["audit"], "repaired_sha256": hashed.hexdigest()})
            hashed, started = hashlib.sha256(), False
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    return with_verdicts(messages(conversations, conv_id, turn, role, text)).mapInArrow(report, schema)


def repaired(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired messages: ``conv_id``, ``turn`` (new numbers from 0), ``role``, ``text``, edit.

    The rules are those of ``repair_reports``. Conversations without any
    message left do not appear.
    """
    kind = conversations.schema[conv_id].dataType.simpleString()
    schema = f"`{conv_id}` {kind}, `{turn}` long, `{role}` string, `{text}` string, edit string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, place, size = [], 0, 0
        for verdict, new_role, content, edit in edited(batches):
            if new_role is None:
                place = 0
                continue
            done.append({conv_id: verdict["conv"], turn: place, role: new_role, text: content, "edit": edit})
            place, size = place + 1, size + len(content) + 100
            if size >= 1 << 22:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    return with_verdicts(messages(conversations, conv_id, turn, role, text)).mapInArrow(rows, schema)
