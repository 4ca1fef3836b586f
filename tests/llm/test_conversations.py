"""Conversation repair against a plain search over all edits, on made-up chats."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, message boolean, hash string, cost double"


def chats() -> list[tuple]:
    draw, rows = random.Random(5), []
    texts = ["Hi there.", "why?", "no end", "", " \n", "Hi there.", "ß 漢字!", "a.\n ", " ", None, "long " * 30_000 + "."]
    for conv in range(150):
        for turn in range(draw.randint(1, 8)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, draw.choice([turn, turn, turn, turn, turn + 2, None]), role, draw.choice(texts)))
    rows += [(1000, k, "user" if k % 2 else "assistant", f"turn {k}.") for k in range(150)]
    return [*rows, (None, 1, "user", "no id."), rows[0], rows[0]]


def repair(messages: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """(cost, edits, lines) by trying every edit of every message (role, text, fault)."""
    moves = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(at: int, state: str, inserted: int) -> tuple:
        found = [(0, "", ())] if at == len(messages) and state in ("", "a") else []
        if inserted < 3:
            for role in ("user", "assistant"):
                if (state, role[0]) in moves:
                    cost, edits, lines = best(at, role[0], inserted + 1)
                    found.append((cost + 2, "I" + edits, (f"{role}:", *lines)))
        if at < len(messages):
            role, text, fault = messages[at]
            cost, edits, lines = best(at + 1, state, 0)
            found.append((cost + 3, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                for new, edit in ((role, "K"), ("user", "R"), ("assistant", "R")):
                    if (state, new[:1]) in moves:
                        cost, edits, lines = best(at + 1, new[0], 0)
                        found.append((cost + 2 * (edit == "R") + (fault == "truncated"), edit + edits, (f"{new}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows: list[tuple]) -> dict:
    found = {}
    by_id = lambda r: (r[0] is not None, r[0] or 0)
    for _, group in itertools.groupby(sorted(rows, key=by_id), key=by_id):
        plain = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in group]
        plain.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2], hashlib.sha256(r[3].encode()).digest()))
        seen, messages = set(), []
        for _, _, role, text in plain:
            body = text.rstrip(WHITE)
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            messages.append((role, text, fault))
        cost, edits, lines = repair(messages)
        turns = {r[1] for r in plain} - {None}
        initials = [m[0][:1] for m in messages]
        found[plain[0][0]] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, True, "x", 0.5) for r in chats()], SCHEMA).repartition(4).cache()


def test_reports_equal_a_search_over_all_edits(table):
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(table).collect()}
    assert found == expected(chats())


def test_repaired_messages_take_turns_and_match_their_digest(table):
    rows = conversations.repaired(table).orderBy("conv_id", "turn").collect()
    reports = {r.conv_id: r for r in conversations.repair_reports(table).collect()}
    for conv, group in itertools.groupby(rows, key=lambda r: r.conv_id):
        lines = [(r.turn, r.role, r.text, r.edit) for r in group]
        assert re.fullmatch("s?(ua)+", "".join(r[1][0] for r in lines))
        assert [r[0] for r in lines] == list(range(len(lines)))
        assert "".join(r[3] for r in lines) == reports[conv].audit.replace("D", "")
        assert hashlib.sha256("\n".join(f"{r[1]}:{r[2]}" for r in lines).encode()).hexdigest() == reports[conv].repaired_sha256


def test_few_nodes_hold_all_endings():
    endings, draw = conversations.Endings(), random.Random(1)
    for _ in range(3000):
        endings.cheapest("".join(draw.choices("suaoSUAO-", k=draw.randint(0, 60))))
    assert len(endings.nodes) < 500


def test_no_conversations_give_no_rows(table):
    assert conversations.repair_reports(table.limit(0)).count() == 0
    assert conversations.repaired(table.where(F.lit(False))).count() == 0
