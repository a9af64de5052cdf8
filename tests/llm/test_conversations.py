"""Conversation repair against a search through all repairs."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lakesync.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, limit):
    """Every repair that costs at most ``limit``: (cost, audit, lines). Inserts come in twos at most."""

    def go(i, inserts, cost, audit, lines):
        initials = "".join(line[:1] for line in lines)
        if cost > limit or not re.fullmatch(r"s?(ua)*u?", initials):
            return
        if i == len(turns) and GOOD.fullmatch(initials):
            yield cost, audit, "\n".join(lines)
        if inserts < 2:
            for role in ("user", "assistant"):
                yield from go(i, inserts + 1, cost + 2, audit + "I", [*lines, f"{role}:"])
        if i < len(turns):
            role, text, fault = turns[i]
            yield from go(i + 1, 0, cost + 3, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                yield from go(i + 1, 0, cost, audit + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    yield from go(i + 1, 0, cost + 2, audit + "R", [*lines, f"{new}:{text}"])

    return go(0, 0, 0, "", [])


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [t[0][:1] for t in turns]
    cost, audit, text = min(all_repairs(turns, 3 * len(turns)))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)  # conversations of more than three turns span several blocks
    rng = random.Random(7)
    chats = {None: [(1, "user", "No id."), (2, "assistant", "None.")], -1: [(None, None, None)], -2: [(5, "user", "x y"), (5, "user", "x y")]}
    for conv in range(200):  # made-up turns with every kind of fault
        roles = rng.choice((["user", "assistant"], ["system", "user", "assistant", "tool", None, ""]))
        chats[conv] = [(rng.choice([None, *range(12)]), roles[i % 2] if len(roles) == 2 and rng.random() < 0.8 else rng.choice(roles),
                        rng.choice(["Yes.", "No?", "cut off", " \n", None, "Fine! ", "é.", f"Own {i}."])) for i in range(rng.randrange(1, 5))]
    rows = [(c, *t, "other") for c, turns in chats.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversations.repair_report(df).collect()}
    assert found == {c: expected(turns) for c, turns in chats.items()}


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.range(30_001).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    report, repaired = conversations.repair_conversations(turns)
    row = report.first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 2, "K" * 30_001 + "I")
    assert repaired.count() == 30_002
    assert conversations.repair_report(turns.limit(0)).count() == 0
