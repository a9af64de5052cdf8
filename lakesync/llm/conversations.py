"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A good conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each conversation becomes a signature: one letter for the role
and fault of each turn. What the rest of a conversation costs to repair depends on that
rest alone, so all conversations share one automaton of signature endings. Each of its
nodes holds, for each state of the grammar, the cost to go and the first edit of the
best repair. Signatures arrive sorted from their ends: the nodes of one signature are
a stack, the next one keeps the part that it shares, and each node is worked out once.

Long conversations are numbered, labelled and edited in many tasks. Only their
signature, of one byte for each turn, comes together in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import stored
from lakesync.operators.cdc import spread_row_number

BLOCK = 4096
"""Turns whose letters are gathered, and whose edits are handed out, together."""

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEEDED = "uuau"
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
"""In each state, the role that must follow, and the state after it. Only at the start may a system turn come instead."""

DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 3, 2, 2, 1
"""What the edits cost, and what a cut-off turn costs if it stays."""
NEVER = 1 << 60

EDITS = ("K", "Ru", "Ra", "D")
INSERTED = ("", "u", "a", "ua", "au")
STEPS = {(before, edit): chr(ord("A") + len(EDITS) * i + k) for i, before in enumerate(INSERTED) for k, edit in enumerate(EDITS)}
"""One letter for each turn of a repair: the roles inserted before it, and what becomes of it."""
ROLES = {"u": "user", "a": "assistant"}

SIGN = r"[^\x20\x09-\x0D]"


def label_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and find the fault of each: ``conv_id, position, turn, role, text, fault``.

    The order is by turn (null first), then role and text. A turn's first fault counts:
    ``blank`` (no sign but white space), ``duplicate`` (role and text came earlier in the
    conversation) or ``truncated`` (doesn't end in a full stop, ``!`` or ``?``). A null role
    or text is read as one space. Turns with a null ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    numbered = spread_row_number(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "position")
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    numbered = stored(numbered.withColumn("same", F.when(F.col("text").rlike(SIGN), same)), "turns")
    first = numbered.where(F.col("same").isNotNull()).groupBy("conv_id", "same").agg(F.min("position").alias("position"))
    first = first.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"))
    fault = (F.when(F.col("same").isNull(), "blank").when(F.col("_position").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    found = numbered.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position")), "left")
    return stored(found.select("conv_id", "position", "turn", "role", "text", fault.alias("fault")), "labelled-turns")


def describe(labelled: DataFrame) -> DataFrame:
    """One row per conversation: ``signature``, ``n``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    faults = ("blank", "duplicate", "truncated")

    def joined(parts: Column, field: str) -> Column:
        return F.array_join(F.transform(parts, lambda p: p[field]), "")

    rows = F.sort_array(F.collect_list(F.struct("position", letter.alias("letter"), initial.alias("initial"))))
    blocks = labelled.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("block")).agg(
        rows.alias("rows"), F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults))
    blocks = blocks.select("*", joined(F.col("rows"), "letter").alias("letters"), joined(F.col("rows"), "initial").alias("initials"))
    parts = F.sort_array(F.collect_list(F.struct("block", "letters", "initials", "low", "high")))
    whole = blocks.groupBy("conv_id").agg(parts.alias("parts"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("turns").alias("turns"),
                                          *(F.sum(f).alias(f) for f in faults))
    # Turns are in order, so a turn that two blocks share ends one and begins the next.
    shared = F.size(F.filter(F.arrays_zip(F.col("parts.high").alias("a"), F.slice("parts.low", 2, F.size("parts")).alias("b")), lambda p: p["a"] == p["b"]))
    return whole.select(
        "conv_id", joined(F.col("parts"), "letters").alias("signature"), joined(F.col("parts"), "initials").alias("initials"),
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns") + shared, F.lit(0)).cast("long").alias("gaps"), *faults,
    ).select("conv_id", "signature", F.length("signature").alias("n"), "gaps", *faults,
             (F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"))


def best_edits(letter: str, rest: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """For each grammar state, the cost of a turn and all after it, and the first edit. ``rest`` has the costs after the turn.

    Of equally cheap repairs the one whose edits come first in the alphabet wins; no
    two options of a state begin with the same edit.
    """
    role, stays = letter.lower(), TRUNCATED * letter.isupper()
    best = []
    for state in range(4):
        options = [(DELETE + rest[state], "D")]
        if role == NEEDED[state]:
            options.append((stays + rest[NEXT[state]], "K"))
        elif role != "x":
            options.append((CHANGE_ROLE + stays + rest[NEXT[state]], "R"))
        if role == "s" and state == START:
            options.append((stays + rest[AFTER_SYSTEM], "K"))
        best.append(min(options))
    return or_insert(best)


def or_insert(best: list[tuple[int, str]]) -> tuple[tuple[int, ...], str]:
    for state in (AFTER_USER, AFTER_ASSISTANT, START, AFTER_SYSTEM):
        best[state] = min(best[state], (INSERT + best[NEXT[state]][0], "I"))
    return tuple(cost for cost, _ in best), "".join(edit for _, edit in best)


END = or_insert([(0, "."), (NEVER, "."), (NEVER, "."), (0, ".")])
"""The node of the empty ending: a conversation may stop at the start or after an assistant."""


def follow(signature: str, edits: list[str]) -> tuple[str, str]:
    """The initials of the best edits in order, and one letter of STEPS for each turn and for the end."""
    state, audit, steps, before = START, [], [], ""
    for left in range(len(signature), -1, -1):
        while (edit := edits[left][state]) == "I":
            audit.append(edit)
            before += NEEDED[state]
            state = NEXT[state]
        if not left:
            break
        audit.append(edit)
        steps.append(STEPS[before, edit + NEEDED[state] if edit == "R" else edit])
        before = ""
        if edit != "D":
            state = AFTER_SYSTEM if edit == "K" and signature[-left] in "sS" else NEXT[state]
    return "".join(audit), "".join([*steps, STEPS[before, "D"]])


def plan_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan the repair of signatures that are sorted from their ends. Only the nodes of one signature are held."""
    costs, edits, held = [END[0]], [END[1]], ""
    for batch in batches:
        rows = []
        for signature in batch.column("signature").to_pylist():
            backwards = signature[::-1]
            shared = len(commonprefix([held, backwards]))
            del costs[shared + 1 :], edits[shared + 1 :]
            for letter in backwards[shared:]:
                cost, edit = best_edits(letter, costs[-1])
                costs.append(cost)
                edits.append(edit)
            held = backwards
            rows.append((signature, costs[-1][START], *follow(signature, edits)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.string()))],
                                         names=["signature", "cost", "audit", "steps"])


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of each distinct ``signature``: ``cost``, ``audit`` and ``steps``."""
    backwards = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    return ordered.mapInArrow(plan_sorted, "signature string, cost long, audit string, steps string")


def apply_repairs(labelled: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position, step, role, text, edit``, to be read in order of position and step.

    ``edit`` is ``keep``, ``rerole`` or ``insert``. ``plans`` has ``conv_id``, ``n`` and ``steps``.
    """
    parts = plans.select(F.col("conv_id").alias("_conv"), "steps", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / BLOCK).cast("int"))).alias("_block"))
    parts = parts.select("_conv", "_block", F.substring("steps", F.col("_block") * BLOCK + 1, F.lit(BLOCK)).alias("_steps"))
    ends = plans.select("conv_id", (F.col("n") + 1).alias("position"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = labelled.select("conv_id", F.col("position").cast("int").alias("position"), "role", "text").unionByName(ends)
    place = F.col("position") - 1
    rows = rows.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.floor(place / BLOCK) == F.col("_block")))
    code = F.ascii(F.substring("_steps", place % BLOCK + 1, F.lit(1))) - ord("A")
    rows = rows.withColumns({"_edit": code % len(EDITS), "_before": F.floor(code / len(EDITS)).cast("int")})

    def turn(role: Column, text: Column, edit: str) -> Column:
        return F.struct(role.alias("role"), text.alias("text"), F.lit(edit).alias("edit"))

    inserted = [F.array(*(turn(F.lit(ROLES[r]), F.lit(""), "insert") for r in before)) for before in INSERTED[1:]]
    before = F.get(F.array(*inserted), F.col("_before") - 1)
    own = F.when(F.col("_edit") == 0, turn(F.col("role"), F.col("text"), "keep"))
    for k, role in ((1, "u"), (2, "a")):
        own = own.when(F.col("_edit") == k, turn(F.lit(ROLES[role]), F.col("text"), "rerole"))
    made = F.concat(F.when(F.col("_before") > 0, before).otherwise(F.slice(inserted[0], 1, 0)), F.array_compact(F.array(own)))
    return rows.select("conv_id", "position", F.posexplode(made).alias("step", "_turn")).select("conv_id", "position", "step", "_turn.*")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    report has ``gaps`` (turn numbers missing between the first and the last), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, the ``cost``
    of the repair and its edits (``audit``: D deleted, I inserted, K kept, R role changed).
    No turns give no rows.
    """
    labelled = label_turns(turns)
    found = stored(describe(labelled), "conversations")
    plans = stored(found.join(stored(plan_repairs(found), "repairs"), "signature"), "planned")
    return plans.drop("signature", "n", "steps"), apply_repairs(labelled, plans)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line feeds. One line at a time is held."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            ended = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != held:
                    if digest is not None:
                        ended.append((held, digest.hexdigest()))
                    held, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _digests(ended, batch.schema.field("conv_id").type)
        if digest is not None:
            yield _digests([(held, digest.hexdigest())], batch.schema.field("conv_id").type)

    lines = repaired.select("conv_id", "position", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step").select("conv_id", "line")
    return ordered.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with a digest of each repaired conversation (of no text if nothing is left)."""
    report, repaired = repair_conversations(turns)
    digests = digest_turns(repaired).withColumnRenamed("conv_id", "_conv")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
