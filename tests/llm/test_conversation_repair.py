"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carestar.llm import conversation_repair
from carestar.llm.turn_alignment import CLOSING, align

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and first audit over every way to edit ``turns``, with at most two insertions in a row."""

    def inserted(states):
        for _ in range(2):
            states |= {(STEPS[p, c], cost + 2, audit + "I") for p, cost, audit in states for c in "ua" if (p, c) in STEPS}
        return states

    states = {(0, 0, "")}
    for turn in turns:
        after = set()
        for p, cost, audit in inserted(states):
            after.add((p, cost + 3, audit + "D"))
            if turn != "x":
                after |= {(STEPS[p, c], cost + 2 + turn.isupper(), audit + "R") for c in "ua" if (p, c) in STEPS}
                if (p, turn.lower()) in STEPS:
                    after.add((STEPS[p, turn.lower()], cost + turn.isupper(), audit + "K"))
        states = after
    return min((cost, audit) for p, cost, audit in inserted(states) if p in (0, 3))


def test_alignment_finds_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(60):
        turns = "".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randint(1, 3)))
        assert min((cost + 2 * len(CLOSING[end]), audit + CLOSING[end]) for _, end, cost, audit in align(turns)) == cheapest_edits(turns)


@pytest.mark.parametrize("run", [3, 64])
def test_long_conversations_are_repaired_run_by_run(spark, run):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool"]), f"Turn {t}." if rng.random() < 0.8 else f"cut {t}")
            for c in range(40) for t in range(rng.randint(1, 30))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits, repaired = conversation_repair.repair_conversations(turns, run)
    for row in audits.collect():
        letters = "".join(("o" if r == "tool" else r[0]).upper() if x.startswith("cut") else ("o" if r == "tool" else r[0])
                          for c, _, r, x in rows if c == row.conv_id)
        assert (row.cost, row.audit) == min((cost + 2 * len(CLOSING[end]), audit + CLOSING[end]) for _, end, cost, audit in align(letters))
    spoken = repaired.orderBy("conv_id", "place", "step").groupBy("conv_id").agg(F.collect_list(F.struct("place", "step", "role")).alias("t"))
    for row in spoken.collect():
        roles = "".join(t.role[0] for t in sorted(row.t)).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_faults_and_digests(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 1, "assistant", "Yes"), (1, 5, "user", " \t"),
            (2, None, None, "Lost."), (2, None, "user", None), (None, 3, "user", "Alone? "), (4, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    audits, repaired = conversation_repair.repair_conversations(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.text_digests(repaired).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found[1] == (3, 1, 1, 1, 1, 7, "KKDD")
    assert found[2] == (0, 1, 0, 0, 1, 6, "DD") and found[4] == (0, 1, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Yes").hexdigest()
    assert digests[None] == hashlib.sha256(b"user:Alone? \nassistant:").hexdigest() and 2 not in digests
    assert conversation_repair.repair_conversations(turns.limit(0))[0].isEmpty()
