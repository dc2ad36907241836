"""Repair the structure of conversations: find faulty turns and edit them so that the roles alternate.

Turns are numbered through the whole table in conversation order and cut into runs of bounded size, so one very long
conversation spreads over many tasks.  Each run is aligned by itself, from every phase that it may begin in; a
conversation's best repair is then put together from its runs' alignments, which hold a letter per turn.  Texts only
move once the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored
from carestar.llm.turn_alignment import ASSISTANT, BEGIN, CLOSING, INSERT, SYSTEM, USER, align, next_role
from carestar.operators.keys import dense_keys

#: Turns in a run at most.
RUN = 64
_ROLES = {"u": "user", "a": "assistant"}
_INK = r"[^\x20\x09-\x0D]"
_STEP = "array<struct<edit: string, role: string>>"


def _classified(turns: DataFrame) -> DataFrame:
    """``row, conv_id, turn, place, initial, fault`` of each turn; ``place`` counts through all conversations."""
    narrow = turns.select("row", "conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
                          F.when(~F.col("text").rlike(_INK), "blank")
                          .when(~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("fault"))
    placed = stored(dense_keys(narrow, ["conv_id", "turn", "role", "digest", "row"], "place"), "turn-places")
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("first"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("first").isNull(), "duplicate").otherwise(F.col("fault"))
    return placed.join(firsts, "place", "left").select(
        "row", "conv_id", "turn", "place", F.rpad("role", 1, " ").alias("initial"), fault.alias("fault"))


def _runs(turns: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` neighbouring turns of a conversation in a row, each turn also as one letter for the alignment."""
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role))
              .otherwise(role))
    spelled = lambda field: F.array_join(F.transform("turns", lambda t: t[field]), "")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    return (turns.withColumn("letter", letter)
            .groupBy("conv_id", F.floor(F.col("place") / size).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "row", "letter", "initial"))).alias("turns"), count("blank"),
                 count("duplicate"), count("truncated"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                 F.count_distinct("turn").alias("numbers"))
            .select(F.col("conv_id").cast("string"), F.col("turns")[0]["place"].alias("first"), spelled("letter").alias("letters"),
                    spelled("initial").alias("initials"), F.transform("turns", lambda t: t["row"]).alias("rows"), "blank",
                    "duplicate", "truncated", F.col("low").cast("double"), F.col("high").cast("double"), "numbers"))


def _align_runs(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add each run's alignments.  Runs begin at multiples of ``size``, so one that begins elsewhere opens a conversation."""

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [align(letters, (BEGIN,) if first % size else (BEGIN, SYSTEM, USER, ASSISTANT))
                     for letters, first in zip(batch["letters"], batch["first"], strict=True)]
            yield batch.assign(paths=[[dict(zip(("before", "after", "cost", "audit"), p, strict=True)) for p in paths]
                                      for paths in found])

    return aligned


def _steps(letters: str, audit: str, phase: int) -> list[list[dict]]:
    """What stands in each turn's place: turns inserted before it and, unless deleted, itself; no role means its own.

    Edits after those of the last turn close the conversation, in the last turn's place.
    """
    steps: list[list[dict]] = [[]]
    for edit in audit:
        turn = min(len(steps), len(letters)) - 1
        if edit == "K":
            steps[turn].append({"edit": edit, "role": None})
            phase = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[letters[turn].lower()]
        elif edit != "D":
            role = next_role(phase)
            steps[turn].append({"edit": edit, "role": _ROLES[role]})
            phase = USER if role == "u" else ASSISTANT
        if edit != "I":
            steps.append([])
    return steps[:len(letters)]


def _cheapest(runs: list[tuple[str, list[dict]]]) -> list[tuple[str, int, int]]:
    """``audit, cost, phase before`` of each run (its letters and alignments) in the conversation's cheapest repair.

    ``best`` has for each phase the cost so far, and the rank of the audit so far among those of all phases.
    """
    best, table = {BEGIN: (0, 0)}, []
    for _, paths in runs:
        options: dict[int, tuple] = {}
        for path in paths:
            if path["before"] in best:
                cost, rank = best[path["before"]]
                option = (cost + path["cost"], rank, path["audit"], path["before"], path["cost"])
                options[path["after"]] = min(option, options.get(path["after"], option))
        order = sorted(options, key=lambda phase: options[phase][1:3])
        best = {phase: (options[phase][0], order.index(phase)) for phase in options}
        table.append(options)
    phase = min(best, key=lambda p: (best[p][0] + INSERT * len(CLOSING[p]), best[p][1]))
    closing, chosen = CLOSING[phase], []
    for options in reversed(table):
        _, _, audit, before, cost = options[phase]
        chosen.append((audit + closing, cost + INSERT * len(closing), before))
        phase, closing = before, ""
    return chosen[::-1]


def _repair_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose the alignments of whole conversations, whose runs come in order, and count faults of order."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, runs in groupby(rows, key=lambda row: (row.conv_id is None, row.conv_id)):
        runs = list(runs)
        before, high, out = "", None, []
        for run, (audit, cost, phase) in zip(runs, _cheapest([(r.letters, r.paths) for r in runs]), strict=True):
            roles = before + run.initials
            gaps = 0
            if run.numbers:
                gaps = run.high - run.low + 1 - run.numbers + (0 if high is None else max(0, run.low - high - 1))
                high = run.high
            out.append({"conv_id": run.conv_id, "first": run.first, "gaps": int(gaps), "blank": run.blank, "duplicate": run.duplicate,
                        "truncated": run.truncated, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
                        "cost": cost, "audit": audit,
                        "turns": [{"row": row, "place": run.first + k, "steps": steps}
                                  for k, (row, steps) in enumerate(zip(run.rows, _steps(run.letters, audit, phase), strict=True))]})
            before = roles[-1]
        yield pd.DataFrame(out)


def repair_conversations(turns: DataFrame, run: int = RUN) -> tuple[DataFrame, DataFrame]:
    """Audit and repair every conversation of ``turns`` (``conv_id, turn, role, text``), whose turns count by ``turn``.

    The first result has a row for each conversation: ``gaps`` in its turn numbers; turns whose first fault is that they
    are ``blank``, a ``duplicate`` of an earlier one, or ``truncated``; ``illegal`` neighbours by role; and the ``cost`` and
    ``audit`` of the cheapest edits.  The second has the repaired turns: ``conv_id, place, step, edit, role, text``, in the
    order of ``place`` and ``step``.

    Turns without a number come first, and those with equal numbers are ordered by role and a digest of the text.  A null role or text
    counts as one space, and all rows with a null ``conv_id`` are one conversation.  Other columns are ignored.
    """
    key, number = turns.schema["conv_id"].dataType, F.monotonically_increasing_id()
    blank = lambda column: F.coalesce(column, F.lit(" ")).alias(column)
    turns = stored(turns.select("conv_id", "turn", blank("role"), blank("text"), number.alias("row")), "turns")
    runs = _runs(_classified(turns), run)
    aligned = runs.mapInPandas(_align_runs(run), f"{_ddl(runs)}, paths array<struct<before: int, after: int, cost: int, audit: string>>")
    repaired = stored(aligned.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInPandas(
        _repair_runs, f"conv_id string, first long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        f"audit string, turns array<struct<row: long, place: long, steps: {_STEP}>>")
        .withColumn("conv_id", F.col("conv_id").cast(key)), "turn-repairs")
    counts = [F.sum(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))), lambda r: r["audit"]), "")
    edits = repaired.select(F.explode("turns").alias("t")).select("t.*")
    edited = (edits.join(turns, "row").select("conv_id", "place", "role", "text", F.posexplode("steps").alias("step", "new"))
              .select("conv_id", "place", "step", "new.edit", F.coalesce("new.role", "role").alias("role"),
                      F.when(F.col("new.edit") == "I", "").otherwise(F.col("text")).alias("text")))
    return repaired.groupBy("conv_id").agg(*counts, audit.alias("audit")), edited


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each conversation's lines ``role:text``.

    A digest has to read its input in order, so a conversation passes through one task, as a stream.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (_, conv_id), lines in groupby(rows, key=lambda row: (row.conv_id is None, row.conv_id)):
            total = hashlib.sha256(next(lines).line.encode("utf-8", "surrogatepass"))
            for row in lines:
                total.update(b"\n" + row.line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"conv_id": [conv_id], "repaired_sha256": [total.hexdigest()]})

    lines = repaired.select(F.col("conv_id").cast("string"), "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInPandas(digest, "conv_id string, repaired_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType)))
