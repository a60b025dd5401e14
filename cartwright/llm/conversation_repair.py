"""Repair of conversations whose turns were lost, repeated, cut short or given the wrong role.

A conversation is repaired by the cheapest edits that make its roles follow a
grammar.  Edits are written as letters: Keep, Rerole, Delete, Insert.  Costs
are found backwards from the last turn, for every state of the grammar.  Many
edits may cost the least; the letters that come first in the alphabet win.
They are found by prefix doubling, as suffixes are sorted: every node (a turn
and a state) is ranked by the least letters that lead on from it, for 1, 2, 4,
8, ... letters, with a pointer to where these letters lead.  The final ranks
tell which arc to follow, and doubled pointers then visit the whole path.

Tasks that search edits read one letter and one fault code per turn, no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import materialize
from cartwright.llm.digests import joined_sha256

SPACES = " \t\n\x0b\x0c\r"
SLICE_TURNS = 20_000
_NEVER = 1 << 50


@dataclass(frozen=True)
class Repair:
    """A grammar of roles and the costs of edits.

    ``steps`` are (state, initial of a role, next state); a conversation begins
    in state 0 and may end in ``ends``.  By default a system turn may come
    first, then user and assistant take turns.  ``roles`` may be given to a
    turn or inserted.  A truncated turn that stays costs ``truncated`` more.
    """

    steps: tuple = ((0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2))
    ends: tuple = (0, 3)
    roles: tuple = ("user", "assistant")
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def initials(self) -> str:
        return "".join(sorted({initial for _, initial, _ in self.steps}))

    @property
    def pairs(self) -> list[str]:
        """Initials of roles that may follow each other."""
        return sorted({a + b for _, a, there in self.steps for here, b, _ in self.steps if here == there})

    def table(self) -> np.ndarray:
        """Next state by state and initial; -1 where there is none.  The last column stands for other initials."""
        states = 1 + max(max(a, b) for a, _, b in self.steps)
        out = np.full((states, len(self.initials) + 1), -1)
        for here, initial, there in self.steps:
            out[here, self.initials.index(initial)] = there
        return out


def _costs(first: np.ndarray, role: np.ndarray, fault: np.ndarray, how: Repair, to: np.ndarray) -> np.ndarray:
    """Least cost from every position and state to the end of its conversation.

    Conversation ``c`` with ``n`` turns has ``n + 1`` positions, from
    ``first[c] + c`` on.  All conversations are worked on at once, from their ends.
    """
    states, new = len(to), [how.initials.index(r[0]) for r in how.roles]
    inserted = np.where(np.eye(states, dtype=bool), 0, _NEVER)
    for r in new:
        for s in np.flatnonzero(to[:, r] >= 0):
            inserted[s, to[s, r]] = min(inserted[s, to[s, r]], how.insert)
    for k in range(states):
        inserted = np.minimum(inserted, inserted[:, k, None] + inserted[None, k, :])
    cost = np.empty((len(role) + len(first) - 1, states), np.int64)
    lengths = np.diff(first)
    end = np.where(np.isin(np.arange(states), how.ends), 0, _NEVER)
    cost[first[1:] + np.arange(len(lengths))] = (inserted + end).min(axis=1)
    order = np.argsort(-lengths, kind="stable")
    for back in range(1, int(lengths.max(initial=0)) + 1):
        some = order[:np.searchsorted(-lengths[order], -back, side="right")]
        row = first[some + 1] - back
        below, best = cost[row + some + 1], cost[row + some + 1] + how.delete
        stays = np.where(fault[row] == 2, _NEVER, np.where(fault[row] == 1, how.truncated, 0))[:, None]
        for there, price in [(to[:, role[row]].T, 0)] + [(np.broadcast_to(to[:, r], best.shape), how.rerole) for r in new]:
            moved = np.where(there >= 0, np.take_along_axis(below, np.maximum(there, 0), 1), _NEVER)
            best = np.minimum(best, moved + stays + price)
        cost[row + some] = np.minimum((best[:, None, :] + inserted[None]).min(axis=2), _NEVER)
    return cost


def cheapest_edits(first: np.ndarray, role: np.ndarray, fault: np.ndarray, how: Repair) -> dict[str, np.ndarray]:
    """The cheapest edits of some conversations, alphabetically least among equals.

    Turns ``first[c]`` up to ``first[c + 1]`` belong to conversation ``c``;
    ``role`` indexes ``how.initials`` (one more: another initial); ``fault`` is
    1 for truncated turns and 2 for those to be deleted.  Returns one entry per
    edit: conversation, step, letter, turn (-1: inserted), and the index of
    the new role in ``how.roles`` (-1: none).
    """
    to = how.table()
    cost = _costs(first, role, fault, how, to)
    positions, states = cost.shape
    conversation = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    place = np.arange(positions)
    last = np.zeros(positions, bool)
    last[first[1:] + np.arange(len(first) - 1)] = True
    row = np.minimum(place - conversation, max(0, len(role) - 1))
    kind, wrong = (role[row], fault[row]) if len(role) else (np.zeros(positions, int), np.zeros(positions, int))
    stays = np.where(last | (wrong == 2), _NEVER, np.where(wrong == 1, how.truncated, 0))[:, None]
    own = np.broadcast_to(np.arange(states), cost.shape)
    new = [(i, np.broadcast_to(to[:, how.initials.index(r[0])], cost.shape)) for i, r in enumerate(how.roles)]
    arcs = [("D", 1, own, np.where(last, _NEVER, how.delete)[:, None], -1), ("K", 1, to[:, kind].T, stays, -1)]
    arcs += [("I", 0, there, how.insert, i) for i, there in new] + [("R", 1, there, stays + how.rerole, i) for i, there in new]

    # Arcs on a cheapest path, and the first letter of every node's least edits (0 where a conversation ends).
    optimal, letter = [], np.full(cost.shape, 127)
    for name, ahead, there, price, _ in arcs:
        target = np.minimum(place + ahead, positions - 1)[:, None]
        optimal.append((there >= 0) & (cost < _NEVER) & (price + cost[target, np.maximum(there, 0)] == cost))
        letter = np.where(optimal[-1], np.minimum(letter, ord(name)), letter)
    letter[letter == 127] = 0

    # Equal letters use up equally many turns, so they lead to one position, though maybe to several states of it.
    at = np.where((letter == 0) | (letter == ord("I")), place[:, None], place[:, None] + 1)
    reached = np.where(letter == 0, 1 << own, 0)
    for (name, _, there, _, _), on in zip(arcs, optimal):
        reached |= np.where(on & (letter == ord(name)), 1 << np.maximum(there, 0), 0)
    rank, rounds = letter, 1
    while True:
        ahead = np.where(reached[..., None] >> np.arange(states) & 1, rank[at], _NEVER)
        least = ahead.min(axis=2)
        if not least.any():
            break
        ahead = ahead == least[..., None]
        reached = np.bitwise_or.reduce(np.where(ahead, reached[at], 0), axis=2)
        at = at[at, ahead.argmax(axis=2)]
        rank = np.unique(rank * (int(rank.max()) + 1) + least, return_inverse=True)[1].reshape(cost.shape)
        rounds += 1

    # The arc to follow from each node: the least letter, then the least rank of what comes after.
    follow, best, given = place[:, None] * states + own, np.full(cost.shape, _NEVER), np.full(cost.shape, -1)
    for (name, step, there, _, new_role), on in zip(arcs, optimal):
        target = np.minimum(place + step, positions - 1)[:, None]
        value = np.where(on & (letter == ord(name)), rank[target, np.maximum(there, 0)] * states + there, _NEVER)
        better = value < best
        best, given = np.where(better, value, best), np.where(better, new_role, given)
        follow = np.where(better, target * states + there, follow)
    jumps = [follow.ravel()]
    for _ in range(rounds):
        jumps.append(jumps[-1][jumps[-1]])
    step = np.full(cost.size, -1)
    step[(first[:-1] + np.arange(len(first) - 1)) * states] = 0
    for power in range(rounds, -1, -1):
        seen = np.flatnonzero(step >= 0)
        step[jumps[power][seen]] = np.where(jumps[power][seen] == seen, step[seen], step[seen] + (1 << power))
    path = np.flatnonzero((step >= 0) & (letter.ravel() > 0))
    path = path[np.lexsort((step[path], conversation[path // states]))]
    letters, position = letter.ravel()[path], path // states
    return {"conversation": conversation[position], "step": step[path], "letter": letters,
            "turn": np.where(letters == ord("I"), -1, position - conversation[position]), "role": given.ravel()[path]}


def _edits(batches: Iterator[pa.RecordBatch], how: Repair) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come in order; only whole conversations are worked on."""
    def edited(rows: pa.Table) -> pa.RecordBatch:
        first = np.append(np.flatnonzero(rows["place"].to_numpy() == 1), len(rows))
        found = cheapest_edits(first, rows["kind"].to_numpy(), rows["fault"].to_numpy(), how)
        ids = rows["id"].combine_chunks().take(pa.array(first[found["conversation"]]))
        place = found["turn"] - first[found["conversation"]] + 1
        roles = pa.array([*how.roles, None], pa.string()).take(pa.array(found["role"] % (len(how.roles) + 1)))
        letters = pa.array([chr(c) for c in range(128)]).take(pa.array(found["letter"]))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(found["step"]), letters, pa.array(place, mask=found["turn"] < 0), roles], ["id", "step", "edit", "place", "new_role"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= SLICE_TURNS:
            rows = pa.Table.from_batches(waiting)
            begins = np.flatnonzero(rows["place"].to_numpy() == 1)
            if begins[-1]:
                yield edited(rows.slice(0, begins[-1]))
            waiting = rows.slice(begins[-1]).combine_chunks().to_batches()
    if any(map(len, waiting)):
        yield edited(pa.Table.from_batches(waiting))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns in order, each with its first fault: blank, duplicate or truncated."""
    text = F.coalesce("text", F.lit(""))
    seen = Window.partitionBy("id", "role", "text").orderBy("place")
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return (turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": text})
            .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
            .withColumn("fault", F.when(end == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
                        .when(~end.isin(".", "!", "?"), "truncated")))


def _repaired(turns: DataFrame, how: Repair) -> tuple[DataFrame, DataFrame]:
    """The turns in order, and the edits with the turns that they concern."""
    placed = materialize(_placed(turns))
    known = F.instr(F.lit(how.initials), F.left("role", F.lit(1)))
    kind = F.when((F.col("role") == "") | (known == 0), len(how.initials)).otherwise(known - 1)
    codes = placed.select("id", F.col("place").cast("long"), kind.cast("long").alias("kind"),
                          F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0).cast("long").alias("fault"))
    spread = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"id {turns.schema['id'].dataType.simpleString()}, step long, edit string, place long, new_role string"
    edits = materialize(codes.repartition(spread, "id").sortWithinPartitions("id", "place").mapInArrow(lambda rows: _edits(rows, how), schema))
    rows = placed.select(F.col("id").alias("_id"), F.col("place").alias("_place"), "turn", "role", "text", "fault")
    joined = edits.join(rows, F.col("id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place")), "left")
    return placed, joined.select("id", "step", "edit", "turn", "fault", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _named(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                   how: Repair = Repair()) -> DataFrame:
    """The turns of every conversation after its repair (conversation, ``step``, ``edit``, ``turn``, ``role``, ``text``).

    Deleted turns are left out; inserted ones have an empty text and no turn
    number.  Rows are taken by turn number, nulls first, and equal numbers by
    role and text.  Null roles and texts read as empty, null conversations are
    one conversation, other columns are left out.
    """
    edits = _repaired(_named(turns, conversation, turn, role, text), how)[1]
    return edits.where("edit != 'D'").select(F.col("id").alias(conversation), "step", "edit", "turn", "role", "text")


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  how: Repair = Repair()) -> DataFrame:
    """Faults, cost and edits of every conversation, and a digest of its repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault; ``illegal`` neighbours whose
    roles may not follow each other.  ``audit`` has one letter per edit.
    ``repaired_sha256`` covers ``role:text`` of the repaired turns, one per line.
    Odd rows are treated as in ``repaired_turns``.
    """
    placed, edits = _repaired(_named(turns, conversation, turn, role, text), how)
    edits = materialize(edits)
    before = Window.partitionBy("id").orderBy("place")
    number, initial = F.col("turn"), F.left("role", F.lit(1))
    marked = placed.select("id", "turn", "fault", (number.isNotNull() & ~number.eqNullSafe(F.lag("turn").over(before))).alias("new"),
                           ((F.col("place") > 1) & ~F.concat(F.lag(initial).over(before), initial).isin(how.pairs)).alias("illegal"))
    faults = marked.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    price = F.when(F.col("edit") == "D", how.delete).when(F.col("edit") == "I", how.insert).when(F.col("edit") == "R", how.rerole).otherwise(0)
    price += F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), how.truncated).otherwise(0)
    letters = F.array_sort(F.collect_list(F.struct("step", "edit")))
    audits = edits.groupBy("id").agg(F.sum(price).cast("long").alias("cost"), F.array_join(F.transform(letters, lambda x: x["edit"]), "").alias("audit"))
    lines = edits.where("edit != 'D'").select("id", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, ["id"], ["step"], "line", "\n")
    found = faults
    for part, name in ((audits, "_a"), (digests, "_d")):
        part = part.withColumnRenamed("id", name)
        found = found.join(part, F.col("id").eqNullSafe(F.col(name)), "left").drop(name)
    return found.select(F.col("id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
