"""Repair the structure of conversations: turns of user and assistant must alternate, after at most one system message.

Edits keep a message, give it another role, delete it, or insert an empty one.  Iterative-deepening A* finds the cheapest:
a depth-first search tries the edits in alphabetical order within a bound on the cost, and the bound rises until a search
gets through.  What a failed search learned about the cost still to come is kept in a table for the next.

A long conversation is searched in parts, by several tasks: for each state that a part may begin in and end in.  Then the
cheapest chain of parts is followed.  A part always ends with an edit to its last message, so that no part's edits start
another's, and the first chain in alphabetical order has the first edits in that order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from stratum.llm.saved import saved

SPACES = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Messages of a conversation that are searched at once, as a power of two.
_PART_BITS = 7

#: What the messages so far end with: nothing, the system's, the user's, the assistant's.  A conversation may end with
#: nothing or the assistant; ``END`` stands for either.
NOTHING, SYSTEM, USER, ASSISTANT, END = range(5)
_NEW_ROLE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_AFTER = {"u": USER, "a": ASSISTANT}


class Way(NamedTuple):
    """The cheapest edits that lead from one state to another."""
    before: int
    after: int
    cost: int
    edits: str


class Search:
    """Looks for the cheapest edits of some messages, given the initials of their roles and of their faults."""

    def __init__(self, roles: str, faults: str, goal: int):
        self.roles, self.faults, self.goal = roles, faults, goal
        least = {"b": DELETE_COST, "d": DELETE_COST, "t": min(DELETE_COST, TRUNCATED_COST)}
        to_come = [0]
        for fault in reversed(faults):
            to_come.append(to_come[-1] + least.get(fault, 0))
        #: The least that can still be to pay, by message and state; failed searches raise it.
        self.least = [[cost] * 4 for cost in reversed(to_come)]
        if goal in (NOTHING, SYSTEM):      # everything is deleted but one system message at most
            for left, least in zip(range(len(roles), -1, -1), self.least):
                start = DELETE_COST * left if goal == NOTHING else DELETE_COST * (left - 1) if left else math.inf
                least[:] = [start, DELETE_COST * left if goal == SYSTEM else math.inf, math.inf, math.inf]

    def _edits(self, at: int, state: int) -> list[tuple[str, int, int, int]]:
        """Possible edits in alphabetical order: initial, cost, and the next message and state."""
        role = _NEW_ROLE[state]
        new = _AFTER[role]
        insert = ("I", INSERT_COST, at, new)
        if at == len(self.roles):
            return [insert] if self.goal == END else []
        found = [("D", DELETE_COST, at + 1, state), insert]
        if self.faults[at] in "bd":
            return found
        extra = TRUNCATED_COST if self.faults[at] == "t" else 0
        if self.roles[at] == role:
            found.append(("K", extra, at + 1, new))
        elif self.roles[at] == "s" and state == NOTHING:
            found.append(("K", extra, at + 1, SYSTEM))
        return [*found, ("R", REROLE_COST + extra, at + 1, new)]

    def _arrived(self, at: int, state: int) -> bool:
        return at == len(self.roles) and (state in (NOTHING, ASSISTANT) if self.goal == END else state == self.goal)

    def _within(self, bound: int, at: int, state: int) -> str | None:
        """The first edits from here that cost at most ``bound``."""
        if self._arrived(at, state):
            return ""
        least = math.inf
        for edit, cost, then, new in self._edits(at, state):
            if cost + self.least[then][new] <= bound:
                rest = self._within(bound - cost, then, new)
                if rest is not None:
                    return edit + rest
            least = min(least, cost + self.least[then][new])
        self.least[at][state] = max(self.least[at][state], least)
        return None

    def cheapest(self, state: int) -> Way | None:
        """The cheapest edits from ``state`` to the goal, the first in alphabetical order; none if no edits lead there."""
        # Deleting all but a system message and inserting the rest always leads to a goal that can be reached.
        most = DELETE_COST * len(self.roles) + 2 * INSERT_COST
        while (bound := self.least[0][state]) <= most:
            edits = self._within(bound, 0, state)
            if edits is not None:
                return Way(state, self.goal, bound, edits)
        return None


def _ways(roles: str, faults: str, first: bool, last: bool) -> list[Way]:
    goals = [END] if last else [NOTHING, SYSTEM, USER, ASSISTANT]
    starts = [NOTHING] if first else [NOTHING, SYSTEM, USER, ASSISTANT]
    found = [Search(roles, faults, goal).cheapest(start) for goal in goals for start in starts]
    return [way for way in found if way]


def cheapest_chain(parts: list[list[Way]]) -> list[Way]:
    """One way through each part, each from where the last one ends: the cheapest chain, the first in alphabetical order."""
    to_pay = [{END: 0}]
    for ways in reversed(parts):
        later = to_pay[-1]
        costs: dict[int, int] = {}
        for way in ways:
            if way.after in later:
                costs[way.before] = min(costs.get(way.before, way.cost + later[way.after]), way.cost + later[way.after])
        to_pay.append(costs)
    state, chosen = NOTHING, []
    for ways, now, later in zip(parts, to_pay[:0:-1], to_pay[-2::-1]):
        best = min((w for w in ways if w.before == state and w.after in later and w.cost + later[w.after] == now[state]),
                   key=lambda way: way.edits)
        chosen.append(best)
        state = best.after
    return chosen


def new_messages(edits: str, state: int, roles: str) -> list[str]:
    """What stands in each message's place: k if it is kept, u or a if it gets that role; U and A are new empty messages."""
    out, own = [""], iter(roles)
    for edit in edits:
        new, role = _NEW_ROLE[state], "" if edit == "I" else next(own)
        if edit != "D":
            out[-1] += {"I": new.upper(), "K": "k", "R": new}[edit]
            state = SYSTEM if edit == "K" and role == "s" else _AFTER[new]
        if edit != "I":
            out.append("")
    last = out.pop()      # inserted after the last message
    return [*out[:-1], out[-1] + last]


_WAYS = pa.list_(pa.struct({"before": pa.int64(), "after": pa.int64(), "cost": pa.int64(), "edits": pa.string()}))


@F.arrow_udf(from_arrow_type(_WAYS))
def _search_parts(roles: pa.Array, faults: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (roles, faults, first, last))
    return pa.array([[way._asdict() for way in _ways(*part)] for part in zip(*columns)], _WAYS)


_REPAIR = pa.struct({"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
                     "parts": pa.list_(pa.struct({"first": pa.int64(), "messages": pa.list_(pa.string())}))})


@F.arrow_udf(from_arrow_type(_REPAIR))
def _join_parts(conversations: pa.Array) -> pa.Array:
    out = []
    for parts in conversations.to_pylist():
        ways = cheapest_chain([[Way(**way) for way in part["ways"]] for part in parts])
        roles = "".join(part["roles"] for part in parts)
        out.append({"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                    "cost": sum(way.cost for way in ways), "audit": "".join(way.edits for way in ways),
                    "parts": [{"first": part["first"], "messages": new_messages(way.edits, way.before, part["roles"])}
                              for way, part in zip(ways, parts)]})
    return pa.array(out, _REPAIR)


def _numbered(messages: DataFrame) -> DataFrame:
    """The messages numbered in order: by turn, null first, then role and text, so that equal ones stand side by side."""
    ordered = messages.orderBy("conversation", F.col("turn").asc_nulls_first(), "role", "digest")
    return saved(ordered.withColumn("number", F.monotonically_increasing_id()), "messages")


def _with_faults(numbered: DataFrame) -> DataFrame:
    """Number, turn, and the initials of role and first fault: blank, duplicate, truncated, or - for none."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    told = numbered.select("conversation", "turn", "role", "digest", "number",
                           F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    first = told.groupBy("conversation", "role", "digest").agg(F.min("number").alias("first"))
    repeated = (F.col("fault") != "b") & (F.col("number") > F.col("first"))
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    return told.join(first, ["conversation", "role", "digest"]).select(
        "conversation", "turn", "number", initial.alias("role"), F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"))


def _searched(faulty: DataFrame) -> DataFrame:
    """One row per conversation: its counts, and the cheapest repair."""
    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault)

    whole = faulty.groupBy("conversation").agg(
        F.min("number").alias("start"), F.max("number").alias("end"), count("b").alias("blank"), count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    message = F.array_sort(F.collect_list(F.struct("number", "role", "fault")))
    parts = faulty.groupBy("conversation", F.shiftright("number", _PART_BITS)).agg(message.alias("m"))
    parts = parts.select("conversation", F.col("m")[0]["number"].alias("first"), F.array_join("m.role", "").alias("roles"),
                         F.array_join("m.fault", "").alias("faults"), F.element_at("m", -1)["number"].alias("last"))
    ways = _search_parts("roles", "faults", F.col("first") == F.col("start"), F.col("last") == F.col("end"))
    parts = parts.join(whole, "conversation").select("conversation", F.struct("first", "roles", ways.alias("ways")).alias("part"))
    repairs = parts.groupBy("conversation").agg(_join_parts(F.array_sort(F.collect_list("part"))).alias("repair"))
    return whole.join(repairs, "conversation").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "repair.*")


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired messages, with their ``line`` number, and a report of one row per conversation.

    The report counts missing turns (``gaps``), messages by their first fault (``blank``, ``duplicate`` of an earlier one,
    ``truncated`` before the end of a sentence) and ``illegal`` pairs of roles.  ``cost`` is that of the edits, and
    ``audit`` has their initials: Keep, Rerole, Delete, Insert.  Blank and repeated messages are always deleted.

    A null role or text counts as an empty one, a null turn comes first, and null is a conversation of its own.  Messages of
    the same turn are ordered by role and text.  Other columns are ignored.
    """
    rows = messages.select(F.struct(F.col(conversation).alias("id")).alias("conversation"), F.col(turn).alias("turn"),
                           F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    numbered = _numbered(rows.withColumn("digest", F.sha2("text", 256)))
    reports = saved(_searched(_with_faults(numbered)), "repairs")
    places = reports.select(F.explode("parts").alias("part")).select("part.first", F.posexplode("part.messages").alias("nth", "new"))
    places = places.select((F.col("first") + F.col("nth")).alias("number"), F.posexplode(F.split("new", "")).alias("nth", "new"))
    new = F.col("new")
    repaired = numbered.join(places.where(new != ""), "number").select(
        F.col("conversation.id").alias(conversation), (4 * F.col("number") + F.col("nth")).alias("line"),
        F.when(new == "k", F.col("role")).when(F.lower(new) == "u", "user").otherwise("assistant").alias(role),
        F.when(new.isin("U", "A"), "").otherwise(F.col("text")).alias(text))
    return repaired, reports.select(F.col("conversation.id").alias(conversation), "gaps", "blank", "duplicate", "truncated",
                                    "illegal", "cost", "audit")


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """The SHA-256 of every conversation written as lines of ``role:text``; a task holds one batch of messages at a time."""
    rows = repaired.select(F.struct(F.col(conversation).alias("id")).alias("conversation"), "line", F.concat(role, F.lit(":"), text).alias("message"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "line")
    kind = repaired.schema[conversation].dataType
    arrow_kind = to_arrow_type(kind)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in chain(batches, [None]):
            done = []
            for key, message in zip(*(batch[name].to_pylist() for name in ("conversation", "message"))) if batch else [(None, "")]:
                if key == current:
                    sha.update(b"\n" + message.encode())
                    continue
                if sha:
                    done.append((current["id"], sha.hexdigest()))
                current, sha = key, hashlib.sha256(message.encode())
            if done:
                ids, digests = zip(*done)
                yield pa.RecordBatch.from_arrays([pa.array(ids, arrow_kind), pa.array(digests)], [conversation, "sha256"])

    return rows.mapInArrow(digest, f"`{conversation}` {kind.simpleString()}, sha256 string")
