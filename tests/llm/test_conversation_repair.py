import hashlib
import heapq
import random
import re
from itertools import groupby

from stratum.llm.conversation_repair import conversation_digests, repair_conversations

SPACES = " \t\n\x0b\x0c\r"


def faults(messages: list[tuple[str, str]]) -> str:
    out, seen = "", set()
    for role, text in messages:
        end = text.rstrip(SPACES)[-1:]
        out += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    return out


def repair(messages: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Tries all edits in order of cost and then of the alphabet, and takes the first that give a well-formed conversation."""
    found, queue, done = faults(messages), [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        state = (at, roles if roles in ("", "s") else roles[-1])
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], [*lines, role + ":"]))
        if at == len(messages):
            continue
        role, text = messages[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
        if found[at] in "-t":
            cost += 3 * (found[at] == "t")
            heapq.heappush(queue, (cost, audit + "K", at + 1, roles + (role[:1] or " "), [*lines, f"{role}:{text}"]))
            for new in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, audit + "R", at + 1, roles + new[0], [*lines, f"{new}:{text}"]))


def test_repairs_are_the_cheapest_and_first(spark):
    """The messages are made up for this test."""
    chance = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut", "cut off ", "", " \t", None, "Ja.\n", "a. b"]
    rows = []
    for conversation in [None, *range(150)]:
        size = 500 if conversation in (7, 8) else chance.randint(1, 12)
        for turn in range(size):
            if chance.random() < 0.1:
                turn = chance.choice([None, 0, turn + 3])
            role = chance.choice(["system", None, ""]) if chance.random() < 0.2 else chance.choice(["user", "assistant"])
            text = chance.choice(texts) if chance.random() < 0.4 else f"Text {chance.random()}."
            rows += [(conversation, turn, role, text, "x")] * chance.choice([1, 1, 1, 1, 2])
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string").repartition(5)
    repaired, reports = repair_conversations(messages)
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()}
    reports = {row.conv_id: row for row in reports.collect()}
    rows = [(c, -1 if t is None else t, r or "", x or "", t) for c, t, r, x, _ in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2], hashlib.sha256(m[3].encode()).hexdigest()))
    for conversation, group in groupby(rows, key=lambda m: m[0]):
        group = list(group)
        found, plain = reports.pop(conversation), [m[2:4] for m in group]
        cost, audit, lines = repair(plain)
        assert (found.cost, found.audit) == (cost, audit)
        assert digests.pop(conversation, None) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        kinds = faults(plain)
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(kinds.count, "bdt"))
        assert found.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        turns = {m[4] for m in group} - {None}
        assert found.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert not reports and not digests
    repaired, reports = repair_conversations(messages.limit(0))
    assert repaired.isEmpty() and reports.isEmpty() and conversation_digests(repaired).isEmpty()
