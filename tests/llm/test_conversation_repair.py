import random
import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

from cabflow.llm.conversation_repair import cheapest_repair, repair_conversations, repair_digests

COLUMNS = "conv_id long, turn long, role string, text string"


def search(rows):
    """Cheapest (cost, audit) and the repaired turns, by trying edits in order of cost; ``rows`` hold role, text, fault."""
    heap, limit = [(0, "", 0, ())], 3 * len(rows)
    while heap:
        cost, audit, at, made = heappop(heap)
        if cost > limit or not re.match("s?(ua)*u?$", "".join(r[:1] or "-" for r, _ in made)):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in made)):
            return cost, audit, made
        for role in ("user", "assistant"):
            heappush(heap, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heappush(heap, (cost, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + 2, audit + "R", at + 1, (*made, (new, text))))


def judged(rows):
    """A conversation's report, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, marked = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = {r[0] for r in rows} - {None}
    initials = [r[:1] for r, _, _ in marked]
    cost, audit, made = search(marked)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == fault for *_, f in marked) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()), made


def test_repairs_equal_a_search_over_all_edits(spark):
    """The conversations are made up, with odd roles, texts and turns."""
    pick = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why", "Is it?  \n", "", " \t", None, "é.", "Ok\x85", "Never. "]
    rows = [(conv if conv else None, pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts))
            for conv in range(60) for _ in range(pick.randint(1, 5))]
    frame = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'mine' AS cost", "1 AS _code").repartition(4)
    rows.sort(key=lambda r: r[0] or 0)
    want = {conv: judged([r[1:] for r in own]) for conv, own in groupby(rows, lambda r: r[0])}
    assert {r[0]: tuple(r[1:]) for r in repair_digests(frame).collect()} == {c: w[0] for c, w in want.items()}
    turns = {conv: [(r.role, r.text) for r in sorted(own, key=lambda r: r.turn)] for conv, own in
             groupby(sorted(repair_conversations(frame).collect(), key=lambda r: r.conv_id or 0), lambda r: r.conv_id)}
    assert turns == {c: list(w[1]) for c, w in want.items() if w[1]}


def test_long_conversations_combine_blocks():
    """Sound pairs of turns around one damaged row cost the same however long they run."""
    user, assistant, blank = 4, 8, 5
    assert cheapest_repair(bytes([user, assistant] * 700)) == (0, "K" * 1400)
    damaged_row = bytes([user, assistant] * 300 + [blank] + [user, assistant] * 300)
    assert cheapest_repair(damaged_row) == (3, "K" * 600 + "D" + "K" * 600)
    assert cheapest_repair(b"") == (0, "")


def test_no_turns(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert repair_digests(empty).count() == repair_conversations(empty).count() == 0
