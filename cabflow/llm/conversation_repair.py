"""Repair the turn order of conversations at the least cost.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn. Damaged ones are parsed with a weighted grammar in
Chomsky normal form: a symbol (p, q) stands for turns that lead a conversation
from state p to state q, a row derives it by one edit (keep, rerole, delete), and
(p, q) derives (p, r)(r, q). The cell of a span holds, for each symbol, the least
(cost, audit); turns may be inserted before and after every row, which closes each
row's cell under insertion. As every symbol may end at any row, all splits of a
span give the same cell. So each span is split once, in the middle, and spans are
combined bottom-up by length: 1, 2, 4 and so on.

Spark sorts the turns. A conversation's rows pass through one task as a stream
that keeps one byte per row for the parse, never its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn with a role's initial leads to.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

INITIALS = "sua "
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Rows parsed at once; longer conversations combine the cells of such blocks.
BLOCK = 256

# A cell: for each state before a span, the states after it with the cheapest (cost, audit).
Cell = list[dict[int, tuple[int, str]]]


def _combine(left: Cell, right: Cell) -> Cell:
    out: Cell = []
    for ways in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, audit) in ways.items():
            for end, (more, rest) in right[middle].items():
                way = (cost + more, audit + rest)
                if end not in best or way < best[end]:
                    best[end] = way
        out.append(best)
    return out


def _by_length(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, by doubling span lengths."""
    while len(cells) > 1:
        cells = [_combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _insertions() -> Cell:
    """What inserted turns alone can do: from each state to every other that they reach."""
    cell: Cell = [{state: (0, "")} for state in range(4)]
    for (state, role), after in NEXT.items():
        if role != "s":
            cell[state][after] = (INSERT_COST, INSERT)
    while (closed := _combine(cell, cell)) != cell:
        cell = closed
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def _row(code: int) -> Cell:
    """The cell of one row, coded as four times its initial's place in ``INITIALS`` plus its fault."""
    initial, fault = INITIALS[code // 4], code % 4
    cell: Cell = [{state: (DELETE_COST, DELETE)} for state in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (state, role), after in NEXT.items():
            if role == initial:
                cell[state][after] = (extra, KEEP)
            elif role != "s":
                cell[state].setdefault(after, (extra + REROLE_COST, REROLE))
    return _by_length([INSERTIONS, cell, INSERTIONS])


@lru_cache(maxsize=4096)
def _block(codes: bytes) -> Cell:
    return _by_length([_row(code) for code in codes])


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Least cost and, among edits of that cost, the ASCII-least audit, for rows coded as ``_row`` takes them."""
    if not codes:
        return 0, ""
    ways = _by_length([_block(codes[i:i + BLOCK]) for i in range(0, len(codes), BLOCK)])[START]
    return min(ways[state] for state in COMPLETE if state in ways)


SPACES = " \t\n\x0b\x0c\r"
ORDER = ["turn", "role", "_head", "_digest"]

REPORT = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
TURN = {"turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
# Rows sent back to Spark at once.
SENT = 256


def _per_conversation(rows: DataFrame, work: Callable, columns: dict[str, pa.DataType]) -> DataFrame:
    """Stream each conversation's rows, which must follow each other, through ``work``; it gives rows of ``columns``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *columns.items()])
        values = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = ((conv, *out) for conv, own in groupby(values, itemgetter(0)) for out in work(own))
        while chunk := list(islice(made, SENT)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)

    types = [f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in columns.items()]
    return rows.mapInArrow(run, ", ".join([f"conv_id {dict(rows.dtypes)['conv_id']}", *types]))


def _keyed(turns: DataFrame) -> DataFrame:
    """The needed columns and what orders rows of one turn: role, then text."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.substring("text", 1, 64).alias("_head"), F.unhex(F.sha2("text", 256)).alias("_digest"))


def _judge(rows: Iterator[tuple]) -> Iterator[tuple]:
    codes, first, last, distinct = bytearray(), None, None, 0
    for _, turn, code in rows:
        codes.append(code)
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
    initials = [INITIALS[code // 4] for code in codes]
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
    faults = [sum(code % 4 == fault for code in codes) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    yield 0 if first is None else last - first + 1 - distinct, *faults, illegal, *cheapest_repair(bytes(codes))


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn (NULL
    first), then role and text. A row's first fault counts: ``blank`` (nothing
    but ASCII white space, or NULL), ``duplicate`` (an earlier row has its role
    and text), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). ``gaps``
    are turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other, ``cost`` and ``audit``
    the cheapest edits: K keep, R rerole, D delete, I insert. A role is known by
    its initial; any but system, user and assistant must be changed or deleted.
    Blank and duplicate rows must be deleted.
    """
    earlier = Window.partitionBy("conv_id", "role", "_digest").orderBy(F.col("turn").asc_nulls_first())
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marked = _keyed(turns).select("conv_id", *ORDER, ending.alias("_ending")).withColumn("_copy", F.row_number().over(earlier))
    fault = (F.when(F.col("_ending") == "", BLANK).when(F.col("_copy") > 1, DUPLICATE)
             .when(~F.col("_ending").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.rpad("role", 1, " ")
    known = F.when(initial.isin(*INITIALS), F.position(initial, F.lit(INITIALS))).otherwise(len(INITIALS))
    rows = (marked.withColumn("_code", ((known - 1) * 4 + fault).cast("int")).repartition("conv_id")
            .sortWithinPartitions("conv_id", *ORDER, "_copy").select("conv_id", "turn", "_code"))
    return _per_conversation(rows, _judge, REPORT)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """``(role, text, edit)`` of the turns left of a conversation whose report comes first."""
    before = ""
    for edit in next(rows)[-1]:
        _, role, text, *_ = next(rows) if edit != INSERT else ("", "", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if before == "u" else "user"
        before = role[:1]
        yield role, text, edit


def _with_reports(turns: DataFrame) -> DataFrame:
    """Each conversation's report, then its turns in order."""
    judged = materialize(judge_conversations(turns), "conversation_reports")
    return (judged.unionByName(_keyed(turns), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), *ORDER)
            .select("conv_id", "role", "text", *REPORT))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, turn`` (from 0), ``role, text`` and ``edit`` (K kept, R new role, I inserted).

    A conversation of which nothing is left has no rows.
    """
    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((turn, *made) for turn, made in enumerate(_repaired(rows)))

    return _per_conversation(_with_reports(turns), repair, TURN)


def repair_digests(turns: DataFrame) -> DataFrame:
    """``judge_conversations`` and ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        report, whole, gap = next(rows), sha256(), ""
        for role, text, _ in _repaired(chain([report], rows)):
            whole.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        yield *report[3:], whole.hexdigest()

    return _per_conversation(_with_reports(turns), digest, REPORT | {"repaired_sha256": pa.string()})
