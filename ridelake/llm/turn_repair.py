"""Repairing the turn structure of conversations with the fewest changes.

A repaired conversation may begin with a system turn and then alternates between user
and assistant, who has the last word. Turns can be kept, given to another role or
deleted, and empty ones inserted, each at a price.

What an edit leads to depends only on whose turn came last, so a stretch of turns is a
4 x 4 matrix: for each role before and after it, the lowest price and the letters of
the edits. Matrices multiply in the min-plus sense. Conversations look alike, so the
roles and faults of many are compressed together by Re-Pair (Larsson and Moffat, 1999),
which replaces the most frequent pair of neighbours by a new symbol again and again. A
rule's matrix is the product of its two symbols' matrices, worked out once and shared
by all conversations. Letters are kept as ropes, pairs of shorter ropes, and put
together only for the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
# Whose turn came last: nobody's, the system's, the user's or the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
OTHER = 0  # the code of roles that no conversation may keep; the others have the codes above
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Who may follow, and who does when a turn is inserted or given to another role.
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, LEAVE_TRUNCATED = 2, 3, 2, 1

# Turns compressed together.
TURNS_AT_ONCE = 1 << 16
# A rule costs as much as it saves when its pair occurs four times.
FEWEST_PAIRS = 5
# Letters up to this number are kept as plain text.
SHORT = 32

Rope = str | tuple["Rope", "Rope"]
Way = tuple[int, Rope] | None  # price and letters of the edits
Matrix = list[list[Way]]


def precedes(a: Rope, b: Rope) -> bool:
    """Whether rope a comes before b in the order of their letters; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else (x,)
            right += y[::-1] if isinstance(y, tuple) else (y,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if x[n:] else []
        right += [y[n:]] if y[n:] else []
    return bool(right) and not left


def letters(rope: Rope) -> str:
    """The rope's letters as one text."""
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += part[::-1]
        else:
            found.append(part)
    return "".join(found)


def joined(a: Rope, b: Rope) -> Rope:
    """Both ropes, one after the other."""
    if not a or not b:
        return a or b
    short = isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= SHORT
    return a + b if short else (a, b)


def _better(a: Way, b: Way) -> bool:
    return b is None or a[0] < b[0] or (a[0] == b[0] and precedes(a[1], b[1]))


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through both stretches; of equal ones, those whose letters come first."""
    made: Matrix = [[None] * 4 for _ in range(len(a))]
    for ways, row in zip(a, made):
        for first, then in zip(ways, b):
            if first is None:
                continue
            for end, second in enumerate(then):
                if second is None or (row[end] is not None and row[end][0] < first[0] + second[0]):
                    continue
                way = first[0] + second[0], joined(first[1], second[1])
                if _better(way, row[end]):
                    row[end] = way
    return made


def insertions() -> Matrix:
    """Up to two inserted turns, enough to reach every role."""
    made: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        end = start
        for n in range(3):
            way = INSERT * n, "I" * n
            if _better(way, made[start][end]):
                made[start][end] = way
            end = NEXT[end]
    return made


def turn_matrix(symbol: int) -> Matrix:
    """What one turn can become, with insertions before it; ``symbol`` is 4 times its role plus its fault."""
    role, fault = divmod(symbol, 4)
    made: Matrix = [[None] * 4 for _ in range(4)]
    for last in range(4):
        made[last][last] = DELETE, "D"
        if fault in (SOUND, TRUNCATED):
            extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
            made[last][NEXT[last]] = RENAME + extra, "R"
            if role in FOLLOWERS[last]:
                made[last][role] = extra, "K"
    return product(insertions(), made)


def compress(texts: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair rules, the first for symbol number ``symbols``, and the texts written with them."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    line = np.full(ends[-1], -1, np.int64)  # -1 after every text
    for text, end in zip(texts, ends.tolist()):
        line[end - 1 - len(text) : end - 1] = text
    rules: list[tuple[int, int]] = []
    while len(line) > 1:
        size = symbols + len(rules)
        codes = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * size + line[1:], size * size)
        values, counts = np.unique(codes[codes < size * size], return_counts=True)
        if not len(values) or counts.max() < FEWEST_PAIRS:
            break
        pair = values[counts.argmax()]
        at = np.flatnonzero(codes == pair)
        if pair // size == pair % size:  # of three and more in a row, every other pair
            fresh = np.append(True, np.diff(at) > 1)
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
        rules.append((int(pair // size), int(pair % size)))
        line[at] = size
        line = np.delete(line, at + 1)
    cuts = np.flatnonzero(line < 0)
    starts = np.append(0, cuts[:-1] + 1)
    return rules, [line[a:b] for a, b in zip(starts.tolist(), cuts.tolist())]


def stretch_matrices(texts: list[bytes]) -> dict[bytes, Matrix]:
    """The matrix of each distinct, non-empty text of turn symbols, by a grammar that all share."""
    texts = sorted(set(texts))
    rules, written = compress([np.frombuffer(t, np.uint8) for t in texts], 16)
    known = [turn_matrix(s) for s in range(16)]
    for left, right in rules:
        known.append(product(known[left], known[right]))
    found = {}
    for text, line in zip(texts, written):
        parts = [known[s] for s in line.tolist()]
        while len(parts) > 1:  # in pairs, so that ropes stay shallow
            paired = [product(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = paired + parts[2 * len(paired) :]
        found[text] = parts[0]
    return found


def _parts(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """The texts, cut where they are very long, in lists of about ``TURNS_AT_ONCE`` symbols."""
    part, held = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), TURNS_AT_ONCE):
            part.append((i, text[at : at + TURNS_AT_ONCE]))
            held += len(part[-1][1])
            if held >= TURNS_AT_ONCE:
                yield part
                part, held = [], 0
    if part:
        yield part


def cheapest_repairs(conversations: list[bytes]) -> list[tuple[int, str]]:
    """Price and letters of the edits for each conversation, given as one symbol for each turn."""
    # Every conversation begins with nobody's turn.
    ways: list[Matrix] = [[[(0, ""), None, None, None]] for _ in conversations]
    for part in _parts(conversations):
        matrices = stretch_matrices([text for _, text in part])
        for i, text in part:
            ways[i] = product(ways[i], matrices[text])
    repairs = []
    for way in ways:
        ends = product(way, insertions())[0]
        best = ends[ASSISTANT] if _better(ends[ASSISTANT], ends[START]) else ends[START]
        repairs.append((best[0], letters(best[1])))
    return repairs


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    """``id, turn, role, text, copy``: nulls in role and text as one space, ``copy`` equal for equal turns of an id."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return rows.withColumn("copy", F.unhex(F.md5(F.to_json(F.struct("id", "role", "text")).cast("binary"))))


def _symbol(role: Column, text: Column, repeated: Column) -> Column:
    """One number for whose turn it is and what is wrong with it."""
    initial, words = F.substring(role, 1, 1), F.rtrim(text, F.lit(BLANKS))
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    ends_well = F.substring(words, -1, 1).isin(".", "!", "?")
    fault = F.when(words == "", BLANK).when(repeated, DUPLICATE).when(~ends_well, TRUNCATED).otherwise(SOUND)
    return code * 4 + fault


def plan_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """For every conversation, what is wrong with it and the cheapest edits that repair it.

    ``turns`` has ``id_col, turn, role, text``. Returns ``id_col, gaps, blank,
    duplicate, truncated, illegal, cost, edits``:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank, duplicate, truncated``: turns without a word, said before by the same
      role, or not ending in ``.``, ``!`` or ``?``; each turn counts once, in this order;
    - ``illegal``: neighbours other than system and user, user and assistant,
      assistant and user, told by the first letters of their roles;
    - ``edits``: a letter for each edit, in order: Keep (free), Rerole to user or
      assistant (2), Delete (3; the only choice for blank and duplicate turns) and
      Insert (2). A truncated turn that stays adds 1 to ``cost``. Of equally cheap
      repairs, the one whose letters come first.

    Turns are taken by number, null first; different turns with the same number
    stand in a fixed order. A null role or text counts as one space, and such a role
    can't be kept. All turns with a null id form one conversation. An empty table
    gives an empty result; other columns are not read.

    One task reads a conversation's turns in order and holds one byte for each, as
    many as the result has letters.
    """
    rows = _turns(turns, id_col)
    # Copies are counted before the shuffle, and only what is said twice is joined.
    first = rows.groupBy("copy").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
    said = rows.join(first.where("n > 1").select("copy", "first"), "copy", "left")
    repeated = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    symbols = said.select(
        "id",
        "turn",
        "copy",
        _symbol(F.col("role"), F.col("text"), repeated).cast("int").alias("symbol"),
        _symbol(F.col("role"), F.col("text"), F.lit(True)).cast("int").alias("again"),
    )
    kind = turns.schema[id_col].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = ", ".join([f"id {kind}", *[f"{c} long" for c in counts], "edits string"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        held = 0
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            codes, numbers, first, last, previous = bytearray(), 0, None, None, None
            for _, turn, copy, symbol, again in rows:
                codes.append(again if (turn, copy) == previous else symbol)
                previous = turn, copy
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            found.append((conversation, last - first + 1 - numbers if numbers else 0, bytes(codes)))
            held += len(codes)
            if held >= TURNS_AT_ONCE:
                yield _planned_batch(found, schema)
                found, held = [], 0
        if found:
            yield _planned_batch(found, schema)

    schema = _arrow_schema(turns, id_col, [(c, pa.int64()) for c in counts] + [("edits", pa.string())])
    ordered = symbols.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "copy")
    return ordered.mapInArrow(planned, fields).withColumnRenamed("id", id_col)


def _arrow_schema(turns: DataFrame, id_col: str, fields: list[tuple[str, pa.DataType]]) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([("id", to_arrow_type(turns.schema[id_col].dataType)), *fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _planned_batch(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    ids, gaps, codes = zip(*found)
    counts = []
    for text in codes:
        roles, faults = np.divmod(np.frombuffer(text, np.uint8), 4)
        legal = np.isin(roles[:-1] * 4 + roles[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        counts.append([*np.bincount(faults, minlength=4)[1:].tolist(), int(np.count_nonzero(~legal))])
    costs, edits = zip(*cheapest_repairs(list(codes)))
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip([ids, gaps, *zip(*counts), costs, edits], schema)],
        schema=schema,
    )


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``id, position, role, text`` of repaired turns, from each conversation's edits and then its turns."""
    for conversation, turns in groupby(rows, lambda row: row[0]):
        _, edits, _, _ = next(turns)
        last, position = START, 0
        for edit in edits:
            _, _, role, text = (None, None, "", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]] if edit == "K" else NEXT[last]
            yield conversation, position, role if edit == "K" else NAMES[last], text
            position += 1


def _repaired_rows(turns: DataFrame, plans: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's edits followed by its turns in order, all in one partition."""
    rows = _turns(turns, id_col).withColumn("edits", F.lit(None).cast("string"))
    nothing = F.lit(None).cast("string")
    edits = plans.select(F.col(id_col).alias("id"), nothing.alias("role"), nothing.alias("text"), "edits")
    return (
        rows.unionByName(edits, allowMissingColumns=True)
        .repartition("id")
        .sortWithinPartitions("id", F.col("edits").desc_nulls_last(), F.col("turn").asc_nulls_first(), "copy")
        .select("id", "edits", "role", "text")
    )


def repair_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, position, role, text``: the turns of conversations after the edits that ``plan_repairs`` names.

    Inserted turns have an empty text. Positions count from 0. A conversation of
    which nothing is left has no rows.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_repaired(_rows(batches)), schema)

    schema = _arrow_schema(turns, id_col, [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    kind = turns.schema[id_col].dataType.simpleString()
    rows = _repaired_rows(turns, plans, id_col)
    fields = f"id {kind}, position long, role string, text string"
    return rows.mapInArrow(repaired, fields).withColumnRenamed("id", id_col)


def transcript_digests(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, repaired_sha256``: the digest of each repaired conversation, one line ``role:text`` for each turn.

    Turns pass through the digest one by one, so long conversations take no memory.
    A conversation of which nothing is left has no row.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, lines in groupby(_repaired(_rows(batches)), lambda row: row[0]):
                digest = hashlib.sha256()
                for _, position, role, text in lines:
                    digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conversation, digest.hexdigest()

        yield from _batches(digests(), schema)

    schema = _arrow_schema(turns, id_col, [("repaired_sha256", pa.string())])
    kind = turns.schema[id_col].dataType.simpleString()
    rows = _repaired_rows(turns, plans, id_col)
    return rows.mapInArrow(digested, f"id {kind}, repaired_sha256 string").withColumnRenamed("id", id_col)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*part), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
