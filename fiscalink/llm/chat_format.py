"""Format conversations as training texts with a loss mask.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``. Within roles and texts a backslash
goes into every ``<|``, so no text can pass for a control string, and reading takes one out
again. Texts are assembled by column: numpy works out where each piece goes, and one
gather fills the buffer of all texts of a batch."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SLICE_BYTES = 16 << 20
_CONTROL = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescaped(a), unescaped(b)) for a, b in _CONTROL.findall(formatted)]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's data and its offsets in them."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _assemble(rows: pa.Table, first: np.ndarray, trained_role: str, schema: pa.Schema) -> pa.RecordBatch:
    """One row for each conversation; ``first``: the row at which each begins."""
    escaped = [pc.replace_substring_regex(pc.fill_null(rows[c].combine_chunks(), ""), r"<(\\*)\|", r"<\\\1|") for c in ("role", "text")]
    (roles, role_at), (texts, text_at) = map(_bytes, escaped)
    fixed = np.frombuffer((TURN + TEXT + END).encode(), np.uint8)
    source = np.concatenate([fixed, roles, texts])
    n = rows.num_rows
    starts = np.empty((n, 5), np.int64)
    sizes = np.empty((n, 5), np.int64)
    for k, (start, size) in enumerate([(0, len(TURN)), (len(fixed) + role_at[:-1], np.diff(role_at)), (len(TURN), len(TEXT)),
                                       (len(fixed) + len(roles) + text_at[:-1], np.diff(text_at)), (len(TURN + TEXT), len(END))]):
        starts[:, k], sizes[:, k] = start, size
    starts, flat = starts.ravel(), sizes.ravel()
    places = np.cumsum(flat) - flat
    data = source[np.repeat(starts - places, flat) + np.arange(flat.sum())]
    ends = np.append(first[1:], n)
    offsets = np.append(places[5 * first], flat.sum()).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))

    characters = [pc.utf8_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in escaped]
    turn = len(TURN + TEXT + END) + characters[0] + characters[1]
    before = np.cumsum(turn) - turn
    before -= np.repeat(before[first], ends - first)
    start = before + len(TURN) + characters[0] + len(TEXT)
    trained = pc.fill_null(pc.equal(rows["role"].combine_chunks(), trained_role), False).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(start[trained]), pa.array((start + characters[1])[trained])], ["start", "end"])
    count = np.append(0, np.cumsum(trained))
    loss = pa.ListArray.from_arrays(pa.array(np.append(count[first], count[-1]), pa.int32()), spans)
    columns = [rows["conv_id"].combine_chunks().take(pa.array(first)), pa.array(ends - first), formatted, loss]
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def format_conversations(rows: DataFrame, trained_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, n_turns, formatted, loss) for each conversation.

    ``loss`` has the (start, end) of each text of ``trained_role`` in ``formatted``, in code
    points. Turns go by number, nulls first, equal ones by role and text; repeated rows all
    stay. A null role or text is an empty one. Rows without a conversation's id belong to
    none and are left out. Other columns are not read."""
    turns = (rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                         F.col(text_col).alias("text")).where("conv_id is not null")
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns bigint, formatted string, loss array<struct<start: bigint, end: bigint>>")])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # of conversations that may go on

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            ids = table["conv_id"].combine_chunks()
            changed = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            first = np.append(0, np.flatnonzero(changed) + 1)
            stop = table.num_rows if last else int(first[-1])
            first = first[first < stop]
            held[:] = table.slice(stop).to_batches()
            sizes = np.cumsum(pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy().astype(np.int64))
            while len(first):  # slices of whole conversations
                before = sizes[first[0] - 1] if first[0] else 0
                k = max(1, int(np.searchsorted(sizes[np.append(first[1:], stop) - 1], before + SLICE_BYTES)))
                end = first[k] if k < len(first) else stop
                yield _assemble(table.slice(first[0], end - first[0]), first[:k] - first[0], trained_role, arrow)
                first = first[k:]

        for batch in batches:
            if batch.num_rows:
                goes_on = held and held[-1]["conv_id"][-1] == batch["conv_id"][0] == batch["conv_id"][-1]
                held.append(batch)
                if not goes_on:
                    yield from done(False)
        if held:
            yield from done(True)

    return turns.mapInArrow(assemble, schema)
