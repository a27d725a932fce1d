"""Chat training data packed as prefix trees.

Conversations that share their first turns are merged: shared tokens are written once, depth
first, and every turn carries the position ids it has within its conversation and the
intervals of its ancestors' tokens, which it may attend to beside the earlier tokens of its
own.  Conversations are sorted by their turns and cut into packs of about ``PACK_TOKENS``
tokens, so a first turn shared by a third of all conversations fills many packs, each
repeating the shared turns once.

Template of a turn: ``<|turn|>role<|text|>text<|end|>``.  A ``<|`` inside a role or text gets a
backslash (``<\\|``; one more if it has some), which reading removes.  Loss is learnt on the
texts of assistant turns.  Turns are ordered by turn number, role and text, nulls first; a
repeated turn stays; null roles and texts are empty; rows without conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.bpe import default_rank_file, encode_text, load_encoding

PACK_TOKENS = 1 << 16
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"

# tokens and position_ids are packed unsigned 32-bit integers, loss_mask one byte a token.
PACKS = """tokens binary, position_ids binary, loss_mask binary,
 segments array<struct<start:int, end:int, ancestors:array<struct<start:int, end:int>>>>,
 conversations array<struct<conv_id:long, segment:int>>"""
FORMATTED = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
 formatted_chars long"""


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Pack:
    """Turns of sorted conversations as one token sequence with its tree."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.tokens: list[int] = []
        self.positions: list[np.ndarray] = []
        self.mask: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int]] = []  # turn, segment, next position

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.add_turn(turn)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def add_turn(self, turn: tuple[str, str]) -> None:
        role, text = turn
        head = encode_text(self.encoding, TURN + escaped(role) + TEXT)
        body = encode_text(self.encoding, escaped(text))
        tail = encode_text(self.encoding, END)
        size, start = len(head) + len(body) + len(tail), len(self.tokens)
        mask = np.zeros(size, np.uint8)
        mask[len(head):len(head) + len(body)] = role == LEARNT_ROLE
        parent, position = (self.path[-1][1], self.path[-1][2]) if self.path else (None, 0)
        ancestors = []
        if parent is not None:
            above = self.segments[parent]
            ancestors = [dict(span) for span in above["ancestors"]]
            if ancestors and ancestors[-1]["end"] == above["start"]:
                ancestors[-1]["end"] = above["end"]
            else:
                ancestors.append({"start": above["start"], "end": above["end"]})
        self.tokens += head + body + tail
        self.positions.append(np.arange(position, position + size, dtype="<u4"))
        self.mask.append(mask)
        self.path.append((turn, len(self.segments), position + size))
        self.segments.append({"start": start, "end": start + size, "ancestors": ancestors})

    def row(self) -> dict:
        return {"tokens": np.array(self.tokens, "<u4").tobytes(),
                "position_ids": np.concatenate(self.positions).tobytes(),
                "loss_mask": np.concatenate(self.mask).tobytes(),
                "segments": self.segments, "conversations": self.conversations}


def packed_conversations(conversations: DataFrame, rank_file: str | None = None,
                         pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Pack the turns (conv_id, turn, role, text) into rows of ``PACKS``."""
    path = rank_file or default_rank_file()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([
        ("tokens", pa.binary()), ("position_ids", pa.binary()), ("loss_mask", pa.binary()),
        ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", pa.list_(span))]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        pack = Pack(encoding)
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                pack.add(conv_id, [(t["role"] or "", t["text"] or "") for t in turns.as_py()])
                if len(pack.tokens) >= pack_tokens:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema)
                    pack = Pack(encoding)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
            .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(build, PACKS))


def conversation_tokens(pack: dict) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Each conversation of a pack with its tokens and loss mask, followed through the tree."""
    tokens, mask = np.frombuffer(pack["tokens"], "<u4"), np.frombuffer(pack["loss_mask"], np.uint8)
    for conversation in pack["conversations"]:
        last = pack["segments"][conversation["segment"]]
        spans = [*last["ancestors"], last]
        yield (conversation["conv_id"], np.concatenate([tokens[s["start"]:s["end"]] for s in spans]),
               np.concatenate([mask[s["start"]:s["end"]] for s in spans]))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for part in text.split(END)[:-1]:
        role, _, body = part.removeprefix(TURN).partition(TEXT)
        turns.append((unescaped(role), unescaped(body)))
    return turns


def learnt_texts(encoding: tiktoken.Encoding, tokens: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each unbroken run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]).astype(np.int8)))
    return [unescaped(encoding.decode_bytes(tokens[a:b].tolist()).decode("utf-8", "surrogatepass"))
            for a, b in zip(edges[::2], edges[1::2])]


def formatted_digests(conversations: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Pack all conversations, read each back from its pack and digest what it says."""
    path = rank_file or default_rank_file()
    names = [c.split()[0] for c in FORMATTED.split(",")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                for conv_id, tokens, mask in conversation_tokens(batch.slice(i, 1).to_pylist()[0]):
                    text = encoding.decode_bytes(tokens.tolist()).decode("utf-8", "surrogatepass")
                    turns = read_turns(text)
                    said = "".join(f"{role}\n{body}\n" for role, body in turns)
                    learnt = "".join(learnt_texts(encoding, tokens, mask))
                    rows.append((conv_id, len(turns), sha256(said), len(learnt), sha256(learnt), len(text)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    return packed_conversations(conversations, rank_file).mapInArrow(digest, FORMATTED)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
