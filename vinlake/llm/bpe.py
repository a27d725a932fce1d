"""Byte-level BPE encoding and decoding of text columns with the tiktoken library.

Tokens are stored as a binary column of little-endian unsigned 32-bit ids, the layout
training jobs read.  Null and empty texts have no tokens.  Texts of any length work:
long ones are cut where no match of the split pattern can reach across, so the ids are
those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vinlake.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

LONG_TEXT = 50_000
LONG_GAP = 1_000
# Unicode white space, as the split pattern's \s sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
GAP = re.compile(f"[{SPACE}]{{{LONG_GAP},}}")
# No match holds a non-space followed by a space, or a letter beside a digit.
SAFE_CUT = re.compile(f"[^{SPACE}](?=[{SPACE}])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str) -> Iterator[str]:
    """Cut a long text into parts of about ``LONG_TEXT`` characters at safe boundaries."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = SAFE_CUT.search(text, start + LONG_TEXT)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of one text, special-token strings being ordinary text."""
    if len(text) < LONG_GAP:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    # The pattern's look-ahead overflows on very long gaps: a gap is one match up to
    # its last character, which belongs to the word after it.
    for gap in GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        for part in safe_parts(text[start:gap.start()]):
            ids += encoding.encode_ordinary(part)
        ids += encoding._encode_single_piece(text[gap.start():end])
        start = end
    for part in safe_parts(text[start:]):
        ids += encoding.encode_ordinary(part)
    return ids


def encode(text: Column, rank_file: str | None = None) -> Column:
    """The tokens of a text column as packed unsigned 32-bit ids."""
    path = rank_file or default_rank_file()

    @pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return pd.Series([np.array(encode_text(encoding, t or ""), "<u4").tobytes() for t in texts],
                         dtype=object)

    return pack(text)


def decode(tokens: Column, rank_file: str | None = None) -> Column:
    """The raw bytes behind packed ids; ids cut mid-character still decode."""
    path = rank_file or default_rank_file()

    @pandas_udf("binary")
    def unpack(packed: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return pd.Series([encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist())
                          for p in packed], dtype=object)

    return unpack(tokens)


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id and the packed tokens of each document's whole text."""
    return documents.select("doc_id", encode(F.col("text"), rank_file).alias("tokens"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the bytes they decode to."""
    encoded = encode_documents(read_table(spark, source_dir, "documents"))
    return encoded.withColumn("decoded", decode(F.col("tokens"))).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
