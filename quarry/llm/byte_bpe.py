"""Byte-level BPE encoding and decoding of whole texts.

A text of up to ``chunk_chars`` characters is one chunk and is encoded where it is read. A longer
text is cut into chunks that overlap. Each chunk is a row of its own, so one very long text is spread
over many tasks. Around every border, both neighbours split the overlap into pre-tokens twice: once
as a reader who came from the left, once as a reader who starts at the border. From the first place
where the two readings agree, the text splits the same way whoever reads it. The chunks are cut
there, their pieces are encoded on their own, and the token ids are joined in order.

Where the readings never agree inside an overlap (one run of letters or blanks longer than it), the
chunk hands its text on and the piece is encoded when the chunks are joined, so the ids are always
those of the whole text.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.slices import map_slices

# The pre-token split pattern that belongs to the 50k byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
PART = pa.struct([("head", pa.string()), ("ids", pa.binary()), ("tail", pa.string())])


def read_ranks(path: str) -> bytes:
    """The raw content of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str):
    """The encoder, the bytes of every id and the compiled split pattern, built once per worker."""
    import regex
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    token_bytes = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        token_bytes[rank] = token
    return encoder, token_bytes, regex.compile(pattern)


def _packed(encoder, text: str) -> bytes:
    return encoder.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def _joined(token_bytes: list[bytes], packed: bytes) -> bytes:
    return b"".join(map(token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _resync(pattern, zone: str, border: int) -> int | None:
    """First place at or after ``border`` where a reading of ``zone`` from its start and one from
    ``border`` both end a pre-token, between a non-blank and a blank character; None if there is none.
    """
    from_border = {match.end() for match in pattern.finditer(zone, border)}
    for match in pattern.finditer(zone):
        end = match.end()
        if border <= end < len(zone) and end in from_border and zone[end].isspace() \
                and not zone[end - 1].isspace():
            return end
    return None


def _encode_chunk(codec, window: str, first: bool, last: bool, chunk: int, overlap: int) -> dict:
    """Encode the piece of one chunk. ``head`` is its text before the piece; ``ids`` is None if the
    piece does not end near this chunk (its text is then ``tail``) or does not start here at all."""
    encoder, _, pattern = codec
    core = 0 if first else overlap
    border = core + chunk
    start = 0 if first else _resync(pattern, window[:2 * overlap], overlap)
    if start is None:
        return {"head": window[core:border], "ids": None, "tail": None}
    end = len(window)
    if not last:
        end = _resync(pattern, window[border - overlap:border + overlap], overlap)
        if end is None:
            return {"head": window[core:start], "ids": None, "tail": window[start:border]}
        end += border - overlap
    return {"head": window[core:start], "ids": _packed(encoder, window[start:end]), "tail": None}


def _stitch(encoder, parts) -> bytes:
    """Join the ids of a text's chunks; pieces left open are encoded once their end is reached."""
    ids, pending = [], None
    for part in parts:
        if pending is not None:
            pending.append(part["head"])
        if part["ids"] is None and part["tail"] is None:
            continue
        if pending is not None:
            ids.append(_packed(encoder, "".join(pending)))
            pending = None
        if part["ids"] is not None:
            ids.append(part["ids"])
        else:
            pending = [part["tail"]]
    if pending is not None:
        ids.append(_packed(encoder, "".join(pending)))
    return b"".join(ids)


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids",
           bytes_col: str | None = None, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``ids_col``: the ids of each whole text as little-endian unsigned 32-bit integers.

    With ``bytes_col``, that column has the bytes decoded from these ids. A null text counts as empty and gives no
    ids. Special strings are ordinary text. Every row is encoded by itself, so repeated rows and ids stay, as do
    all other columns; a column already named ``ids_col`` or ``bytes_col`` is replaced. ``overlap_chars``
    must be less than half of ``chunk_chars``.
    """
    if not 0 < 2 * overlap_chars < chunk_chars:
        raise ValueError("overlap_chars must be positive and less than half of chunk_chars")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    new = {name: pa.binary() for name in (ids_col, bytes_col) if name}

    def results(codec, packed: list[bytes]) -> list[pa.Array]:
        decoded = [[_joined(codec[1], ids) for ids in packed]] if bytes_col else []
        return [pa.array(column, pa.binary()) for column in (packed, *decoded)]

    def encode_whole(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value, pattern)
        return results(codec, [_packed(codec[0], text or "") for text in texts.to_pylist()])

    def cut(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[text[max(0, at - overlap_chars):at + chunk_chars + overlap_chars]
                           for at in range(0, len(text), chunk_chars)] for text in texts.to_pylist()], pa.list_(pa.string()))]

    def encode_chunks(chunks: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value, pattern)
        return [pa.array([_encode_chunk(codec, chunk["window"], chunk["number"] == 0, chunk["last"], chunk_chars, overlap_chars)
                          for chunk in chunks.to_pylist()], PART)]

    def stitch(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value, pattern)
        return results(codec, [_stitch(codec[0], [row["part"] for row in rows]) for rows in texts.to_pylist()])

    kept = [name for name in docs.columns if name not in new]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    short = docs.filter(F.char_length(text) <= chunk_chars)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), text.alias("text"),
                       F.monotonically_increasing_id().alias("row_key")).filter(F.char_length("text") > chunk_chars)
    windows = map_slices(rows, "text", ["row_key", "row"], {"windows": pa.list_(pa.string())}, cut)
    chunks = (
        windows.select("row_key", "row", F.size("windows").alias("n"), F.posexplode("windows").alias("number", "window"))
        # the other columns travel once, with the first chunk
        .select("row_key", "number", F.when(F.col("number") == 0, F.col("row")).alias("row"),
                F.struct("window", "number", (F.col("number") == F.col("n") - 1).alias("last")).alias("chunk"))
        .repartition("row_key", "number")
    )
    parts = map_slices(chunks, "chunk", ["row_key", "number", "row"], {"part": PART}, encode_chunks)
    joined = parts.groupBy("row_key").agg(F.first("row", ignorenulls=True).alias("row"),
                                          F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"))
    long = map_slices(joined, "parts", ["row"], new, stitch).select("row.*", *new)
    return map_slices(short, text_col, kept, new, encode_whole).unionByName(long)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` with ``bytes_col``: the raw bytes of the ids, joined in order. Null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def join_bytes(ids: pa.Array) -> list[pa.Array]:
        token_bytes = _codec(shared.value, pattern)[1]
        return [pa.array([None if packed is None else _joined(token_bytes, packed) for packed in ids.to_pylist()], pa.binary())]

    return map_slices(encoded, ids_col, encoded.columns, {bytes_col: pa.binary()}, join_bytes)
