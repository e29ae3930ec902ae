"""Streaming BPE encoding and decoding, with memory use independent of text length.

Later bytes can change an earlier token only through a chain of merges of increasing rank, so every
merge list has a bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder emits a token once it has read that far ahead, even inside a piece (pre-token) of
millions of letters. Token ids are packed into binary values as little-endian uint32.
"""

import codecs
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starworks.llm.blocks import map_documents, make_text_udf
from starworks.llm.byte_bpe import BOUNDARY_MARKER, ByteBpe

ID_BYTES = 4

# Number of characters or tokens per chunk fed to a stream.
_FEED_SIZE = 1 << 16
# A piece boundary depends on up to three following characters.
_SPLIT_CONTEXT_BYTES = 12
_MAX_CACHED_PIECE_BYTES = 40


def encode(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Return each row's ``token_ids``, matching the tokenizers library with no tokens added.

    Special tokens inside a text get their own ids. Null and empty texts have no tokens, and
    duplicate rows are each encoded. The vocabulary file must be a byte-level BPE.
    """
    return _apply_codec(
        docs, vocab_path, lambda codec, text: (codec.encode(text),), "token_ids binary"
    )


def decode(encoded_df: DataFrame, vocab_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``, including special tokens.

    Unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and null ids decode to an empty string.
    """
    spark = encoded_df.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(Codec(ByteBpe(vocab_path)))

    def decode_batch(batch: pa.Array) -> list[tuple]:
        return [(broadcast_codec.value.decode(ids),) for ids in batch.to_pylist()]

    decoded = make_text_udf(spark, decode_batch, "text string")(
        coalesce("token_ids", lit(b""))
    )
    return encoded_df.select("doc_id", decoded.text.alias("text"))


def round_trip(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Return the ``token_ids`` of :func:`encode` and the ``text`` of :func:`decode` in one pass."""

    def encode_and_decode(codec: Codec, text: str) -> tuple[bytes, str]:
        ids = codec.encode(text)
        return ids, codec.decode(ids)

    return _apply_codec(
        docs, vocab_path, encode_and_decode, "token_ids binary, text string"
    )


def _apply_codec(
    docs: DataFrame, vocab_path: str, row_fn: Callable, schema_ddl: str
) -> DataFrame:
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        Codec(ByteBpe(vocab_path))
    )

    def process_batch(texts: pa.Array) -> list[tuple]:
        return [row_fn(broadcast_codec.value, text) for text in texts.to_pylist()]

    return map_documents(docs, process_batch, schema_ddl)


def compute_lookahead_bytes(bpe: ByteBpe) -> int:
    """Return the lookahead in bytes needed to finalize a token and all tokens before it.

    ``lookahead[token]`` is that bound for the merges processed so far. A merge makes its left token
    depend on whether its right token follows, and the merged token inherits the right one's bound.
    """
    lookahead = [0] * len(bpe.spellings)
    for left, right, merged in bpe.merges:
        lookahead[merged] = lookahead[right]
        lookahead[left] = max(
            lookahead[left], len(bpe.spellings[right]) + lookahead[right]
        )
    return max(lookahead)


class Codec:
    """State shared by all streams of one vocabulary. Each cached piece uses about 200 bytes."""

    def __init__(self, bpe: ByteBpe, remembered_pieces: int = 1 << 18):
        self.bpe = bpe
        self.lookahead = max(compute_lookahead_bytes(bpe), _SPLIT_CONTEXT_BYTES)
        self.undecided = max(map(len, bpe.specials), default=0) + _SPLIT_CONTEXT_BYTES
        self.spellings = pa.array(bpe.spellings)
        self.piece_ids = _PieceIdCache(self, remembered_pieces)
        self._window = 2 * self.lookahead + max(map(len, bpe.spellings))

    def encode(self, text: str) -> bytes:
        """Encode a complete text in chunks."""
        encoder = Encoder(self)
        *chunks, last_chunk = [
            text[i : i + _FEED_SIZE] for i in range(0, len(text) + 1, _FEED_SIZE)
        ]
        return b"".join([*map(encoder.feed, chunks), encoder.finish(last_chunk)])

    def decode(self, ids: bytes) -> str:
        """Decode a text's packed ids in chunks."""
        decoder = Decoder(self)
        chunk_bytes = _FEED_SIZE * ID_BYTES
        chunks = [
            decoder.feed(ids[i : i + chunk_bytes])
            for i in range(0, len(ids), chunk_bytes)
        ]
        return "".join(chunks) + decoder.finish()

    def stable_tokens(self, prefix: bytes) -> tuple[list[int], int]:
        """Return a piece prefix's tokens that later input cannot change, and their byte length."""
        stable_ids, consumed = [], 0
        while len(prefix) - consumed > self.lookahead:
            window_end = min(consumed + self._window, len(prefix))
            for token in self.bpe.merge(prefix[consumed:window_end]):
                token_end = consumed + len(self.bpe.spellings[token])
                if token_end + self.lookahead > window_end:
                    break
                stable_ids.append(token)
                consumed = token_end
            if window_end == len(prefix):
                break
        return stable_ids, consumed


class _PieceIdCache(dict):
    """Lazily populated cache of packed ids for complete pieces.

    Frequent pieces tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(self, codec: Codec, capacity: int):
        super().__init__()
        self._codec, self._capacity = codec, capacity

    def __missing__(self, piece: bytes) -> bytes:
        bpe = self._codec.bpe
        if piece in bpe.specials:
            return _pack_ids([bpe.specials[piece]])
        if len(piece) > _MAX_CACHED_PIECE_BYTES:
            stable_ids, consumed = self._codec.stable_tokens(piece)
            return _pack_ids(stable_ids + bpe.merge(piece[consumed:]))
        for _ in range(self._capacity // 4 if len(self) >= self._capacity else 0):
            self.popitem()
        self[piece] = ids = _pack_ids(bpe.merge(piece))
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Incrementally encodes one text, fed in chunks of any size, into packed ids.

    Between calls it buffers only ``pending``, which is bounded by the lookahead plus one token
    plus the bytes of a possible partial special token.
    """

    def __init__(self, codec: Codec):
        self._codec = codec
        self.pending = ""
        # Bytes of the first pending character already emitted, as a token may end mid-character.
        self._emitted = 0

    def feed(self, text: str) -> bytes:
        """Consume a chunk of text and return the newly finalized ids."""
        pieces = self._pieces(text)
        buffered, piece = b"", b""
        while pieces and len(buffered) <= self._codec.undecided:
            piece = pieces.pop()
            buffered = piece + buffered
        stable_ids, consumed = self._codec.stable_tokens(
            piece[: max(0, len(buffered) - self._codec.undecided)]
        )

        data = (self.pending + text).encode()
        char_start = emitted_end = len(data) - len(buffered) + consumed
        while char_start and data[char_start] & 0xC0 == 0x80:
            char_start -= 1
        self.pending, self._emitted = (
            data[char_start:].decode(),
            emitted_end - char_start,
        )
        return self._ids(pieces) + _pack_ids(stable_ids)

    def finish(self, text: str = "") -> bytes:
        """Consume the final chunk and flush all remaining ids."""
        return self._ids(self._pieces(text))

    def _pieces(self, text: str) -> list[bytes]:
        return self._codec.bpe.broken(self.pending + text)[self._emitted :].split(
            BOUNDARY_MARKER
        )

    def _ids(self, pieces: list[bytes]) -> bytes:
        return b"".join(map(self._codec.piece_ids.__getitem__, pieces))


class Decoder:
    """Incrementally decodes packed ids, fed in chunks of any size, into text.

    Between calls it buffers at most three bytes of an incomplete UTF-8 character.
    """

    def __init__(self, codec: Codec):
        self._spellings = codec.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        """Consume a chunk of complete ids and return the fully decoded characters."""
        tokens = np.frombuffer(ids, "<u4", len(ids) // ID_BYTES)
        token_bytes = self._spellings.take(tokens[tokens < len(self._spellings)])
        return self._characters.decode(
            token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()
        )

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the input ended mid-character."""
        return self._characters.decode(b"", final=True)
