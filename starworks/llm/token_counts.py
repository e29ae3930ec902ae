"""Exact token counts from a finite-state form of the tokenizer, without materializing tokens.

Two deterministic transducers run in cascade. The first marks pre-token boundaries. The second reads
bytes and boundary markers; its state is the suffix of the current pre-token whose tokens are not
final yet, and each transition outputs the number of tokens that it finalizes.

Text is split into fixed-size chunks, which step through the transition table in parallel. This
gives each chunk a map from entry state to exit state and token count, and a parallel prefix scan
composes the maps. No chunk waits for its predecessor, so one long text is as fast as many short
ones.
"""

from functools import cached_property
from itertools import count
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starworks.llm.blocks import map_documents
from starworks.llm.byte_bpe import BOUNDARY_MARKER, ByteBpe
from starworks.llm.words import lengths_to_offsets

_START_STATE = 0
# A table entry packs the next state with count + 1 in the low bits. Zero means not compiled yet.
_COUNT_BITS = 10
# Number of preceding bytes read to predict a chunk's entry state.
_LOOKBACK = 16
# On typical text, all mispredicted entry states are corrected within this many attempts.
_SINGLE_ATTEMPTS = 2
# A state map key packs the chunk index with the entry state in the low bits.
_STATE_BITS = 32


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return each row's ``n_bytes`` of UTF-8 and ``n_tokens`` under a byte-level BPE vocabulary.

    Counts match the tokenizers library without added special tokens, truncation or padding. A
    special token inside a text counts as one. Null and empty texts count as 0, and duplicate rows
    are counted separately.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(ByteBpe(vocabulary_path))
    )

    def count_batch(texts: pa.Array) -> dict:
        n_tokens = counter.value.count(texts.to_pylist())
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    return map_documents(docs, count_batch, "n_bytes long, n_tokens long")


class CountingTransducer:
    """Finite-state transducer from bytes and boundary markers to token counts.

    A corpus visits a tiny fraction of the states, so transitions are compiled lazily. They are
    sparse, so the table has two levels: a symbol's high nibble selects a row (or the empty row 0),
    and its low nibble selects the entry.
    """

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._unfinished = {
            token[:end] for token in bpe.spellings for end in range(len(token))
        }
        self.restart(b"")

    def restart(self, pending: bytes) -> int:
        """Clear the transition table and return the new state ID for the pending bytes."""
        self.pending, self._numbers = [b""], {b"": _START_STATE}
        self._rows, self._entries = np.zeros((2, 16), np.int32)
        self._row_count = 1
        return self._state(pending)

    def _state(self, pending: bytes) -> int:
        state_id = self._numbers.setdefault(pending, len(self.pending))
        if state_id == len(self.pending):
            self.pending.append(pending)
            self._rows = _ensure_capacity(self._rows, state_id)
        return state_id

    def _compile(self, state: int, symbol: int) -> None:
        next_state, n_emitted = self._transition(state, bytes([symbol]))
        if not self._rows[state << 4 | symbol >> 4]:
            self._rows[state << 4 | symbol >> 4] = self._row_count
            self._entries = _ensure_capacity(self._entries, self._row_count)
            self._row_count += 1
        row = int(self._rows[state << 4 | symbol >> 4])
        self._entries[row << 4 | symbol & 15] = (
            next_state << _COUNT_BITS | n_emitted + 1
        )

    def _transition(self, state: int, symbol: bytes) -> tuple[int, int]:
        text = self.pending[state]
        if symbol == BOUNDARY_MARKER:
            return _START_STATE, len(self._bpe.merge(text))
        # The token covering the next byte starts at one of these offsets, preceded by the tokens
        # of the text up to that offset. The prefix common to all candidates is final.
        text += symbol
        starts = [i for i in range(len(text) + 1) if text[i:] in self._unfinished]
        finalized = (
            commonprefix([self._bpe.merge(text[:i]) for i in starts])
            if starts[0]
            else []
        )
        n_consumed = sum(len(self._bpe.spellings[token]) for token in finalized)
        return self._state(text[n_consumed:]), len(finalized)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its entry state; return exit states and token counts."""
        counts = np.full(len(states), -chunks.shape[1], np.int32)
        for symbols in np.ascontiguousarray(chunks.T):
            entries = self._look_up(states, symbols)
            if not entries.all():
                misses = np.flatnonzero(entries == 0)
                for key in set(
                    zip(states[misses].tolist(), symbols[misses].tolist(), strict=True)
                ):
                    self._compile(*key)
                entries[misses] = self._look_up(states[misses], symbols[misses])
            states = entries >> _COUNT_BITS
            counts += entries & (1 << _COUNT_BITS) - 1
        return states, counts

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._entries.take(
            self._rows.take(states << 4 | symbols >> 4) << 4 | symbols & 15
        )


def _ensure_capacity(table: np.ndarray, row: int) -> np.ndarray:
    """Double the size of a table of 16-entry rows if ``row`` is out of bounds."""
    return table if row << 4 < len(table) else np.pad(table, (0, len(table)))


class TokenCounter:
    """Counts tokens for a batch of texts, processing ``lanes`` chunks at a time.

    The transition table uses about 300 bytes per state and is reset when it exceeds ``max_states``.
    """

    def __init__(
        self,
        bpe: ByteBpe,
        chunk_bytes: int = 64,
        lanes: int = 4096,
        max_states: int = 1 << 18,
    ):
        self._bpe, self._chunk_bytes = bpe, chunk_bytes
        self._lanes, self._max_states = lanes, max_states

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._bpe)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        streams = [self._symbols(text) for text in texts]
        chunks = np.frombuffer(b"".join(streams), np.uint8).reshape(
            -1, self._chunk_bytes
        )
        prefix_sums = np.zeros(len(chunks) + 1, np.int64)
        state = _START_STATE
        for start in range(0, len(chunks), self._lanes):
            if len(self._transducer.pending) > self._max_states:
                state = self._transducer.restart(self._transducer.pending[state])
            counts, state = self._scan(chunks[start : start + self._lanes], state)
            prefix_sums[start : start + len(counts)] = prefix_sums[start] + counts
        chunk_offsets = lengths_to_offsets(
            [len(stream) // self._chunk_bytes for stream in streams]
        )
        return np.diff(prefix_sums[chunk_offsets])

    def _symbols(self, text: str) -> bytes:
        """Return the text's bytes and boundary markers, padded to a multiple of the chunk size.

        Each special token is replaced by a single placeholder byte.
        """
        symbols = self._bpe.broken(text)
        for special in sorted(self._bpe.specials, key=len, reverse=True):
            symbols = symbols.replace(special, b"\0")
        return symbols + BOUNDARY_MARKER * (
            self._chunk_bytes - len(symbols) % self._chunk_bytes
        )

    def _scan(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Return the cumulative token count at every chunk boundary, and the final state."""
        entries, exits, counts = self._state_maps(chunks, state)
        # Append an end sentinel that maps to itself.
        jumps = np.append(np.searchsorted(entries, exits), len(entries))
        counts = np.append(counts, 0)
        path = np.searchsorted(entries, [state])
        totals = np.zeros(1, np.int64)
        while len(path) <= len(chunks):
            path, totals = np.append(path, jumps[path]), np.append(
                totals, totals + counts[path]
            )
            jumps, counts = jumps[jumps], counts + counts[jumps]
        return totals[: len(chunks) + 1], int(exits[path[len(chunks) - 1]]) % (
            1 << _STATE_BITS
        )

    def _state_maps(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, ...]:
        """Return the state maps of all chunks as sorted entry keys, exit keys and token counts.

        A map needs only its chunk's reachable entry states. It starts with the predicted state,
        then adds the previous chunk's exit states until none are missing.
        """
        guesses, _ = self._transducer.run(
            np.full(len(chunks), _START_STATE), chunks[:, -_LOOKBACK:]
        )
        missing = np.arange(len(chunks)) << _STATE_BITS | np.append(state, guesses[:-1])
        maps = np.empty((3, 0), np.int64)
        for attempt in count():
            chunk_ids, states = np.divmod(missing, 1 << _STATE_BITS)
            states, counts = self._transducer.run(states, chunks[chunk_ids])
            exits = chunk_ids + 1 << _STATE_BITS | states
            maps = np.hstack([maps, [missing, exits, counts]])
            required = exits[chunk_ids + 1 < len(chunks)]
            missing = np.unique(required[~np.isin(required, maps[0])])
            if not len(missing):
                return tuple(maps[:, np.argsort(maps[0])])
            if attempt >= _SINGLE_ATTEMPTS:
                missing = np.setdiff1d(
                    _propagate_to_equal_chunks(missing, chunks), maps[0]
                )


def _propagate_to_equal_chunks(entries: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Copy entry states to all identical chunks, so periodic text converges in few attempts."""
    group_ids = np.unique(
        chunks.view(f"V{chunks.shape[1]}").ravel(), return_inverse=True
    )[1]
    chunk_ids, states = np.divmod(entries, 1 << _STATE_BITS)
    pairs = set(zip(group_ids[chunk_ids], states, strict=True))
    return np.hstack(
        [
            np.flatnonzero(group_ids == gid) << _STATE_BITS | state
            for gid, state in pairs
        ]
    )
