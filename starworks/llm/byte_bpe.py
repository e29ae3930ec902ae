"""Byte-level BPE vocabulary in the tokenizers library's JSON format.

The tokenizer extracts special tokens, pre-tokenizes the rest into pieces (a contraction, or a run
of letters, digits, whitespace or other characters) and merges the bytes of each piece by rank.
"""

import json
import re
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Delimiter between pieces. This byte never occurs in valid UTF-8.
BOUNDARY_MARKER = b"\xff"

_LETTER, _DIGIT, _SPACE, _OTHER = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that vocabulary files store unchanged; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """Tokens, merges and special tokens loaded from a vocabulary file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocab.items()
        }

        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            id_: token for token, id_ in (*token_to_id.items(), *self.specials.items())
        }
        self.spellings = [
            id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)
        ]
        self.byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]

        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }
        sorted_specials = sorted(self.specials, key=len, reverse=True)
        special_pattern = "|".join(
            re.escape(special.decode()) for special in sorted_specials
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._kinds = _classify_code_points()
        self._require_ordered_merges(path)

    def _require_ordered_merges(self, path: str) -> None:
        known_ids = set(self.byte_ids)
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    f"{path}: each merge must make a new token from earlier ones."
                )
            known_ids.add(merged)

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids."""
        get_rank = self._ranks.get
        no_merge_rank = len(self.merges)
        tokens = [self.byte_ids[byte] for byte in piece]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) < no_merge_rank:
            i = ranks.index(rank)
            tokens[i] = merged = self.merges[rank][2]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], merged), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((merged, tokens[i + 1]), no_merge_rank)
        return tokens

    def broken(self, text: str) -> bytes:
        """Pre-tokenize text into ``BOUNDARY_MARKER``-delimited bytes; special tokens stay intact."""
        parts = enumerate(self._special.split(text))
        return BOUNDARY_MARKER.join(
            part.encode() if i % 2 else self._broken_plain(part)
            for i, part in parts
            if part
        )

    def _broken_plain(self, text: str) -> bytes:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        is_space = char_classes == _SPACE
        # A piece starts where the character class changes, but a space attaches to what follows it,
        # and the last whitespace character before a word is split from the rest of its run.
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_space[:-1] & ~is_space[1:]
        for contraction in _CONTRACTION.finditer(text):
            if is_start[contraction.start()]:
                is_start[contraction.start() + 1], is_start[contraction.end()] = (
                    False,
                    True,
                )

        data = np.frombuffer(text.encode(), np.uint8)
        boundaries = np.flatnonzero(is_start[:-1])[1:]
        if len(data) > len(code_points):
            boundaries = np.flatnonzero((data & 0xC0) != 0x80)[boundaries]
        is_text = np.ones(len(data) + len(boundaries), bool)
        is_text[boundaries + np.arange(len(boundaries))] = False
        delimited = np.full(len(is_text), BOUNDARY_MARKER[0], np.uint8)
        delimited[is_text] = data
        return delimited.tobytes()


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        model.get("type", "BPE"),
    )
    if settings != ("ByteLevel", True, "BPE") or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


@cache
def _classify_code_points() -> np.ndarray:
    """Classify every code point by probing the tokenizers library, to match its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # Letters and digits occur only in the first four Unicode planes, excluding surrogates.
    for range_start, range_end in (0x21, 0xD800), *pairwise(
        range(0xE000, 0x40001, 0x2000)
    ):
        chars = "".join(map(chr, range(range_start, range_end)))
        for _, (start, stop) in pre_tokenize(chars):
            for char_class, probe in (_LETTER, "a"), (_DIGIT, "0"), (_SPACE, "\n"):
                if len(pre_tokenize(probe + chars[start])) == 1:
                    char_classes[range_start + start : range_start + stop] = char_class
    char_classes[list(b" \t\n\v\f\r")] = _SPACE
    return char_classes
