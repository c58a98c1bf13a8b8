"""Byte-level BPE vocabularies, loaded from public tokenizer files."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import tiktoken

# Default pre-tokenization regex for byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a pre-token of about a million characters.
_MAX_COMPILED_TEXT_LENGTH = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token ID, which is also the token's merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Read a `tokenizers` JSON file. Special tokens are treated as ordinary text."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            tokenizer["normalizer"]
            or not is_plain
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        ids = model["vocab"]
        if merged_tokens != sorted(merged_tokens, key=ids.get):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")

        # The file encodes visible Latin-1 bytes as themselves and maps the rest to U+0100 onward.
        printable = [code for code in range(33, 256) if chr(code).isprintable()]
        non_printable = sorted(set(range(256)) - set(printable))
        byte_map = {code: code for code in printable} | dict(
            enumerate(non_printable, 256)
        )
        tokens = [*map(chr, byte_map), *merged_tokens]
        return cls(
            {
                token.translate(byte_map).encode("latin-1"): ids[token]
                for token in tokens
            }
        )

    def token_bytes(self) -> list[bytes | None]:
        """Return the token bytes indexed by ID, with None for unused IDs."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap of candidate merges keeps this O(n log n) in the word length.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(word[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]

    def text_encoder(self) -> Callable[[str], np.ndarray]:
        """Build a function that encodes text as token IDs. Build it once per task."""
        encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            if len(text) <= _MAX_COMPILED_TEXT_LENGTH:
                return encoding.encode_to_numpy(text, disallowed_special=())
            words = (match[0].encode() for match in regex.finditer(self.pattern, text))
            return np.fromiter(
                chain.from_iterable(map(cache(self.encode_word), words)), np.uint32
            )

        return encode
