"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file and compute the lookahead its merges require."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import count, repeat

_NO_MERGE = 1 << 62

# The two common pre-tokenizer patterns: one keeps a word's leading space, the other drops all whitespace.
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNSPACED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# In token strings, visible Latin-1 bytes map to themselves and all other bytes to code points starting at U+0100.
_PLACEHOLDER_CODE_POINTS = count(256)
_BYTE_TO_CHAR = [
    chr(
        byte
        if byte > 32 and chr(byte).isprintable()
        else next(_PLACEHOLDER_CODE_POINTS)
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}


@dataclass(frozen=True)
class Vocabulary:
    """Settings and lookup tables for encoding and decoding. Merges are indexed by rank, and token strings by id."""

    word_pattern: str
    composes: bool
    lowers: bool
    special_ids: dict[str, int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    word_end: str
    spellings: list[str]
    has_decoder: bool

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Parse the contents of a ``tokenizer.json``, rejecting unsupported settings that would affect tokenization."""
        config = json.loads(text)
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        pattern = _word_pattern(config.get("pre_tokenizer"))
        steps = _get_stage_steps(config.get("normalizer"), "normalizers")
        normalizers = [
            step["type"]
            for step in steps
            if step != _COLLAPSE_SPACES or pattern != _UNSPACED_WORD_PATTERN
        ]
        _require_supported(
            normalizers in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]),
            "normalizer",
        )
        _require_supported(
            (config.get("decoder") or {"type": "ByteLevel"})["type"] == "ByteLevel",
            "decoder",
        )
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if normalizers else []),
        )
        _require_supported(
            not any(token.get(flag) for token in added_tokens for flag in flags),
            "kind of added token",
        )

        token_to_id = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        return cls(
            word_pattern=pattern,
            composes="NFC" in normalizers,
            lowers="Lowercase" in normalizers,
            special_ids=special_ids,
            byte_ids=[token_to_id[char] for char in _BYTE_TO_CHAR],
            last_byte_ids=[token_to_id[char + word_end] for char in _BYTE_TO_CHAR],
            ranks={
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[token_to_id[left + right] for left, right in merges],
            word_end=word_end,
            spellings=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            has_decoder=bool(config.get("decoder")),
        )

    def merge(self, word: bytes, complete: bool) -> list[int]:
        """Tokenize a word or word prefix by repeatedly merging the lowest-ranked pair, leftmost first."""
        tokens = [self.byte_ids[byte] for byte in word]
        if complete:
            tokens[-1] = self.last_byte_ids[word[-1]]
        get_rank = self.ranks.get
        merged_ids = self.merged_ids
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        # Append a sentinel that never merges. It follows the last token and, through index -1, precedes the first.
        tokens.append(-1)
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = token = merged_ids[rank]
            ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
            ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
        return tokens[:-1]

    def lookahead(self) -> int:
        """Return the number of bytes that must follow a token before further input can no longer change it.

        New input affects earlier tokens only through a chain of merges of increasing rank, each of which can change one
        more token to the left. ``chain_lengths`` holds the length in bytes of the longest such chain starting with each
        token. One byte is added because the last byte seen may turn out to end the word. (See also Berglund and van der
        Merwe, "Formalizing BPE tokenization", 2023.)
        """
        chain_lengths = [0] * len(self.spellings)
        used_ids = set()
        for (left, right), rank in sorted(
            self.ranks.items(), key=lambda merge: merge[1]
        ):
            merged_id = self.merged_ids[rank]
            distance = chain_lengths[right] + len(self.spellings[left])
            _require_supported(
                merged_id not in used_ids,
                "order of merges, which uses a token before making it,",
            )
            used_ids.update((left, right))
            chain_lengths[left] = max(chain_lengths[left], distance)
            chain_lengths[merged_id] = max(
                chain_lengths[merged_id], chain_lengths[left]
            )
        return max(chain_lengths) + 1

    def token_bytes(self, readable: bool) -> list[bytes]:
        """Return the bytes for each token id: its raw token string, or the bytes it represents if ``readable``."""
        special_ids = set(self.special_ids.values())

        def decode_token(token_id: int, token: str) -> bytes:
            if not readable or token_id in special_ids:
                return token.encode()
            stem = token.removesuffix(self.word_end)
            return bytes(map(_CHAR_TO_BYTE.__getitem__, stem)) + b" " * (stem != token)

        return [
            decode_token(token_id, token)
            for token_id, token in enumerate(self.spellings)
        ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _word_pattern(pre_tokenizer: dict | None) -> str:
    *split_steps, last_step = _get_stage_steps(pre_tokenizer, "pretokenizers") or [{}]
    _require_supported(
        last_step.get("type") == "ByteLevel" and not last_step.get("add_prefix_space"),
        "pre-tokenizer",
    )
    use_regex = last_step.get("use_regex", True)
    unspaced_split = {
        "type": "Split",
        "pattern": {"Regex": _UNSPACED_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    _require_supported(
        split_steps == ([] if use_regex else [unspaced_split]), "pre-tokenizer"
    )
    return _SPACED_WORD_PATTERN if use_regex else _UNSPACED_WORD_PATTERN


def _require_supported(condition: bool, setting: str) -> None:
    if not condition:
        raise ValueError(f"this tokenizer's {setting} is not supported")
