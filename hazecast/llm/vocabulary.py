"""Byte-pair encoding (BPE) vocabulary, loaded from a JSON file in the ``tokenizers`` library format."""

import json
import os
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hazecast.llm.merges import MergeTable

# Supported pre-tokenization patterns. Neither matches across the boundary between a word and the whitespace after it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

_LOWERCASE = {"type": "Lowercase"}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_FIRST_COMBINING_MARK = 0x300


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(unused_chars)
        for char in map(chr, range(0x100))
    ]


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with its Unicode classes expanded to the code points below U+0300 and their lowercase forms."""
    latin_chars = "".join(map(chr, range(_FIRST_COMBINING_MARK)))
    latin_chars += latin_chars.lower()
    for category in "LN":
        pattern = pattern.replace(
            rf"\p{{{category}}}",
            "".join(c for c in latin_chars if unicodedata.category(c)[0] == category),
        )
    return re.compile(pattern.replace(r"\s", r"\t-\r \x85\xa0"))


def _get_component_steps(component: dict | None, field: str) -> list[dict]:
    return component.get(field, [component]) if component else []


def _get_split_pattern(config: dict) -> str:
    """Return the tokenizer's split pattern, raising ``ValueError`` if its config uses unsupported features."""
    model, (*splits, last_step) = config["model"], _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, ["dropout", "ignore_merges"])),
        "subword prefix": not model.get("continuing_subword_prefix"),
        "normalizer": all(
            step in _NORMALIZERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        ),
        "byte mapping": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"],
        "split pattern": splits
        == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT]),
        "added tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        feature for feature, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"Unsupported in this tokenizer: {', '.join(unsupported)}")
    return WORD_PATTERN if splits else BYTE_PATTERN


class Vocabulary:
    """Tokenizer data for splitting text into words, mapping bytes to ids and applying merges. Serialized with tasks.

    Attributes:
        byte_ids, last_byte_ids: The token id of each byte within a word and at the end of a word, respectively.
        spellings: The bytes each token id decodes to. Decoded tokens are joined with ``separator``.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._latin_words = _compile_latin_pattern(_get_split_pattern(config))
        model = config["model"]
        byte_chars = _bytes_to_unicode()
        token_ids = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ]
        )
        self.byte_ids = np.array([token_ids[char] for char in byte_chars])
        self.last_byte_ids = np.array(
            [
                token_ids[char + (model.get("end_of_word_suffix") or "")]
                for char in byte_chars
            ]
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._specials = re.compile(f"({special_pattern})")
        self._not_latin = re.compile(
            f"[{chr(_FIRST_COMBINING_MARK)}-\U0010ffff]|{special_pattern}"
        )
        self._lowercase = _LOWERCASE in _get_component_steps(
            config["normalizer"], "normalizers"
        )
        self._bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._rules = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )

        token_to_bytes = self._to_bytes if config["decoder"] else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in token_ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )
        self.separator = b"" if config["decoder"] else b" "

    def _to_bytes(self, token: str) -> bytes:
        return token.translate(self._bytes).encode("latin-1")

    @cached_property
    def _unicode_rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules)

    def words(self, text: str) -> list[str]:
        """Split a text into normalised words and special tokens.

        Latin text behaves the same in all Unicode versions, so it takes a regex fast path that is ten times faster.
        Other text is normalised and split by the ``tokenizers`` library, whose Unicode tables define the format.
        """
        if not self._not_latin.search(text):
            return self._latin_words.findall(text.lower() if self._lowercase else text)
        tokenizer, words = self._unicode_rules, []
        for part in self._specials.split(text):
            if part in self.special_ids:
                words.append(part)
            else:
                normalized = (
                    tokenizer.normalizer.normalize_str(part)
                    if tokenizer.normalizer
                    else part
                )
                words += [
                    self._to_bytes(word).decode()
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words
