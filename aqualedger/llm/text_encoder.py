"""Token ids of whole texts with the byte-level BPE tokenizers of the tokenizers library, at a fraction of its time.

Such a tokenizer splits text into parts and merges bytes only inside them, so the
ids of a text are those of its pieces between spaces, in order. Each distinct piece
of many texts is encoded once, with tiktoken, whose merges follow the order of the
ids. Texts with special tokens or control characters, and tokenizers with other
settings, are left to the library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

BYTES_AT_ONCE = 16_000_000
ENDINGS = r"'s|'t|'re|'ve|'m|'ll|'d"
"""English endings that the public byte-level vocabularies split off."""
SPACED = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
"""Keeps white space: a space belongs to the word after it."""
SPACED_PART = regex.compile(ENDINGS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN_PART = regex.compile(ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": PLAIN_PART.pattern}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
LOWERED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_END = "</w>"
END, BETWEEN = "\0", "\1"
"""Characters that end a part and stand between pieces; texts that hold them are left to the library."""


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: its own code if printable, else the letters from U+0100 on in turn."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(0x100 + place): byte for place, byte in enumerate(others)}


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        special = [token["content"] for token in settings["added_tokens"]]
        self.odd = "|".join([f"[{END}{BETWEEN}\x1c-\x1f]", *map(re.escape, special)])
        model, kind = settings["model"], (settings["normalizer"], settings["pre_tokenizer"], settings["model"].get("end_of_word_suffix"))
        merged = [model["vocab"]["".join(pair)] for pair in model.get("merges", ())]
        self.quick = kind in ((None, SPACED, None), (LOWERED, PLAIN, WORD_END)) and merged == sorted(merged)
        if self.quick:
            self.spaced = kind[1] == SPACED
            letters = _byte_letters()
            # A word's end is one more byte, which the merges join to the letter before it first.
            ranks = {bytes(map(letters.get, token.removesuffix(WORD_END))) + END.encode() * token.endswith(WORD_END): number
                     for token, number in model["vocab"].items() if token not in special}
            self.between = ranks[BETWEEN.encode() if self.spaced else (BETWEEN + END).encode()]
            self.merges = tiktoken.Encoding(
                "parts", pat_str=f"[^{END}]+" if self.spaced else f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null one has none."""
        texts = pc.fill_null(texts, "")
        taken = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(taken)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield from self._encode(texts.slice(start, end - start))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        left = pc.match_substring_regex(texts, self.odd) if self.quick else pa.array([True] * len(texts))
        if pc.any(left).as_py():
            whole = iter(self.tokenizer.encode_batch(texts.filter(left).to_pylist(), add_special_tokens=False))
            texts = pc.if_else(left, "", texts)
        if self.quick:
            lists = self._pieces(texts)
            pieces = lists.flatten().dictionary_encode()
            distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary), BETWEEN)[0].as_py()
            ids, ends = self._distinct_ids(distinct)
            starts, places = np.append(0, ends[:-1] + 1), pieces.indices.to_numpy()
            sizes = (ends - starts)[places]
            after = np.cumsum(sizes)
            found = ids[np.repeat(starts[places] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
            bounds = np.append(0, after)[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
        else:
            found, bounds = np.zeros(0, np.uint32), [0] * (len(texts) + 1)
        for is_left, start, end in zip(left.to_pylist(), bounds, bounds[1:]):
            yield np.array(next(whole).ids, np.uint32) if is_left else found[start:end]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pieces of each text that have their ids whatever stands around them."""
        if not self.spaced:
            return pc.ascii_split_whitespace(texts)
        # White space in a row stays together, but for a last space before a word.
        rows = pc.match_substring_regex(texts, r" (?:[\s\x0B\x{85}\p{Z}]|$)")
        marked = pc.replace_substring(texts, " ", BETWEEN + " ")
        if pc.any(rows).as_py():
            marked = pc.replace_with_mask(marked, rows, pa.array(
                [re.sub(r" (?=\S)", BETWEEN + " ", text) for text in texts.filter(rows).to_pylist()], pa.string()))
        return pc.split_pattern(marked, BETWEEN)

    def _distinct_ids(self, pieces: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, which ``BETWEEN`` separates, with one more id after each piece, and where these stand."""
        if self.spaced:
            parts = [piece if piece[:1] == " " and piece[1:].isalpha() else END.join(SPACED_PART.findall(piece)) for piece in pieces.split(BETWEEN)]
        else:
            # The library lowers letters one by one, so a final sigma is like any other.
            lowered = unicodedata.normalize("NFC", pieces).replace("Σ", "σ").lower().split(BETWEEN)
            parts = [piece if piece.isalpha() else END.join(PLAIN_PART.findall(piece)) for piece in lowered]
        ids = self.merges.encode_to_numpy((END + BETWEEN + END).join([*parts, ""]), disallowed_special=())
        return ids, np.flatnonzero(ids == self.between)


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task."""
    return TextEncoder(tokenizer_file)
