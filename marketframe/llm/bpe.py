"""Byte-pair encoding and decoding of whole texts, split at certain boundaries.

A merge can only join two bytes that stand next to each other inside some
vocabulary token. Where two neighbouring bytes of a text do so in no token, no
merge ever crosses, and the text can be cut there. The fragments are encoded
independently, each distinct one once, and their ids are concatenated. The
result equals encoding the whole text at once.

Token ids are kept as packed little-endian unsigned 32-bit integers, the form
in which training jobs store them: a slice of ids is a slice of bytes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Distinct fragments remembered per Python process, about 200 bytes each.
REMEMBERED_FRAGMENTS = 300_000

# White space beyond ASCII: a cut after one of these could change how a run of spaces is split.
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")
# One word of Latin letters, with or without a leading space, always stays in one piece.
_ONE_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class Remembered(dict):
    """Ids of the fragments met so far; starts anew when full."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= REMEMBERED_FRAGMENTS:
            self.clear()
        ids = self[fragment] = self.encode(fragment)
        return ids


class Codec:
    """A byte-level BPE vocabulary that encodes fragments between certain cuts."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.alphabet = byte_alphabet()
        to_byte = {char: byte for byte, char in enumerate(self.alphabet)}
        special = {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
        tokens = {i: bytes(map(to_byte.__getitem__, t)) for t, i in parsed["model"]["vocab"].items() if i not in special}
        tokens |= special
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.cuts, self.cuts_after_ascii = self._certain_cuts()
        self.known = Remembered(self.encode_fragment)

    def _certain_cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether two neighbouring bytes are a certain cut, by first byte * 256 + second byte.

        Left out although no token spans them: cuts inside a character, cuts
        after white space (how a run of it splits depends on what follows),
        and cuts before an apostrophe (which may begin a contraction).
        """
        cut = np.ones((256, 256), bool)
        for token in self.token_bytes:
            pair = np.frombuffer(token, np.uint8)
            cut[pair[:-1], pair[1:]] = False
        cut[:, 0x80:0xC0] = False
        cut[list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f"), :] = False
        cut[:, ord("'")] = False
        after_ascii = cut.copy()
        after_ascii[0x80:, :] = False
        return cut.ravel(), after_ascii.ravel()

    def fragments(self, text: str) -> list[bytes]:
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        cuts = self.cuts_after_ascii if _WIDE_SPACE.search(text) else self.cuts
        at = (np.flatnonzero(cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]) + 1).tolist()
        return [raw[i:j] for i, j in zip([0, *at], [*at, len(raw)])]

    def encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if _ONE_WORD.fullmatch(text):
            ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.alphabet.__getitem__, fragment)))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null or empty text has none."""
        return b"".join(map(self.known.__getitem__, self.fragments(text))) if text else b""

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids, special tokens included; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode(errors="replace")


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    return Codec(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read where the job is planned and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> Callable[[Column | str], Column]:
    """A column function from texts to packed ids. Null and empty texts give empty ids."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(definition).encode)

    return encode


def decoder(definition: str) -> Callable[[Column | str], Column]:
    """A column function from packed ids back to texts."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(codec(definition).decode)

    return decode


def token_count(ids: Column | str) -> Column:
    """Number of ids in a packed column."""
    return F.shiftright(F.octet_length(ids), 2)
