"""Token ids of texts under a vocabulary of lower-cased words in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from tokenizers import Tokenizer

from roomsense.llm.tokens import byte_symbols

#: The normalizers and the split pattern of vocabularies whose words can be encoded one by one.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDS = regex.compile(PATTERN)

#: Characters outside these ranges may be lower-cased, composed or split differently by other Unicode tables.
_UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7E\xA1-ɏ]")

#: Stretches of text kept with their ids in each Python worker; a full store starts over.
KEPT, LONGEST = 500_000, 64


#: The letter that stands for each byte in the vocabulary.
_LETTERS = {byte: letter for letter, byte in byte_symbols().items()}


class _Stretches(dict):
    """The ids of stretches between blanks, each encoded once, word by word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.pieces = tokenizer.model.tokenize

    def __missing__(self, stretch: str) -> bytes:
        ids: list[int] = []
        for word in _WORDS.findall(stretch):
            ids += [x.id for x in self.pieces(word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS))]
        found = pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= LONGEST:
            self[stretch] = found
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> tuple[Tokenizer, _Stretches | None]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    stated = json.loads(vocabulary)
    steps = [x["type"] for x in (stated["normalizer"] or {}).get("normalizers", [])]
    splits = [x.get("pattern", {}).get("Regex") for x in (stated["pre_tokenizer"] or {}).get("pretokenizers", [])]
    by_word = steps == NORMALIZERS and splits == [PATTERN, None]
    return tokenizer, _Stretches(tokenizer) if by_word else None


def word_token_ids(texts: Iterable[str | None], vocabulary: str) -> Iterator[bytes]:
    """The ids of each whole text as little-endian 32-bit numbers; null is empty, and special tokens in a text are ordinary text.

    ``vocabulary`` is the JSON file's content. Blanks separate words and have no ids of their own, so texts of
    common characters are put together from stretches already encoded; all others are encoded whole.
    """
    tokenizer, known = _encoder(vocabulary)
    for text in texts:
        if known is None or _UNUSUAL.search(text or ""):
            yield np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
        else:
            yield b"".join(map(known.__getitem__, (text or "").lower().split()))
            if len(known) > KEPT:
                known.clear()
