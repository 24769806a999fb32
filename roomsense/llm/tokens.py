"""Token ids of texts under a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters outside these ranges may count as letters or blanks in one library's Unicode tables only.
_UNUSUAL = r"[^\t\n\r\x20-\x7E\x{A1}-\x{24F}]"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoders(vocabulary: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    exact = Tokenizer.from_str(vocabulary)
    exact.encode_special_tokens = True
    stated = json.loads(vocabulary)
    ids, special = stated["model"]["vocab"], {x["content"] for x in stated["added_tokens"]}
    merges = [m if isinstance(m, str) else " ".join(m) for m in stated["model"]["merges"]]
    if any(ids[m.replace(" ", "", 1)] != 256 + i for i, m in enumerate(merges)):
        return exact, None
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in ids.items() if token not in special}
    return exact, tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: pa.Array, vocabulary: str) -> Iterator[np.ndarray]:
    """The ids of each whole text, one text at a time; null is empty and special tokens in a text are ordinary text.

    ``vocabulary`` is the JSON file's content. Texts of common characters take the faster of two encoders
    that agree on them; all others take the vocabulary's own library.
    """
    exact, fast = _encoders(vocabulary)
    unusual = pc.fill_null(pc.match_substring_regex(texts, _UNUSUAL), False)
    for text, odd in zip(texts, unusual.to_pylist()):
        text = text.as_py() or ""
        if odd or fast is None:
            yield np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)
        else:
            yield np.array(fast.encode_ordinary(text), np.uint32)
