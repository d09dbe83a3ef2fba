"""Token ids of whole texts with a byte-level BPE vocabulary, for use inside Spark tasks.

The ids are those that the ``tokenizers`` library gives for the same vocabulary file.
They come from ``tiktoken``, which needs about a third of the time and merges in the same order,
as long as later merges have higher ids; that is checked when a file is loaded.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies of this family split a text: contractions, words, numbers and other signs, each with one
# space before it, and white space. Where white space stands in front of a word, its last character is a piece of its own.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_ANY_SPACE, _SINGLE_SPACE = r"|\s+(?!\S)|\s+", r"|\s"
_SPACE_RUN = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The characters by which vocabulary files write the 256 bytes: printable Latin-1 stands for itself."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


class TextEncoder:
    """Encodes and decodes whole texts; special tokens written out in a text get their own ids."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        special = {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("later merges must have higher ids")
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items() if number not in special}
        self.special = list(special.values())
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, number in [*ranks.items(), *((text.encode(), number) for number, text in special.items())]:
            self.token_bytes[number] = token
        # Looking ahead makes splitting slower, and only runs of white space need it.
        self.any_text = tiktoken.Encoding("any", pat_str=_SPLIT + _ANY_SPACE, mergeable_ranks=ranks, special_tokens={})
        self.single_spaced = tiktoken.Encoding("single", pat_str=_SPLIT + _SINGLE_SPACE, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return (self.any_text if _SPACE_RUN.search(text) else self.single_spaced).encode_to_numpy(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes an id, little-endian."""
        return [self.ids(text).tobytes() for text in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder, loaded once per Python process."""
    return TextEncoder(path)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
