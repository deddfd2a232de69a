"""Token ids of texts, exactly as a tokenizer file's own library gives them.

``tokenizers`` reads ``.json`` files and ``sentencepiece`` reads ``.model``
files. A plain byte-level BPE is run by ``tiktoken`` from the same vocabulary,
which gives the same ids several times faster; texts with special tokens or
with characters whose class may differ between Unicode versions still go
through the file's library.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Environment variable that names the folder of tokenizer files.
TOKENIZER_DIR = "TOKENIZER_DIR"

# The split pattern of the byte-level pre-tokenizer, as published with the vocabulary.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside the blocks whose classes are the same in every Unicode version the libraries may carry.
UNSETTLED = re.compile("[^\x00-\x1b\x20-\x84\x86-ɏЀ-҂Ҋ-ӿ‐-‧€"
                       "ぁ-ゖァ-ヺ一-龥]")

#: The fast encoder's pattern fails on runs of white space of some hundred thousand characters.
LONGEST_GAP = 100_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def load_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The tokenizer file's content (a few megabytes), for ``Encoder`` on the executors."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head()["content"])
    with open(path, "rb") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Byte strings by id if the file is a plain byte-level BPE whose ids follow its merges, else None."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or spec.get("normalizer") or model.get("dropout")
            or model.get("ignore_merges")):
        return None
    letters, vocab = _byte_letters(), model["vocab"]
    joined = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if joined != sorted(joined):
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in added}


class Encoder:
    """Encodes texts without added begin, end or padding tokens and without truncation."""

    def __init__(self, content: bytes):
        self.special: list[str] = []
        self.fast = self.pieces = None
        self.content = content
        if content[:1] != b"{":
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            return
        spec = json.loads(content)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.ranks = _byte_ranks(spec)
        if self.ranks:
            self.fast = tiktoken.Encoding("same", pat_str=BYTE_LEVEL, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def library(self) -> Tokenizer:
        """The file's own library, loaded when the first text needs it."""
        library = Tokenizer.from_str(self.content.decode())
        library.no_truncation()
        library.no_padding()
        return library

    def is_plain(self, text: str) -> bool:
        """Whether the fast encoder gives the library's ids for this text."""
        return (self.fast is not None and not any(s in text for s in self.special)
                and not UNSETTLED.search(text)
                and not (len(text) > LONGEST_GAP and any(len(gap) > LONGEST_GAP for gap in re.findall(r"\s{2,}", text))))

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids (uint32)."""
        if self.is_plain(text):
            return np.array(self.fast.encode_ordinary(text), np.uint32)
        return self.by_library(text)

    def by_library(self, text: str) -> np.ndarray:
        if self.pieces:
            return np.array(self.pieces.encode(text, num_threads=1), np.uint32)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
