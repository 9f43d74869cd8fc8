"""Encoders of public tokenizer files, loaded once in each Python worker."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to arrays of token ids.

    ``.model`` files are read by sentencepiece and ``.json`` files by
    tokenizers, without added special tokens; special strings inside a text
    are treated as the library does by default. Plain byte-level BPE files are
    run by tiktoken, which gives the same ids several times faster.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(ids, np.uint32) for ids in pieces.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if _is_plain_byte_level(spec):
        return _byte_level(spec)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether the file describes byte-level BPE whose merges are ranked by token id and nothing more."""
    before, model, added = spec["pre_tokenizer"] or {}, spec["model"], spec["added_tokens"]
    if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
        return False
    if not before.get("use_regex", True) or model.get("ignore_merges") or any(
        a["single_word"] or a["lstrip"] or a["rstrip"] or a["normalized"] for a in added
    ):
        return False
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in joined]
    return ids == sorted(ids) and len(ids) + 256 + len(added) >= len(model["vocab"])


def _byte_level(spec: dict) -> Callable[[list[str]], list[np.ndarray]]:
    import tiktoken

    # Byte-level files write printable Latin-1 bytes as themselves and the others from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte = {chr(b): b for b in shown}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {a["content"]: a["id"] for a in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    coding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [coding.encode_to_numpy(t, allowed_special="all") for t in texts]
