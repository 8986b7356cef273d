"""Token ids of whole texts under a public tokenizer's vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How byte-level BPE vocabularies of this family cut a text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
# One space between two visible characters always starts a new token there, so
# a text may be cut before it and encoded in parts.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
FRAGMENT_CHARS = 1 << 16

Encode = Callable[[str], np.ndarray]


def default_tokenizer() -> str:
    """Byte-level BPE vocabulary of 50,257 tokens in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ship_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file (a few MB) once and send it to the executors, which
    then need no copy of their own."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((os.path.splitext(path)[1], file.read()))


@lru_cache(maxsize=4)
def load_encoder(kind: str, content: bytes) -> tuple[Encode, bool]:
    """The encoder of a vocabulary file, and whether texts may be cut at SAFE_CUT.

    ``.json`` files give the ids of the tokenizers library without added begin
    or end tokens; where the file is plain byte-level BPE, tiktoken computes the
    same ids about five times faster.  ``.model`` files are read by sentencepiece.
    """
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=content)
        return lambda text: np.array(model.encode(text, num_threads=1), np.uint32), False
    if kind != ".json":
        raise ValueError(f"tokenizer files end in .json or .model, not {kind!r}")
    spec = json.loads(content)
    if _is_plain_byte_level(spec):
        return _byte_level_encoder(spec), True
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content.decode())
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, np.uint32), False


def _is_plain_byte_level(spec: dict) -> bool:
    """True if byte pairs merge in the order of their ids and special tokens match
    exactly as written."""
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    if (spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
            or not cut.get("use_regex", True) or model.get("dropout") or model.get("ignore_merges")):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
           for t in spec["added_tokens"]):
        return False
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"][left + right] for left, right in pairs]
    return all(a < b for a, b in zip(ids, ids[1:]))


def _byte_level_encoder(spec: dict) -> Encode:
    from tiktoken import Encoding
    # The file writes printable bytes as themselves and the rest from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                        special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def fragments(text: str, size: int = FRAGMENT_CHARS) -> Iterator[str]:
    """Cut a long text at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
