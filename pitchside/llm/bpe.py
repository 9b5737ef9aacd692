"""Byte-pair encoding and decoding of whole texts with a merge automaton."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchside.llm.common import append_columns
from pitchside.llm.merge_automaton import MergeAutomaton
from pitchside.llm.word_pieces import WORDS, ChunkValues


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the others, in order, for U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level vocabulary file (``tokenizers`` JSON) as an automaton.

    Token strings marked as added in the file are found in texts first, as that
    library does.  Files with a normaliser, a prefix space or added tokens that take in white
    space around them are refused.
    """

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        split, added, model = spec["pre_tokenizer"] or {}, spec["added_tokens"], spec["model"]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if not plain or spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added):
            raise ValueError(f"{file} has added tokens that depend on the text around them")
        vocab, letters = model["vocab"], _byte_letters()
        labels = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
        for token, i in vocab.items():
            if all(c in letters for c in token):
                labels[i] = bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b]) for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in added}
        for content, i in self.added.items():
            labels[i] = content.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self._specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self._chunks: ChunkValues | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_chunks": None}

    def _ids(self, text: str) -> bytes:
        ids = array("I")
        for i, part in enumerate(self._specials.split(text) if self._specials else [text]):
            if i % 2:
                ids.append(self.added[part])
            else:
                for word in WORDS.findall(part):
                    ids.extend(self.automaton.encode(word.encode()))
        return np.asarray(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self._chunks is None:
            self._chunks = ChunkValues(self._ids)
        return b"".join(self._chunks.of(text, b"".join))

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that aren't UTF-8 become U+FFFD."""
        return self.automaton.decode(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")


def encode(df: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``df`` with the token ids of ``text`` in binary column ``tokens``, as little-endian
    unsigned 32-bit integers.  Null and empty texts have no tokens.

    ``vocabulary`` is a file that the driver can read; its automaton is
    broadcast (a few MB, fixed by the vocabulary).
    """
    shared = df.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary))

    def encoder():
        bpe = shared.value
        return lambda part: [[bpe.encode(t.as_py() or "") for t in part.column(text)]]

    return append_columns(df, text, [(tokens, "binary", pa.binary())], encoder)


def decode(df: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``df`` with the text of the ids in ``tokens``, the inverse of ``encode``; null has an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary))

    def decoder():
        bpe = shared.value
        return lambda part: [[bpe.decode(t.as_py() or b"") for t in part.column(tokens)]]

    return append_columns(df, tokens, [(text, "string", pa.string())], decoder)


def encode_checked(
    df: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens", decodes: str = "decodes"
) -> DataFrame:
    """``df`` with the token ids of ``text`` as ``encode`` gives them, and whether they decode to the text again.

    Both happen in one pass, so that each task needs one worker and texts move once."""
    shared = df.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary))

    def coder():
        bpe = shared.value

        def code(part: pa.RecordBatch) -> list[list]:
            texts = [t.as_py() or "" for t in part.column(text)]
            ids = list(map(bpe.encode, texts))
            return [ids, [bpe.decode(i) == t for i, t in zip(ids, texts, strict=True)]]

        return code

    return append_columns(df, text, [(tokens, "binary", pa.binary()), (decodes, "boolean", pa.bool_())], coder)
