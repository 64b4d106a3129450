"""Token ids of whole texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Cuts where the vocabulary's own splitter always cuts too: before the one space that leads a word, after
#: a run of common letters that meets white space or ASCII signs, and round other white space. A piece
#: therefore has the same ids alone as inside its text.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Unicode's White_Space characters; Python's own class has four control characters more.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(rf" ?[{_LETTERS}]+(?=[{_SPACES}!-@\[-`{{-~]|\Z)| ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]")
#: Pieces after which a Python worker starts a new memory and keeps the last one beside it; smaller ones cost time only.
_REMEMBERED = 250_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the input) from the driver to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.seen: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text counts as empty."""
        pieces = [_PIECES.findall(t) if t else [] for t in texts]
        if len(self.seen) > _REMEMBERED:
            self.before, self.seen = self.seen, {}
        seen, before, model, others = self.seen, self.before, self.tokenizer.model, []
        for p in set().union(*pieces).difference(seen):
            if p in before:
                seen[p] = before[p]
            elif p.isascii() and p.lstrip(" ").isalpha():  # one word to the splitter too: only the model is left to apply
                seen[p] = array("I", [t.id for t in model.tokenize(p.replace(" ", "Ġ"))]).tobytes()
            else:
                others.append(p)
        for at in range(0, len(others), 5000):
            part = others[at:at + 5000]
            for p, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                seen[p] = array("I", e.ids).tobytes()
        return [np.frombuffer(b"".join(map(seen.__getitem__, ps)), "<u4") for ps in pieces]


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary, kept from one task to the next."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]
