"""Turning texts into token ids with the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa

#: Id written after each document.
END_ID = 2
#: Byte-pair tokenizers never join a space and the letter or digit behind it to what stands
#: before the space, so a text may be encoded in the parts between such places.
_PARTS = re.compile(r"(?= \w)")
#: Nor do they join a letter to punctuation behind it, or a single line break to the word
#: behind it; by this, parts seen for the first time are cut further.
_ATOMS = re.compile(r"(?<=[a-zà-öø-ÿ])(?=[.,;:!?*#$%&])|(?<=[.,;:!?]\n)(?=[^\W\d_])")
#: Always a token of its own between two atoms; new ones are encoded together, joined by it.
_BETWEEN = " 0"
_LONGEST_KEPT, _MOST_KEPT = 40, 1_500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_encoder(path: str) -> Callable[[Iterable[str | None]], list[bytes]]:
    """A function that gives each text's ids and ``END_ID`` as little-endian unsigned 32-bit
    integers; null counts as empty.

    Ids of short parts are remembered, as the same words come again and again.  Spark uses a
    worker process for many tasks, so they are held by the process, not by the task; when
    there are too many, all are forgotten.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    held = sys.modules.setdefault("tallyflow_kept_ids", ModuleType("tallyflow_kept_ids")).__dict__
    if path not in held:
        held[path] = Tokenizer.from_file(path), {}
    tokenizer, kept = held[path]
    between = tokenizer.encode("a" + _BETWEEN, add_special_tokens=False).ids[-1]
    end = END_ID.to_bytes(4, "little")

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(atoms: list[str]) -> None:
        apart = {a for a in atoms if "0" in a or not a or a[0].isnumeric()}  # these could not be told from the joint
        plain = [a for a in atoms if a not in apart]
        kept.update((a, ids_of(a).tobytes()) for a in apart)
        if plain:
            ids = ids_of(_BETWEEN.join(plain))
            cuts = np.flatnonzero(ids == between) * 4
            data = ids.tobytes()
            kept.update(zip(plain, (data[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)]))))

    def encode(texts: Iterable[str | None]) -> list[bytes]:
        if len(kept) > _MOST_KEPT:
            kept.clear()
        split = [_PARTS.split(text) if text else [] for text in texts]
        new = {part: _ATOMS.split(part) for part in set().union(*split).difference(kept)}
        learn(list(set().union(*new.values()).difference(kept)))
        kept.update([(part, b"".join(map(kept.__getitem__, atoms))) for part, atoms in new.items() if len(atoms) > 1])
        out = [b"".join(map(kept.__getitem__, parts)) + end for parts in split]
        for long in [a for part, atoms in new.items() for a in (part, *atoms) if len(a) > _LONGEST_KEPT]:
            kept.pop(long, None)
        return out

    return encode


def encoded(texts: pa.Array, ids_of: Callable[[Iterable[str | None]], list[bytes]], together: int = 256) -> Iterator[bytes]:
    """Ids of a column of texts, encoded ``together`` texts at a time."""
    for start in range(0, len(texts), together):
        yield from ids_of(texts.slice(start, together).to_pylist())
