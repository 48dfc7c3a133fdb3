"""Token ids of whole texts from a public tokenizer file, a column at a time.

Words repeat, so each distinct unit of a block is encoded once.  A unit is a
stretch of text that the tokenizer never joins with its neighbours; the ids of
a text are then the ids of its units in order.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from rowscore.llm.texts import IS_SPACE, Texts, binary_array, codes_of, spans

# Longer runs of text than elsewhere share more words.
ENCODE_BYTES = 4 << 20
# Encoded units kept between blocks; when there are more, those met only once are forgotten.
CACHE_UNITS = 400_000

# First bytes of characters that are certainly not white space: the other lead
# bytes (C2, E1, E2, E3) also begin Unicode spaces.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE1] = True
_SOLID[0xE4:0xF5] = True


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord(",")]] = True
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

# Byte-level vocabularies spell a printable byte as its Latin-1 character and
# the others, in order, as the characters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + n) for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class Encoder:
    """Encodes runs of texts with a ``tokenizers`` file; special tokens' names in a text are ordinary text."""

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = f.read()
        self.tokenizer = Tokenizer.from_str(spec)
        self.end_id = end_id
        self.known: dict[bytes, int] = {}  # a unit's place in sizes
        self.sizes, self.flat, self.again = np.zeros(0, np.int32), np.zeros(0, "<u4"), np.zeros(0, bool)
        parts = json.loads(spec)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        # A splitter that keeps only matches of a pattern without white space drops all of it.
        self.drops_space = steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed"
        self.lowers = any(n["type"] == "Lowercase" for n in (parts["normalizer"] or {}).get("normalizers", []))
        self.splits_before_space = parts["normalizer"] is None and steps[0]["type"] == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]

    def _units(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Units of all texts, and the index of each text's first one."""
        # Both kinds of splitter also end a word before a full stop or comma.
        stop = np.zeros(len(texts.data), dtype=bool)
        stop[1:] = _STOP[texts.data[1:]] & _LETTER[texts.data[:-1]]
        if self.drops_space:
            inside = ~IS_SPACE[texts.data]
            stop[texts.bounds[:-1][texts.bounds[:-1] < len(stop)]] = False
            starts, ends = spans(texts, inside, stop)
            data = texts.data[inside]
            return binary_array(_LOWER[data] if self.lowers else data, ends - starts), np.searchsorted(starts, texts.bounds)
        if self.splits_before_space:
            cut = np.zeros(len(texts.data) + 1, dtype=bool)
            cut[1:-2] = (texts.data[1:-1] == 0x20) & _SOLID[texts.data[2:]] if len(texts.data) > 2 else False
            cut[:-1] |= stop
            cut[texts.bounds] = True
            at = np.flatnonzero(cut)
            return binary_array(texts.data, np.diff(at)), np.searchsorted(at, texts.bounds)
        return binary_array(texts.data, np.diff(texts.bounds)), np.arange(len(texts) + 1)

    def _one_word(self, unit: bytes) -> str | None:
        """The unit as the model's vocabulary spells it, if the splitter keeps it whole and nothing normalises it."""
        if (unit[1:] if unit[:1] == b" " else unit).isalpha():
            return unit.decode().replace(" ", _BYTE_CHARS[0x20])
        text = unit.decode()
        if not text[text[:1] == " " :].isalpha():
            return None
        if self.drops_space:
            # Two capitals whose small form depends on more than the letter are left to the tokenizer.
            if not unicodedata.is_normalized("NFC", text) or "Σ" in text or "İ" in text:
                return None
            text = text.lower()
        return text.encode().decode("latin-1").translate(_BYTE_CHARS)

    def _encode(self, units: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which the units were encoded, their ids in a row, and how many each has."""
        spelled = [self._one_word(u) for u in units] if self.drops_space or self.splits_before_space else [None] * len(units)
        plain, others = [i for i, w in enumerate(spelled) if w is not None], [i for i, w in enumerate(spelled) if w is None]
        tokenize = self.tokenizer.model.tokenize  # skips the splitter, which costs more than the merges
        found = [[t.id for t in tokenize(spelled[i])] for i in plain]
        ids, sizes = self._encode_any([units[i] for i in others]) if others else (np.zeros(0, "<u4"), np.zeros(0, np.int32))
        own = np.array(list(chain.from_iterable(found)), dtype="<u4")
        return plain + others, np.concatenate([own, ids]), np.concatenate([np.array(list(map(len, found)), np.int32), sizes.astype(np.int32)])

    def _encode_any(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each has."""
        if self.special and not any(name.encode() in b"\n".join(units) for name in self.special):
            # Text on either side of a special token is encoded on its own, and
            # one long text costs far less than an answer for each unit.
            name, mark = next(iter(self.special.items()))
            self.tokenizer.encode_special_tokens = False
            found = self.tokenizer.encode_batch_fast([b"".join(u + name.encode() for u in units[i : i + 1000]).decode() for i in range(0, len(units), 1000)], add_special_tokens=False)
            ids = np.concatenate([np.array(f.ids, dtype="<u4") for f in found])
            marks = np.flatnonzero(ids == mark)
            return ids[ids != mark], np.diff(marks, prepend=-1) - 1
        self.tokenizer.encode_special_tokens = True
        found = [f.ids for f in self.tokenizer.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype="<u4"), np.array([len(ids) for ids in found], dtype=np.int64)

    def _places(self, units: list[bytes]) -> np.ndarray:
        """Where the ids of each unit stand in ``sizes``; unknown units are encoded first."""
        if len(self.known) > CACHE_UNITS:
            keep = self.again
            place = np.cumsum(keep) - 1
            self.known = {u: int(place[k]) for u, k in self.known.items() if keep[k]}
            self.flat, self.sizes = self.flat[np.repeat(keep, self.sizes)], self.sizes[keep]
            self.again = np.zeros(len(self.sizes), dtype=bool)
        get = self.known.get
        places = np.fromiter((get(u, -1) for u in units), np.int32, len(units))
        new = np.flatnonzero(places < 0)
        self.again[places[places >= 0]] = True
        if len(new):
            fresh = [units[i] for i in new]
            order, ids, sizes = self._encode(fresh)
            place = np.empty(len(fresh), dtype=np.int32)
            place[order] = np.arange(len(self.sizes), len(self.sizes) + len(fresh))
            places[new] = place
            self.known.update(zip(fresh, place.tolist()))
            self.flat, self.sizes = np.concatenate([self.flat, ids]), np.concatenate([self.sizes, sizes])
            self.again = np.concatenate([self.again, np.zeros(len(new), dtype=bool)])
        return places

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the position of each text's first id."""
        units, first = self._units(texts)
        codes, distinct = codes_of(units)
        places = self._places(distinct.to_pylist())
        sizes, flat = np.append(self.sizes, np.int32(1)), np.append(self.flat, np.uint32(self.end_id))
        codes = np.insert(places[codes], first[1:], len(sizes) - 1)
        lengths = sizes[codes]
        ends = np.cumsum(lengths, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        # The ids of each unit follow each other in flat: jump to its first one, then step by one.
        kind = np.int32 if total + len(flat) < 1 << 31 else np.int64
        jump = (np.cumsum(sizes, dtype=kind) - sizes)[codes] - (ends - lengths).astype(kind)
        ids = flat[np.arange(total, dtype=kind) + np.repeat(jump, lengths)]
        return ids, np.concatenate([[0], ends])[first + np.arange(len(first))]


@lru_cache(maxsize=1)
def loaded(path: str, end_id: int) -> Encoder:
    """One encoder per worker process, so that words met by one task are known to the next."""
    return Encoder(path, end_id)
