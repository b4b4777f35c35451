"""Byte-pair encoding with a published tokenizer file, one word at a time.

The tokenizer drops white space and never merges across it, so the ids of a
text are those of its words in a row. Nor does it merge across the start of
punctuation behind a word, or tell capitals from small letters. Such pieces
repeat far more than texts do: texts handled together look each distinct one up
once, and the tokenizers library encodes those that a worker does not remember.
"""

from __future__ import annotations

import codecs
import os
import re

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Distinct pieces that a worker remembers, unless told otherwise.
CACHE_WORDS = 150_000
FILE_NAME = "word_bpe_49k.json"

#: Latin letters that are one code point each, so their lower case needs no context, and ASCII
#: punctuation. A run of either is one piece of the tokenizer's split.
_LETTER, _MARK = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u0148\u014A-\u017E]", "[!-/:-@\\[-`{-~]"
#: A line that is anything but letters with punctuation behind them.
_OTHER = re.compile(f"^(?!{_LETTER}*{_MARK}*$).+$", re.MULTILINE)
_MARK_BEHIND = re.compile(f"({_LETTER})({_MARK})")
_IS_MARK = np.array([bool(re.match(_MARK, chr(b))) for b in range(256)])
_IS_SPACE = np.array([bytes([b]).isspace() for b in range(256)])
_IS_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: First bytes of accents that follow their letter: some join small letters only.
_ACCENTS = b"\xcc", b"\xcd"
#: Pieces joined into one text for the tokenizers library.
JOINED_PIECES = 200


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = "".join(" " if b in b"\n " else letter for b, letter in sorted(_byte_letters().items()))


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file's text, read where the job starts and shipped to workers.

    `folder` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE_NAME), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Exact encoding and decoding of whole texts through a word cache."""

    def __init__(self, text: str, cache_words: int = CACHE_WORDS):
        self.cache_words = cache_words
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        self._last = np.array([t.endswith("</w>") for t in self.tokens])
        self._bare = Tokenizer(self.library.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._added = [t.content.lower().encode() for t in self.library.get_added_tokens_decoder().values()]
        self._pieces: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def library_ids(self, texts: list[str]) -> list[bytes]:
        """Ids from the library itself, as little-endian unsigned 32-bit integers."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts, as little-endian unsigned 32-bit integers."""
        pieces, edge = self._split(texts)
        coded = pieces.dictionary_encode()
        known = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        out = pc.binary_join(pa.LargeListArray.from_arrays(edge, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        for i, text in enumerate(texts):
            # The library looks for added tokens before it splits a text.
            if any(token in text.lower() for token in self._added):
                out[i] = self.library_ids([text.decode("utf-8")])[0]
        return out

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, cut before punctuation behind ASCII letters and digits.

        Those of text i are between positions i and i + 1 of the second array.
        """
        data = b"".join(texts)
        if not any(accent in data for accent in _ACCENTS):
            data = data.lower()
        raw = np.frombuffer(data, np.uint8)
        edge = np.cumsum([0, *map(len, texts)])
        inside = ~_IS_SPACE[raw]
        first = np.zeros(len(raw) + 1, bool)
        first[1:-1] = ~inside[:-1] | (_IS_PLAIN[raw[:-1]] & _IS_MARK[raw[1:]])
        first[edge] = True
        first = first[:-1] & inside
        # Without white space each piece ends where the next one starts.
        letters, start = raw[inside], np.flatnonzero(first[inside])
        buffers = [None, pa.py_buffer(np.append(start, len(letters))), pa.py_buffer(letters)]
        return (pa.Array.from_buffers(pa.large_binary(), len(start), buffers),
                np.searchsorted(np.flatnonzero(first), edge))

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces; those that are not remembered are encoded."""
        found, new = list(map(self._pieces.get, pieces)), []
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = ids = self._older.get(pieces[i])
                if ids is None:
                    new.append(i)
                else:
                    self._pieces[pieces[i]] = ids
        if new:
            self._learn({pieces[i] for i in new})
            for i in new:
                found[i] = self._pieces[pieces[i]]
        if len(self._pieces) > self.cache_words // 2:
            # Pieces in use return from the older half; the others go with it.
            self._older, self._pieces = self._pieces, {}
        return found

    def _learn(self, pieces: set[bytes]) -> None:
        """Encode pieces that are not known yet.

        Latin letters go to the model directly, many words at once, told apart
        by the ids that end a word. Other pieces take the library's full path.
        """
        others = _OTHER.findall(b"\n".join(pieces).decode("utf-8"))
        keys = [other.encode("utf-8") for other in others]
        self._pieces.update(zip(keys, self.library_ids(others)))
        words = list(pieces.difference(keys))
        lines = [b"\n".join(words[i:i + JOINED_PIECES]).decode("utf-8").lower() + "\n"
                 for i in range(0, len(words), JOINED_PIECES)]
        lines = [_MARK_BEHIND.sub(r"\1 \2", line).encode("utf-8") for line in lines]
        encoded = self._bare.encode_batch_fast([codecs.charmap_decode(line, "strict", _BYTE_LETTERS)[0] for line in lines],
                                               add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<u4") for x in encoded]) if encoded else np.empty(0, "<u4")
        raw = np.frombuffer(b"".join(lines), np.uint8)
        whole = raw[(raw == 10) | (raw == 32)] == 10
        data, edge = ids.tobytes(), [0, *(4 * np.flatnonzero(self._last[ids])[whole] + 4).tolist()]
        self._pieces.update(zip(words, (data[a:b] for a, b in zip(edge, edge[1:])), strict=True))

    def decode(self, ids: bytes) -> str:
        """The library's decoding: token texts joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[tuple[str, int], WordEncoder] = {}


def shared_encoder(text: str, cache_words: int = CACHE_WORDS) -> WordEncoder:
    """One encoder per worker process, tokenizer file and cache size."""
    key = text, cache_words
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(text, cache_words)
    return _encoders[key]
