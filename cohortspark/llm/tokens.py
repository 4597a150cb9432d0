"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

The vocabulary must split texts at white space, so that the ids of a text are
those of its words one after another. Words recur: each slice of texts looks up
its distinct words once, and the stems they are made of are encoded once and kept.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks that close a word; an apostrophe may belong to what follows it.
CLOSING = ",.;:!?%&*$#"
#: Stems kept per Python worker, in about 250 MB; a full store starts anew.
KEPT_STEMS = 1_000_000
#: Stems that the tokenizer gets as one text, each followed by a control character.
JOINED_STEMS = 500
STEM_END = "\x1f"
#: Text encoded at a time, in bytes: the longer, the more of its words recur.
SLICE_BYTES = 8 << 20


def _contents(strings: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Where each string starts (and the last one ends) in the buffer that holds them all."""
    _, offsets, data = strings.buffers()
    kind = np.int32 if pa.types.is_string(strings.type) else np.int64
    return np.frombuffer(offsets, kind)[strings.offset : strings.offset + len(strings) + 1], data or pa.py_buffer(b"")


def _stems_and_marks(words: pa.StringArray) -> pa.StringArray:
    """Each word as two strings, its stem and its closing marks: no token spans a letter and the mark after it.

    Lower-casing may end a letter in a combining dot, which can share a token with a mark; such words stay whole.
    """
    stems = pc.utf8_rtrim(words, CLOSING)
    last = pc.utf8_slice_codeunits(stems, -1, None).dictionary_encode()
    letter = np.array([c.lower().isalpha() for c in last.dictionary.to_pylist()], bool)[last.indices.to_numpy()]
    starts, data = _contents(words)
    bounds = np.repeat(starts, 2)[:-1]
    bounds[1::2] = np.where(letter, starts[:-1] + pc.binary_length(stems).to_numpy(), starts[1:])
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), data)


@functools.lru_cache(maxsize=2)
def encoder(path: str, kept_stems: int = KEPT_STEMS) -> Encoder:
    return Encoder(path, kept_stems)


class Encoder:
    """Encodes texts into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, kept_stems: int = KEPT_STEMS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.stems: dict[str, bytes] = {}
        self.kept_stems = kept_stems
        self.stem_end = self._plain([STEM_END])[0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, without special tokens; null counts as empty."""
        column = pc.fill_null(pa.array(texts, pa.string()), "")
        split = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        starts, data = _contents(self._words(words.dictionary).take(words.indices))
        bounds = starts[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(bounds, bounds[1:])]

    def _words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each word, looked up by stem and closing marks."""
        parts = _stems_and_marks(words).dictionary_encode()
        starts, data = _contents(pa.array(self._parts(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(starts[::2].copy()), data])

    def _parts(self, parts: list[str]) -> list[bytes]:
        fresh = [part for part in parts if part not in self.stems]
        if len(self.stems) + len(fresh) > self.kept_stems:
            self.stems, fresh = {}, parts
        self._learn(fresh)
        return [self.stems[part] for part in parts]

    def _learn(self, stems: list[str]) -> None:
        for start in range(0, len(stems), JOINED_STEMS):
            own = stems[start : start + JOINED_STEMS]
            ids = self._plain(["".join([f"{stem} {STEM_END} " for stem in own])])[0]
            ends = np.flatnonzero(ids == self.stem_end) if len(self.stem_end) == 1 else []
            if len(ends) == len(own):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                self.stems.update((stem, data[a:b]) for stem, a, b in zip(own, [0, *[end + 4 for end in ends]], ends))
            else:  # One of them holds the control character itself.
                self.stems.update((stem, x.tobytes()) for stem, x in zip(own, self._plain(own)))

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
