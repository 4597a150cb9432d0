"""Find licence notices in documents by the Dice coefficient over word bigrams.

Texts and templates are normalised alike: lower case, letters and digits only.
Windows of words are compared with the templates, so a notice counts wherever
it stands, in the middle of a line too, and however it is wrapped. With sets of
a and b bigrams the coefficient is at most 2 min(a, b) / (a + b), which bounds
the windows and rules out templates that share too few bigrams with the text. A
window starts and ends with a bigram of the template that it holds only once;
any other window has a shorter one that scores no less.

A null or empty text has no notice. Of windows that overlap, the one counts that
has most bigrams in common with its template after those that only one of the
two has are taken off: a whole notice goes before a phrase inside it, and the
template of the right version before its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .license_templates import TEMPLATES
from .texts import bounded, joined, mix, utf8, word_hashes

#: Everything but ASCII letters and digits and the bytes of other letters.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


def bigrams(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def notices(line_of: np.ndarray, grams: np.ndarray, templates: Mapping[str, np.ndarray], least: float) -> list[dict]:
    """The notices of one text. ``line_of``: the line of each word; ``grams``: the text's bigrams in order."""
    # The places where each bigram stood before and stands next.
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    before, after = np.full(len(grams), -1), np.full(len(grams), len(grams))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    found = []
    for name, other in templates.items():
        need, most = max(1, int(np.ceil(least * len(other) / (2 - least) - 1e-9))), (2 - least) * len(other) / max(least, 1e-9)
        hit = np.isin(grams, other)
        hits = np.flatnonzero(hit)
        starts = hits[: max(0, len(hits) - need + 1)]
        for start in starts[hits[need - 1 :] < after[starts]]:
            size = 2 * len(other)
            while True:
                end = min(start + size, after[start])
                new = before[start:end] < start
                own = np.cumsum(new)
                if end == after[start] or own[-1] > most:
                    break
                size *= 2
            common = np.cumsum(new & hit[start:end])
            dice = 2 * common / (own + len(other))
            for i in np.flatnonzero(new & hit[start:end] & (dice >= least)):
                found.append((-int(3 * common[i] - own[i] - len(other)), -int(i), int(start), name, float(dice[i])))
    taken, chosen = np.zeros(len(line_of), bool), []
    for _, length, start, name, dice in sorted(found):
        last = start - length + 1
        if not taken[start : last + 1].any():
            taken[start : last + 1] = True
            chosen.append((start, {"license": name, "first_line": int(line_of[start]), "last_line": int(line_of[last]), "dice": dice}))
    return [x for _, x in sorted(chosen, key=lambda x: x[0])]


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8, text_col: str = "text") -> DataFrame:
    """Add ``licenses`` to every row: template, first and last line (from 0) and coefficient of each notice, in text order."""
    names = [c for c in docs.columns if c != "licenses"]
    kind = "array<struct<license: string, first_line: int, last_line: int, dice: double>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("first_line", pa.int32()), ("last_line", pa.int32()), ("dice", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {n: np.unique(bigrams(word_hashes(joined([t.encode()])[0], MARKS)[1])) for n, t in templates.items()}
        any_ = np.unique(np.concatenate([np.zeros(0, np.uint64), *known.values()]))
        holds = np.array([np.isin(any_, t) for t in known.values()])
        need = np.array([max(1, least * len(t) / (2 - least) - 1e-9) for t in known.values()])
        for batch in bounded(batches, text_col):
            data, starts = joined(utf8(batch.column(text_col)))
            at, words = word_hashes(data, MARKS)
            grams = bigrams(words) if len(words) > 1 else np.zeros(0, np.uint64)
            shared = np.isin(grams, any_)
            first = np.searchsorted(at, starts)
            breaks = np.flatnonzero(data == 10)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text in np.unique(np.searchsorted(first, np.flatnonzero(shared), "right") - 1):
                a, b = first[text], first[text + 1]
                own = grams[a : b - 1]
                likely = holds[:, np.searchsorted(any_, np.unique(own[shared[a : b - 1]]))].sum(axis=1) >= need
                if not likely.any():
                    continue
                line = np.searchsorted(breaks, at[a:b]) - np.searchsorted(breaks, starts[text])
                found[text] = notices(line, own, {n: t for (n, t), x in zip(known.items(), likely) if x}, least)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(found, arrow)], [*names, "licenses"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    return docs.select(*[f"`{c}`" for c in names]).mapInArrow(scan, f"{schema}licenses {kind}")
