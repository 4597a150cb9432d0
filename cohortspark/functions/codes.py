"""Code-set predicates: ICD pattern sets, drug-name terms and concept lists.

Every function here returns a Spark ``Column`` built from literals, so the
match runs inside whole-stage codegen and never needs a UDF or a join.

SQL ``LIKE`` patterns are split by shape before they become expressions:

* a pattern without wildcards is an exact code and goes into one hashed
  ``IN`` set;
* a pattern whose only wildcard is a trailing ``%`` is a prefix; prefixes of
  the same length share one ``substring(value, 1, n) IN (...)`` lookup;
* anything else stays a real ``LIKE``.

So a code set of hundreds of patterns costs a handful of hash lookups per
row instead of hundreds of string scans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ICD9 = "ICD9CM"
ICD10 = "ICD10CM"


def is_plain_pattern(text: str) -> bool:
    """True when a LIKE pattern has no wildcard or escape character."""
    return "%" not in text and "_" not in text and "\\" not in text


def like_any(value: Column, patterns: Iterable[str]) -> Column:
    """True when ``value`` matches any SQL LIKE pattern (case-sensitive).

    A null value gives null, as SQL LIKE does; an empty pattern list gives
    false.
    """
    exact: set[str] = set()
    prefixes: dict[int, set[str]] = defaultdict(set)
    general: list[str] = []
    for pattern in patterns:
        if is_plain_pattern(pattern):
            exact.add(pattern)
        elif pattern.endswith("%") and is_plain_pattern(pattern[:-1]):
            stem = pattern[:-1]
            if stem:
                prefixes[len(stem)].add(stem)
            else:
                general.append(pattern)
        else:
            general.append(pattern)
    terms: list[Column] = []
    if exact:
        terms.append(value.isin(sorted(exact)))
    for size in sorted(prefixes):
        terms.append(F.substring(value, 1, size).isin(sorted(prefixes[size])))
    for pattern in general:
        terms.append(value.like(pattern))
    if not terms:
        return F.lit(False)
    out = terms[0]
    for term in terms[1:]:
        out = out | term
    return out


def icd_match(
    vocabulary: Column, source_value: Column, codes: Mapping[str, Sequence[str]] | None
) -> Column:
    """ICD code-set test.

    ``codes`` maps ``"icd9"`` and ``"icd10"`` to LIKE patterns. The pattern is
    tested on the event's own source value and the vocabulary comes from the
    event's source concept. ``None`` keeps every row; a missing key keeps no
    row of that vocabulary.
    """
    if codes is None:
        return F.lit(True)
    arms: list[Column] = []
    for key, vocab in (("icd9", ICD9), ("icd10", ICD10)):
        patterns = list(codes.get(key) or [])
        if patterns:
            arms.append((vocabulary == F.lit(vocab)) & like_any(source_value, patterns))
    if not arms:
        return F.lit(False)
    out = arms[0]
    for arm in arms[1:]:
        out = out | arm
    return F.coalesce(out, F.lit(False))


def term_match(name: Column, terms: Iterable[str | Sequence[str]]) -> Column:
    """Drug-name test: the lower-cased name contains any term.

    A term is lower-cased and wrapped as ``%term%``; ``%`` and ``_`` inside it
    keep their LIKE meaning. A term given as a list of parts matches when every
    part occurs, in any order.
    """
    lowered = F.lower(name)
    arms: list[Column] = []
    for term in terms:
        parts = [term] if isinstance(term, str) else list(term)
        if not parts:
            continue
        arm = None
        for part in parts:
            cond = lowered.like(f"%{part.lower()}%")
            arm = cond if arm is None else (arm & cond)
        arms.append(arm)
    if not arms:
        return F.lit(False)
    out = arms[0]
    for arm in arms[1:]:
        out = out | arm
    return F.coalesce(out, F.lit(False))


def concept_match(
    concept_id: Column,
    concept_name: Column,
    concept_ids: Iterable[int | str] | None = None,
    concept_names: Iterable[str] | None = None,
) -> Column:
    """Lab-style concept test: id in a list, or name equal to one of a list.

    Names are whole-string LIKE patterns (case-sensitive, untrimmed); a name
    without wildcards is an exact match. At least one list must be given.
    """
    if concept_ids is None and concept_names is None:
        raise ValueError("give concept_ids, concept_names or both")
    arms: list[Column] = []
    ids = [int(x) for x in (concept_ids or [])]
    if ids:
        arms.append(concept_id.isin(ids))
    names = list(concept_names or [])
    if names:
        arms.append(like_any(concept_name, names))
    if not arms:
        return F.lit(False)
    out = arms[0]
    for arm in arms[1:]:
        out = out | arm
    return F.coalesce(out, F.lit(False))
