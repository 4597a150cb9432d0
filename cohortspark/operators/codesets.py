"""Matching rows against many code sets at once, as joins with pattern tables.

A catalog of presets holds hundreds of ICD patterns and drug terms. Written
as one boolean expression per preset, the plan becomes a tree of hundreds
of ORs that is slow to optimise and too large to compile. Instead the
patterns become a small literal table, broadcast (its size is fixed by the
catalog, not by the data) and joined:

* exact codes: equi-join on (vocabulary, code);
* trailing-``%`` prefixes: the value's prefix of each stem length in the
  table is generated, then equi-joined on (vocabulary, length, prefix);
* any other LIKE pattern: a broadcast nested-loop join on that pattern alone.

Drug terms are matched inside lower-cased concept names: a term without
wildcards with ``contains``, one with wildcards with ``LIKE``. A term given as
a list of parts matches when every part occurs; parts are matched as
separate rows and counted back per (concept, term).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import ICD9, ICD10, is_plain_pattern
from .literals import literal_table


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def icd_pattern_rows(code_sets: Mapping[str, Mapping[str, Sequence[str]]]):
    """(feature, vocabulary, pattern) rows for ICD code sets keyed by feature."""
    for feature, codes in code_sets.items():
        for key, vocab in (("icd9", ICD9), ("icd10", ICD10)):
            for pattern in codes.get(key) or []:
                yield feature, vocab, pattern


def _minimal_patterns(patterns: Iterable[tuple[str, str, str]]):
    """Split patterns by shape and drop those another pattern of the feature covers.

    After this, a value matches at most one exact-or-prefix pattern per
    (feature, vocabulary): two matching prefixes would be prefixes of each
    other, and the longer one was dropped; an exact code under a kept
    prefix was dropped too.
    """
    exact: dict[tuple[str, str], set[str]] = {}
    stems: dict[tuple[str, str], set[str]] = {}
    general: set[tuple[str, str, str]] = set()
    for feature, vocab, pattern in patterns:
        key = (feature, vocab)
        if is_plain_pattern(pattern):
            exact.setdefault(key, set()).add(pattern)
        elif pattern.endswith("%") and is_plain_pattern(pattern[:-1]) and pattern[:-1]:
            stems.setdefault(key, set()).add(pattern[:-1])
        else:
            general.add((feature, vocab, pattern))
    keyed: set[tuple[str, str, int, str]] = set()
    for key in set(exact) | set(stems):
        kept = {
            s for s in stems.get(key, ()) if not any(o != s and s.startswith(o) for o in stems[key])
        }
        for s in kept:
            keyed.add((*key, len(s), s))
        for x in exact.get(key, ()):
            if not any(x.startswith(s) for s in kept):
                keyed.add((*key, 0, x))
    return keyed, general


def tag_by_patterns(
    df: DataFrame,
    value_col: str,
    vocab_col: str | None,
    patterns: Iterable[tuple[str, str | None, str]],
) -> DataFrame:
    """Rows of ``df`` with a ``feature`` column, once per (row, matching feature).

    ``patterns`` are (feature, vocabulary, LIKE pattern). Matching is
    case-sensitive and untrimmed, as SQL LIKE. With ``vocab_col=None`` the
    vocabulary is ignored (give ``None`` in the patterns). Exact and trailing-``%``
    patterns give each row at most one match per feature; if a set also has
    other LIKE shapes, a row matching several patterns of one feature may
    appear more than once, which only feature-level reductions (min, max,
    distinct) should consume.
    """
    spark = _spark(df)
    if vocab_col is None:
        df = df.withColumn("__any_vocab", F.lit(""))
        vocab_col = "__any_vocab"
        patterns = [(f, "", p) for f, _, p in patterns]
        tagged = tag_by_patterns(df, value_col, vocab_col, patterns)
        return tagged.drop("__any_vocab")
    keyed, general = _minimal_patterns(patterns)
    value = F.col(value_col)
    lengths = sorted({n for _, _, n, _ in keyed if n > 0})
    keys = F.array(
        F.struct(F.lit(0).alias("n"), value.alias("k")),
        *[
            F.struct(F.lit(n).alias("n"), F.substring(value, 1, n).alias("k"))
            for n in lengths
        ],
    )
    # Remember each row's columns, then explode its lookup keys.
    base = df.where(value.isNotNull() & F.col(vocab_col).isNotNull())
    parts = []
    if keyed:
        table = F.broadcast(
            literal_table(
                spark, sorted(keyed), ["feature", "__pv", "__pn", "__pk"],
                ["string", "string", "int", "string"],
            )
        )
        exploded = base.withColumn("__key", F.explode(keys))
        hit = exploded.join(
            table,
            (exploded[vocab_col] == table["__pv"])
            & (exploded["__key.n"] == table["__pn"])
            & (exploded["__key.k"] == table["__pk"]),
            "inner",
        )
        parts.append(hit.drop("__key", "__pv", "__pn", "__pk"))
    if general:
        gtable = F.broadcast(
            literal_table(
                spark, sorted(general), ["feature", "__gv", "__gp"], ["string", "string", "string"]
            )
        )
        hit = base.join(
            gtable, (base[vocab_col] == gtable["__gv"]) & F.expr(f"`{value_col}` LIKE __gp"), "inner"
        )
        parts.append(hit.drop("__gv", "__gp"))
    if not parts:
        return base.withColumn("feature", F.lit(None).cast("string")).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def term_rows(terms_by_feature: Mapping[str, Iterable[str | Sequence[str]]]):
    """(feature, term id, part count, lower-cased part) rows for drug-term sets."""
    for feature, terms in terms_by_feature.items():
        for i, term in enumerate(terms):
            parts = [term] if isinstance(term, str) else list(term)
            parts = list(dict.fromkeys(part.lower() for part in parts))
            for part in parts:
                yield feature, i, len(parts), part


def tag_concepts_by_terms(
    concept: DataFrame, terms_by_feature: Mapping[str, Iterable[str | Sequence[str]]]
) -> DataFrame:
    """``(concept_id, feature)`` for concepts whose lower-cased name contains a term.

    Plain parts are matched by a broadcast nested-loop join on ``contains``
    (no pattern compilation per row); the few parts with LIKE wildcards are
    literal patterns in one projection, each compiled once.
    """
    rows = list(term_rows(terms_by_feature))
    plain = [r for r in rows if is_plain_pattern(r[3])]
    wild = [r for r in rows if not is_plain_pattern(r[3])]
    spark = _spark(concept)
    names = concept.select("concept_id", F.lower(F.col("concept_name")).alias("__lname")).where(
        F.col("__lname").isNotNull()
    )
    cols = ["concept_id", "feature", "__tid", "__nparts", "__part"]
    parts = []
    if plain:
        table = F.broadcast(
            literal_table(
                spark, plain, ["feature", "__tid", "__nparts", "__part"],
                ["string", "int", "int", "string"],
            )
        )
        hits = names.join(table, F.contains(names["__lname"], table["__part"]), "inner")
        parts.append(hits.select(*cols))
    if wild:
        # One SQL expression (parsed once) holding every wildcard part as a literal pattern.
        structs = ", ".join(
            f"IF(__lname LIKE {_sql_str('%' + part + '%')}, named_struct('feature', "
            f"{_sql_str(feature)}, '__tid', {tid}, '__nparts', {nparts}, '__part', {_sql_str(part)}), NULL)"
            for feature, tid, nparts, part in wild
        )
        hits = names.select(
            "concept_id", F.explode(F.expr(f"filter(array({structs}), x -> x IS NOT NULL)")).alias("__h")
        )
        parts.append(hits.select("concept_id", "__h.*"))
    if not parts:
        return names.select("concept_id", F.lit(None).cast("string").alias("feature")).where(F.lit(False))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    if all(r[2] == 1 for r in rows):
        return hits.select("concept_id", "feature").distinct()
    complete = (
        hits.groupBy("concept_id", "feature", "__tid", "__nparts")
        .agg(F.count_distinct("__part").alias("__found"))
        .where(F.col("__found") == F.col("__nparts"))
    )
    return complete.select("concept_id", "feature").distinct()
