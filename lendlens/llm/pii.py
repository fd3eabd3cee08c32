"""Finding and masking personal data by weak supervision, with built-in functions only.

Patterns propose candidate spans. Four labelers vote on each: its format, the gazetteers, the words
before it and the characters around it. `weak_labels` learns from all candidates of the corpus how
reliable each labeler is, and trains the classifier that accepts or rejects a span.

The texts are scanned once. What is stored of a candidate is its place and its evidence, never its
content.
"""

import codecs
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.arrays import bind, prefix_scan
from lendlens.llm.corpus import join_document_results, text_hash, sanitized_text
from lendlens.llm.pii_kinds import NEGATIVE_CUES, KINDS, LINK_WORDS, PiiKind
from lendlens.llm.weak_labels import fit_weak_model
from lendlens.sources.scratch import materialize

# What the classifier sees of a candidate beside its kind and votes: whether it matches these.
_SHAPE_PATTERNS = ("[0-9]", r"\p{Lu}", r"[ .-]", "^.{16}")
_NUM_LABELING_FUNCTIONS = 4
_CONTEXT_CHARACTERS = 48


def find_pii(docs: DataFrame) -> DataFrame:
    """Per row: `doc_id`, `text_hash` and `spans`, an array of `(kind, start, end, base)`.

    Places are code points from 0, the end excluded. Spans are ordered by start and then as in
    `KINDS`. Those of one kind are the leftmost that do not overlap; different kinds may overlap.
    `base` marks a span that stands by its format alone, whatever the classifier says.

    A null or empty text has no spans. Repeated rows each get their result, and an empty table
    gives no rows.
    """
    found = materialize(_with_candidates(docs))
    traits = _build_features(F.col("kind"), F.col("shape"))
    evidence = found.select(F.inline("candidates")).withColumn("traits", traits)
    model = fit_weak_model(
        evidence, _NUM_LABELING_FUNCTIONS, len(KINDS) + len(_SHAPE_PATTERNS)
    )
    names = F.lit([kind.name for kind in KINDS])

    def is_personal(c: Column) -> Column:
        return c["base"] | (
            model.probability(c["votes"], _build_features(c["kind"], c["shape"])) > 0.5
        )

    def span(c: Column) -> Column:
        fields = (c[field].alias(field) for field in ("start", "end", "base"))
        return F.struct(names[c["kind"]].alias("kind"), *fields)

    spans = F.transform(F.sort_array(F.filter("candidates", is_personal)), span)
    return found.select("doc_id", "text_hash", spans.alias("spans"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each span of `find_pii` replaced by a mark like `[EMAIL]`.

    Spans that overlap become one mark, that of the first. A text without spans, also a null one,
    stays as it is.
    """
    joined, finding = join_document_results(
        docs, find_pii(docs).filter(F.size("spans") > 0), "left"
    )
    masked = F.when(finding.isNull(), F.col("text")).otherwise(
        _mask_spans(finding["spans"])
    )
    return joined.withColumn("text", masked).drop(joined.columns[-1])


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Scan each text with the patterns that can match in it, and weigh up what they find."""
    text = F.col("text")
    needs = list(dict.fromkeys(kind.needs for kind in KINDS))
    holds = (reduce(or_, map(text.contains, strings.split(" "))) for strings in needs)
    candidates = (
        F.when(F.col("holds")[needs.index(k.needs)], _extract_candidates(text, k))
        for k in KINDS
    )
    return (
        docs.select(
            "doc_id", text_hash().alias("text_hash"), sanitized_text().alias("text")
        )
        .withColumn("holds", F.array(*holds))
        .withColumn("candidates", F.flatten(F.array_compact(F.array(*candidates))))
        .drop("text", "holds")
    )


def _extract_candidates(text: Column, kind: PiiKind) -> Column:
    """The matches of a kind, or null. Their places follow from their lengths and the gaps."""

    def describe(values: Column, gaps: Column, ends: Column) -> Column:
        def candidate(value: Column, n: Column) -> Column:
            before = F.right(gaps[n], F.lit(_CONTEXT_CHARACTERS))
            is_sound = (
                kind.is_sound(value) if kind.is_sound else F.lit(None).cast("boolean")
            )
            return F.struct(
                (ends[n] - F.length(value)).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                ends[n].alias("end"),
                (is_sound if kind.base else F.lit(False)).alias("base"),
                _apply_labeling_functions(
                    kind, value, is_sound, before, gaps[n + 1]
                ).alias("votes"),
                F.array(*map(value.rlike, _SHAPE_PATTERNS)).alias("shape"),
            )

        return F.transform(values, candidate)

    def locate(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, n: F.length(gaps[n]) + F.length(value)
        )
        return bind(
            prefix_scan(steps, lambda a, b: a + b),
            lambda ends: describe(values, gaps, ends),
        )

    def if_any(values: Column) -> Column:
        located = bind(F.split(text, kind.pattern), lambda gaps: locate(values, gaps))
        return F.when(F.size(values) > 0, located)

    return bind(F.regexp_extract_all(text, F.lit(kind.pattern), 0), if_any)


def _apply_labeling_functions(
    kind: PiiKind, value: Column, is_sound: Column, before: Column, after: Column
) -> Column:
    """The votes on format, gazetteers, preceding words and adjoining characters."""

    def vote(in_favour: Column, against: Column) -> Column:
        return F.when(against, -1).when(in_favour, 1).otherwise(0)

    def listed(entries: str | None) -> Column:
        return value.rlike(f"^(?:{entries})") if entries else F.lit(False)

    def announced(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+(?:{LINK_WORDS})\b){{0,3}}\W*\z"
        )

    is_glued = before.rlike(r"[\p{L}\p{N}_/]\z") | F.left(after, F.lit(1)).rlike(
        r"[\p{L}\p{N}_]"
    )
    return F.array(
        vote(is_sound, ~is_sound),
        vote(listed(kind.known), listed(kind.harmless)),
        vote(announced(kind.cues), announced(NEGATIVE_CUES)),
        vote(F.lit(False), is_glued),
    )


def _build_features(kind: Column, shape: Column) -> Column:
    return F.concat(F.array(*(kind == number for number in range(len(KINDS)))), shape)


def _mask_spans(spans: Column) -> Column:
    """The text with its spans marked. In UTF-32 a cut needs no walk from the start of the text."""

    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder drops one byte order mark, so that one in the text itself survives.
            part = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def up_to(span: Column, n: Column) -> Column:
            done = F.coalesce(F.get(reach, n - 1), F.lit(0))
            mark = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= done, F.concat(between(done, span["start"]), mark)
            )

        rest = between(F.element_at(reach, -1), F.shiftright(F.length(wide), 2))
        return F.concat_ws("", F.transform(spans, up_to), rest)

    return bind(
        F.encode(sanitized_text(), "UTF-32"),
        lambda wide: bind(
            prefix_scan(spans["end"], F.greatest), lambda reach: rebuild(wide, reach)
        ),
    )
