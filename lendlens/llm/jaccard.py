"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are collapsed into one *equivalence class*. Classes that
provably have no match are pruned, and `set_join` finds the matches among the rest.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.corpus import join_document_results, text_hash
from lendlens.llm.prefixes import PrefixScheme
from lendlens.llm.set_join import find_similar_groups, find_similar_pairs, size_class
from lendlens.llm.shingles import find_isolated_texts, set_summary, token_set
from lendlens.llm.workers import prepare_workers
from lendlens.operators.joins import broadcast_if_small, join_groups
from lendlens.sources.scratch import materialize


class JaccardJoinResult(NamedTuple):
    """The full join result, with duplicates kept as classes rather than expanded into pairs.

    Each class is identified by its minimum `doc_id`.

    `members` has one row per input row: `doc_id`, `n_shingles`, `class_id` and `n_links`, the
    number of other rows it matches. `links` has one row per pair of matching classes: `class_a`,
    `class_b` (smaller id first), their `overlap` and `union` sizes, and the `jaccard` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> JaccardJoinResult:
    """Find all document matches, as defined by `near_duplicates`, and their Jaccard similarity.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n * (n - 1) / 2
    pairs. To deduplicate, use `near_duplicates`, which needs only about n of those.

    A text that is null or has no words forms a singleton class with no matches. Duplicate rows
    match each other. Rows with duplicate or null ids are grouped by their own text, so class ids
    may also be duplicated or null. Extra columns are ignored, and empty input returns no rows.
    """
    members, classes, token_sets = _build_equivalence_classes(docs, width, scheme)
    class_sizes = members.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    classes = materialize(
        classes.join(class_sizes, "fingerprint").select(
            "fingerprint", "node", "copies", F.col("first.doc_id").alias("class_id")
        )
    )
    pairs = find_similar_pairs(token_sets, scheme)
    for side in "ab":
        lookup = classes.select(
            F.col("node").alias(f"node_{side}"), F.struct("*").alias(side)
        )
        pairs = pairs.join(broadcast_if_small(lookup), f"node_{side}")
    pairs = materialize(pairs)

    edges = F.stack(F.lit(2), "node_a", "b.copies", "node_b", "a.copies")
    match_counts = (
        pairs.select(edges.alias("node", "rows")).groupBy("node").agg(F.sum("rows"))
    )
    class_stats = classes.join(
        match_counts.toDF("node", "partners"), "node", "left"
    ).withColumn("n_links", F.col("copies") - 1 + F.coalesce("partners", F.lit(0)))
    sorted_ids = F.array_sort(F.array("a.class_id", "b.class_id"))
    return JaccardJoinResult(
        members.join(class_stats, "fingerprint", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        ),
        pairs.select(
            sorted_ids[0].alias("class_a"),
            sorted_ids[1].alias("class_b"),
            "overlap",
            "union",
            (F.col("overlap") / F.col("union")).alias("jaccard"),
        ),
    )


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    quota: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `text_hash` for each row.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `scheme.similarity_pct`. `component_id` is the minimum `doc_id` in the document's connected
    component. `quota` throttles work on large near-duplicate clusters and never changes the result.

    A text that is null or has no words has no shingles and no matches. Duplicate rows and rows with
    duplicate or null ids each get a result based on their own text; a component with only null ids
    has a null id. Empty input returns no rows.
    """
    df = _with_components(docs, width, scheme, quota)
    return df.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    quota: int = 1024,
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicates` component, with all its columns.

    Null ids sort last, and duplicate rows are reduced to one. Texts without words have no matches,
    so all of them are kept.
    """
    df = _with_components(docs, width, scheme, quota)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col(
        "is_first_text"
    )
    duplicates = (
        df.groupBy("doc_id", "text_hash", is_canonical.alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    joined, result = join_document_results(docs, duplicates, "left")
    result_col_name = joined.columns[-1]
    deduplicated = joined.filter(result["is_first"]).dropDuplicates([result_col_name])
    return joined.filter(result.isNull()).union(deduplicated).drop(result_col_name)


def _document_sort_key() -> Column:
    """Return a sort key that orders rows by id (nulls last), then by text hash."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")


def _build_equivalence_classes(
    docs: DataFrame, width: int, scheme: PrefixScheme
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the member rows, their classes, and the token sets that may have a match."""
    if width < 1:
        raise ValueError("width must be at least 1")
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    summarized = docs.withColumns({"text_hash": text_hash(), "set": set_summary(width)})
    members = materialize(summarized.select("doc_id", "text_hash", "set.*"))

    locality_keys = (size_class(F.col("size")), "least", "fingerprint")
    classes = materialize(
        members.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size", "least")
        .agg(F.min(_document_sort_key()).alias("first"))
        .orderBy(*locality_keys)
        .select(
            "fingerprint",
            "size",
            "first",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    candidates = classes.select("node", "size", "first.doc_id", "first.text_hash").join(
        find_isolated_texts(docs, width, scheme.similarity_pct),
        ["text_hash", "size"],
        "left_anti",
    )
    texts, candidate = join_document_results(docs, candidates, "inner")
    token_sets = texts.select(
        candidate["node"].alias("node"), token_set(width).alias("tokens")
    )
    return members, classes, materialize(token_sets.dropDuplicates(["node"]))


def _with_components(
    docs: DataFrame, width: int, scheme: PrefixScheme, quota: int
) -> DataFrame:
    if quota < 1:
        raise ValueError("quota must be at least 1")
    members, classes, token_sets = _build_equivalence_classes(docs, width, scheme)
    groups = find_similar_groups(token_sets, scheme, quota)
    grouped = classes.join(broadcast_if_small(groups), "node", "left").select(
        "fingerprint", "first", F.coalesce("group", "node").alias("group")
    )
    min_keys = grouped.groupBy("group").agg(F.min("first").alias("first"))
    components = join_groups(grouped.drop("first"), min_keys, "group")
    min_key = F.coalesce("first", _document_sort_key())
    return members.join(components, "fingerprint", "left").withColumns(
        {
            "component_id": min_key["doc_id"],
            "is_first_text": min_key["text_hash"] == F.col("text_hash"),
        }
    )
