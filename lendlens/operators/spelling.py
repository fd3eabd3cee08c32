"""Fuzzy string matching by edit distance, using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.joins import join_groups
from lendlens.session import shuffle_partitions

_WILDCARD = "*"


def one_edit_links(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return id pairs that connect all strings one insertion, deletion or substitution apart.

    The strings must be distinct and must not contain `*`. Two strings are one edit apart if and
    only if they share a *pattern*: the string with a wildcard inserted or substituted for one
    character. Strings that share a pattern are linked to the minimum id rather than pairwise; a
    pattern matches at most one string per character of the alphabet, plus one.

    Generating all patterns would take n^2 characters for a string of length n. Instead, a pattern
    is split into about sqrt(n) blocks, the text outside the wildcard's block is hashed once per
    block, and patterns are generated only for blocks whose hash is shared with another string.
    """
    # Spark estimates the size of the exploded blocks from the input strings. By default it would
    # use too few tasks and might broadcast the blocks.
    repartitioned = texts.repartition(shuffle_partitions(texts.sparkSession), id_col)
    blocks = _blocks(repartitioned, id_col, text_col)
    shared_hashes = blocks.groupBy("outside").count().filter(F.col("count") > 1)

    block = F.col("block")
    position = F.col("place")
    inserted = F.col("inserted")
    block_pattern = F.concat(
        F.left(block, position),
        F.lit(_WILDCARD),
        _substring_after(block, position + 1 - inserted),
    )
    min_id = (
        F.min(id_col).over(Window.partitionBy("outside", block_pattern)).alias("least")
    )
    return (
        join_groups(blocks, shared_hashes.hint("merge"), "outside", "left_semi")
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length(block) + inserted - 1))
        )
        .select(id_col, min_id)
        .filter(F.col(id_col) != F.col("least"))
    )


def fuzzy_join(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Join rows whose `text_col` and `name_col` are within `max_edits`, adding their `distance`.

    Each name is split into `max_edits + 1` segments, so at least one must appear unchanged in a
    matching text, near its original position. Only pairs that share such a segment are compared.
    This is the filter from Li et al., "Pass-Join" (2011), and it has no false negatives.
    """
    num_segments = max_edits + 1
    offsets = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    length = F.col("name_length")
    segment_no = F.col("piece_no")
    start, stop = (
        F.floor(length * n / num_segments).cast("int")
        for n in (segment_no, segment_no + 1)
    )

    def explode_segments(df: DataFrame, column: str, shift: Column) -> DataFrame:
        return (
            df.withColumn("piece_no", F.explode(F.lit(list(range(num_segments)))))
            .filter(start + shift >= 0)
            .withColumn("piece", F.substring(column, start + shift + 1, stop - start))
        )

    name_segments = explode_segments(
        names.withColumn("name_length", F.length(name_col)), name_col, F.lit(0)
    )
    probes = (
        texts.withColumn("longer_by", F.explode(offsets))
        .withColumn("name_length", F.length(text_col) + F.col("longer_by"))
        .withColumn("shift", F.explode(offsets))
    )
    return (
        explode_segments(probes, text_col, F.col("shift"))
        .join(name_segments, ["name_length", "piece_no", "piece"])
        .select(*texts.columns, *names.columns)
        .withColumn("distance", F.levenshtein(text_col, name_col, max_edits))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _blocks(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Split each string into blocks, once for a substituted wildcard and once for an inserted one."""
    text = F.col(text_col)
    inserted = F.col("inserted")
    start = F.col("start")
    pattern_length = F.length(text) + inserted
    stride = F.ceil(F.sqrt(pattern_length)).cast("int")
    block_size = F.least(stride, pattern_length - start) - inserted
    masked_text = F.concat_ws(
        _WILDCARD,
        pattern_length.cast("string"),
        F.left(text, start),
        _substring_after(text, start + block_size),
    )
    return (
        texts.withColumn("inserted", F.explode(F.lit([0, 1])))
        .filter(pattern_length > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), pattern_length - 1, stride))
        )
        .select(
            id_col,
            "inserted",
            F.unhex(F.md5(masked_text)).alias("outside"),
            F.substring(text, start + 1, block_size).alias("block"),
        )
    )


def _substring_after(text: Column, offset: Column) -> Column:
    return F.substr(text, offset + 1)
