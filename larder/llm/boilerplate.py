"""Remove boilerplate lines that appear on many different sites, such as menus, banners and licence notices.

Counting distinct sites rather than occurrences preserves lines that are only repeated within one site. Sites are
counted per line with a HyperLogLog sketch, which has a bounded size and is merged by Spark's partial aggregation, so
even a line on every page causes no skew. Only lines whose estimate is close to the threshold are counted exactly.

A document duplicated across many sites also has frequent lines, but these are its content and must be preserved.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from larder.llm.documents import DOCUMENT_KEY, keyed_texts, join_document_results
from larder.llm.expressions import let, split_words
from larder.llm.minhash import SimilarityConfig
from larder.llm.near_duplicates import with_duplicate_groups
from larder.storage import ScratchSpace, materialize

MIN_SITES = 10
REGISTER_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN = 6
# A document with at least this percentage of its characters in frequent lines is at risk of losing its content.
_BOILERPLATE_PERCENT = 80
# A text with at least this percentage of another's shingles is derived from it, even if not a near duplicate.
_DERIVED_PERCENT = 20
_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    register_bits: int = REGISTER_BITS,
    with_counts: bool = True,
    copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove from ``text`` every line found on ``min_sites`` or more sites.

    ``with_counts`` adds ``n_lines`` (the line count before removal) and ``n_removed``.

    A document with at least 80% of its characters in frequent lines is treated as the original of those lines that
    appear in no document with a smaller id. The original and its duplicates keep these lines. Without ``copies``,
    only exact duplicates qualify.

    With ``copies``, each near-duplicate group contributes one site per line: that of its first member with the line
    and a non-null site. An original that then falls below 80% loses the lines that are frequent in unrelated documents.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are always kept.
    Null sites are not counted, but documents with a null site or id are still cleaned. Null text stays null and has
    no lines; a text that loses all its lines becomes empty. Long texts are not truncated. Duplicate rows are
    preserved and do not affect site counts.
    Empty input gives empty output, and other columns are preserved unless an output column has the same name.
    """
    if min_sites < 2:
        raise ValueError(
            f"Every line is on one site, so min_sites must be at least 2, not {min_sites}"
        )
    error_margin = math.ceil(_MARGIN * 1.04 / math.sqrt(2**register_bits) * min_sites)
    with ScratchSpace(documents.sparkSession) as scratch:
        lines = scratch.keep(_explode_lines(documents, site_col))
        sketches = lines.groupBy("line_hash").agg(
            hll_sketch_agg("site", register_bits).alias("sketch")
        )
        estimates = sketches.select(
            "line_hash", hll_sketch_estimate("sketch").alias("sites")
        )
        candidate_hashes = scratch.keep(
            estimates.filter(col("sites") >= min_sites - error_margin)
        )
        candidates = scratch.keep(lines.join(candidate_hashes, "line_hash"))

        borderline = candidates.filter(col("sites") < min_sites + error_margin)
        exact_counts = borderline.groupBy("line_hash").agg(
            count_distinct("site").alias("sites")
        )
        infrequent = scratch.keep(exact_counts.filter(col("sites") < min_sites))
        frequent = scratch.keep(
            _with_duplicate_groups(
                candidates.join(infrequent, "line_hash", "left_anti"), documents, copies
            )
        )
        protected = scratch.keep(_find_original_lines(frequent))
        if copies:
            frequent = scratch.keep(
                _filter_frequent_across_groups(frequent, min_sites, scratch)
            )
            site_counts = _count_unrelated_sites(
                protected, frequent, documents, copies.shingle_words, scratch
            )
            protected = scratch.keep(
                protected.join(
                    site_counts.filter(col("sites") >= min_sites),
                    "line_hash",
                    "left_anti",
                )
            )
        boilerplate = frequent.join(protected, ["line_hash", "group"], "left_anti")
        results = materialize(
            boilerplate.groupBy(*DOCUMENT_KEY).agg(
                collect_set("number").alias("numbers")
            ),
            "boilerplate",
        )
    return join_document_results(
        documents, results, lambda result: _remove_lines(result["numbers"], with_counts)
    )


def _explode_lines(documents: DataFrame, site_col: str) -> DataFrame:
    # Hash sites first because HLL sketches ignore empty strings.
    texts = keyed_texts(
        documents, when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")
    )
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    line_stats = transform(
        trimmed,
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("length")),
    )
    total_length = aggregate("lines", lit(0), lambda acc, line: acc + line["length"])
    texts = texts.withColumn("lines", line_stats).withColumn(
        "total", total_length.cast("bigint")
    )
    lines = texts.select(
        *DOCUMENT_KEY,
        "site",
        "total",
        posexplode_outer("lines").alias("number", "line"),
    )
    hashed = lines.select(
        *DOCUMENT_KEY,
        "site",
        "total",
        "number",
        "line.length",
        col("line.hash").alias("line_hash"),
    )
    return hashed.filter(col("length") > 0)


def _member_id() -> Column:
    """Hash ``DOCUMENT_KEY`` into a surrogate key that also works when ``doc_id`` is null or duplicated."""
    return xxhash64(*DOCUMENT_KEY).alias("member")


def _with_duplicate_groups(
    lines: DataFrame, documents: DataFrame, copies: SimilarityConfig | None
) -> DataFrame:
    """Add the surrogate key (``member``) and duplicate ``group`` of each line's document."""
    lines = lines.select("*", _member_id())
    if not copies:
        return lines.withColumn("group", col("text_hash"))
    grouped = with_duplicate_groups(
        keyed_texts(documents).select(_member_id().alias("doc_id"), "text"), copies
    )
    groups = grouped.select(
        col("doc_id").alias("member"), col("component_id").alias("group")
    ).distinct()
    return lines.join(groups.hint("merge"), "member")


def _filter_frequent_across_groups(
    lines: DataFrame, min_sites: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep the lines that still reach ``min_sites`` when each duplicate group contributes only one site."""
    first_sites = (
        lines.filter(col("site").isNotNull())
        .groupBy("line_hash", "group")
        .agg(_first("site"))
    )
    site_counts = first_sites.groupBy("line_hash").agg(
        count_distinct("first.site").alias("sites")
    )
    return lines.join(
        scratch.keep(site_counts.filter(col("sites") < min_sites)),
        "line_hash",
        "left_anti",
    )


def _find_at_risk_originals(lines: DataFrame) -> DataFrame:
    """Return the members, aliased as ``original``, that consist almost entirely of ``lines``."""
    distinct_lines = lines.select(
        col("member").alias("original"), "number", "length", "total"
    ).distinct()
    removed_lengths = distinct_lines.groupBy("original", "total").agg(
        F.sum("length").alias("lost")
    )
    return removed_lengths.filter(
        100 * col("lost") >= _BOILERPLATE_PERCENT * col("total")
    ).select("original")


def _find_original_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose first document is at risk, with that document (``original``) and its ``group``."""
    first_docs = lines.groupBy("line_hash").agg(_first("member", "group"))
    first_docs = first_docs.select(
        "line_hash", "first.group", col("first.member").alias("original")
    )
    return first_docs.join(_find_at_risk_originals(lines), "original")


def _count_unrelated_sites(
    protected: DataFrame,
    lines: DataFrame,
    documents: DataFrame,
    shingle_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count the ``sites`` where each protected line appears in documents not derived from its original.

    Documents are compared with the original after removing ``lines`` from it. If almost nothing remains, no
    document counts as unrelated.
    """
    candidates = protected.join(
        _find_at_risk_originals(lines), "original", "left_anti"
    ).withColumnRenamed("group", "claimant")
    occurrences = lines.join(scratch.keep(candidates), "line_hash").filter(
        col("group") != col("claimant")
    )
    occurrences = scratch.keep(
        occurrences.select("line_hash", "site", "member", "original")
    )
    pairs = scratch.keep(occurrences.select("member", "original").distinct())
    original_lines = lines.join(
        pairs.select(col("original").alias("member")).distinct(), "member"
    )
    line_numbers = scratch.keep(
        original_lines.groupBy("member").agg(collect_set("number").alias("numbers"))
    )

    texts = keyed_texts(documents).select(_member_id(), "text")
    shingles = _shingle_hashes(
        _remove_lines(col("numbers"), with_counts=False)["text"], shingle_size
    )
    originals = texts.join(line_numbers, "member").select(
        col("member").alias("original"), shingles.alias("own")
    )
    text_pairs = texts.join(pairs, "member").join(
        scratch.keep(originals.dropDuplicates(["original"])), "original"
    )
    overlap = size(
        array_intersect("own", _shingle_hashes(col("text"), shingle_size))
    ).cast("bigint")
    unrelated_pairs = text_pairs.filter(
        100 * overlap < _DERIVED_PERCENT * size("own").cast("bigint")
    )
    unrelated_occurrences = occurrences.join(
        unrelated_pairs, ["member", "original"], "left_semi"
    )
    return unrelated_occurrences.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )


def _shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return the distinct hashes of all ``shingle_size``-word shingles, after lowercasing ASCII letters."""

    def hash_shingles(words: Column) -> Column:
        starts = F.slice(words, 1, greatest(size(words) - shingle_size + 1, lit(0)))
        return array_distinct(
            transform(
                starts, lambda _, i: xxhash64(F.slice(words, i + 1, shingle_size))
            )
        )

    return let(
        split_words(translate(text, string.ascii_uppercase, string.ascii_lowercase)),
        hash_shingles,
    )


def _first(*columns: str) -> Column:
    """Aggregate ``columns`` from the row with the smallest id into a ``first`` struct. Null ids sort last."""
    return F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", *columns)).alias(
        "first"
    )


def _remove_lines(line_numbers: Column, with_counts: bool) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    lines = split("text", "\n")
    arrays_to_count = (
        {"n_lines": lines, "n_removed": line_numbers} if with_counts else {}
    )
    return {
        "text": when(line_numbers.isNull(), col("text")).otherwise(
            let(lines, join_remaining_lines)
        ),
        **{
            name: coalesce(array_size(items), lit(0)).cast("bigint")
            for name, items in arrays_to_count.items()
        },
    }
