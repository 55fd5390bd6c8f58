"""Document fingerprints based on closed syncmers, using only built-in Spark functions.

A k-mer is a closed syncmer if its smallest s-mer by hash is its first or last. Selection depends only on the k-mer
itself, so a passage produces the same anchors in every text that contains it, and their positions locate the
passage. Every passage of 2k - s - 1 symbols contains an anchor. See Edgar, "Syncmers are more sensitive than minimizers
for selecting conserved k-mers in biological sequences" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from larder.llm.expressions import let, split_words
from larder.llm.text import WHITESPACE_CHARS

# Longer runs without whitespace are usually URLs, codes or phrases in a script without spaces, rather than words.
_MAX_WORD_LENGTH = 32
# Below these anchor and character counts, word-level anchors can leave much of a text uncovered.
_FEW_ANCHORS_THRESHOLD = 16
_SHORT_TEXT_THRESHOLD = 256


@dataclass(frozen=True)
class Syncmers:
    """Selects k-mers of ``k`` symbols based on their s-mers of ``s`` symbols.

    Symbols are words, or code points if ``by_character`` is set. Words longer than 32 code points are always split
    into code points, so scripts written without spaces get anchors throughout, regardless of the surrounding text.
    """

    k: int = 8
    s: int = 2
    by_character: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                f"An s-mer must be shorter than its k-mer and not empty: {self}"
            )

    def anchors(self, text: Column) -> Column:
        """Return the zero-based symbol ``position`` and 32-bit ``hash`` of each closed syncmer, in text order.

        A k-mer is still selected if its smallest s-mer occurs both at an edge and inside. A text too short to contain
        a syncmer gets one anchor for the whole text. Null or empty text has no anchors.
        """
        symbols = (
            _split_characters(text)
            if self.by_character
            else let(split_words(text), _split_long_words)
        )
        return let(symbols, self._of_symbols)

    def fine_anchors(self, text: Column, anchors: Column) -> Column:
        """Return character syncmers if the text is too short for reliable word ``anchors``, else an empty array.

        Positions are code point offsets into the text after trimming and collapsing whitespace.
        """
        is_short = (size(anchors) < _FEW_ANCHORS_THRESHOLD) | (
            length(text) < _SHORT_TEXT_THRESHOLD
        )
        normalized = trim(regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "))
        return replace(self, by_character=True).anchors(
            when(is_short & lit(not self.by_character), normalized)
        )

    def _of_symbols(self, symbols: Column) -> Column:
        fallback = F.slice(array(_make_anchor(lit(0), symbols)), 1, size(symbols))
        s_mers = transform(
            _window_starts(symbols, self.s),
            lambda i: F.hash(*(symbols[i + n] for n in range(self.s))),
        )
        return let(
            let(s_mers, self._of_s_mers),
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    def _of_s_mers(self, s_mers: Column) -> Column:
        window_size = self.k - self.s + 1

        def is_closed(i: Column) -> Column:
            return least(s_mers[i], s_mers[i + window_size - 1]) == least(
                *(s_mers[i + n] for n in range(window_size))
            )

        positions = F.filter(_window_starts(s_mers, window_size), is_closed)
        return transform(
            positions,
            lambda i: _make_anchor(i, *(s_mers[i + n] for n in range(window_size))),
        )


def with_fingerprints(
    documents: DataFrame,
    other_cols: Sequence[str] = (),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add ``anchors``, ``fine_anchors`` and their serialized form, ``fingerprint``, for ``text`` without a shuffle.

    Each text column in ``other_cols`` gets the same three columns, named ``<other>_anchors`` and so on, and is compared
    with ``text``. This adds the matching positions ``<other>_matches`` and ``<other>_fine_matches``, and the Jaccard
    similarity ``near_<other>``, computed on the fine anchors if both texts have them and on the anchors otherwise.
    In a fingerprint, fine anchors come last and their positions are prefixed with ``c``.

    A fingerprint covers the whole text without truncation, and identical texts have identical fingerprints. Null,
    empty or blank text has an empty fingerprint. Empty input gives empty output, and other columns are preserved
    unless an output column has the same name.
    """
    prefixes = {"text": "", **{other: f"{other}_" for other in other_cols}}
    anchor_cols = {
        f"{prefix}anchors": syncmers.anchors(col(text_col))
        for text_col, prefix in prefixes.items()
    }
    fine_anchor_cols, result_cols = {}, {}
    for text_col, prefix in prefixes.items():
        fine_anchor_cols[f"{prefix}fine_anchors"] = syncmers.fine_anchors(
            col(text_col), col(f"{prefix}anchors")
        )
        fine_fingerprint = regexp_replace(
            format_fingerprint(col(f"{prefix}fine_anchors")), r" ?(\S+)", " c$1"
        )
        result_cols[f"{prefix}fingerprint"] = concat(
            format_fingerprint(col(f"{prefix}anchors")), fine_fingerprint
        )
    for other in other_cols:
        pair = col("anchors"), col(f"{other}_anchors")
        fine_pair = col("fine_anchors"), col(f"{other}_fine_anchors")
        both_short = least(*map(size, fine_pair)) > 0
        result_cols |= {
            f"near_{other}": when(both_short, jaccard_similarity(*fine_pair)).otherwise(
                jaccard_similarity(*pair)
            ),
            f"{other}_matches": matching_positions(*pair),
            f"{other}_fine_matches": matching_positions(*fine_pair),
        }
    return (
        documents.withColumns(anchor_cols)
        .withColumns(fine_anchor_cols)
        .withColumns(result_cols)
    )


def format_fingerprint(anchors: Column) -> Column:
    """Serialize anchors as space-separated ``position:hash`` pairs for storage or comparison."""
    uint32_mask = lit(0xFFFFFFFF)
    formatted = transform(
        anchors,
        lambda anchor: concat_ws(
            ":", anchor.position, F.hex(uint32_mask.bitwiseAND(anchor.hash))
        ),
    )
    return array_join(formatted, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor arrays, ignoring positions, or 1 if both are empty."""
    n_shared, n_union = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(n_shared, n_union), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return each shared anchor's ``position`` in ``left`` and ``other_position`` in ``right``.

    The n-th occurrence of an anchor is matched with its n-th occurrence in the other text. Consecutive matches with
    the same position offset indicate a shared passage.
    """

    def find_matches(merged: Column) -> Column:
        match_indices = F.filter(
            _window_starts(merged, 2),
            lambda i: merged[i]["key"] == merged[i + 1]["key"],
        )
        return transform(
            match_indices,
            lambda i: struct(
                merged[i].position.alias("position"),
                merged[i + 1].position.alias("other_position"),
            ),
        )

    return sort_array(
        let(
            sort_array(
                concat(_number_occurrences(left, 0), _number_occurrences(right, 1))
            ),
            find_matches,
        )
    )


def _number_occurrences(anchors: Column, side: int) -> Column:
    """Give each anchor a ``key`` that packs its hash and its zero-based occurrence index for that hash."""

    def add_keys(sorted_anchors: Column) -> Column:
        def lower_bound(value: Column) -> Column:
            def bisect_step(low: Column, step: Column) -> Column:
                return when(
                    get(sorted_anchors, low + step - 1).hash < value, low + step
                ).otherwise(low)

            return aggregate(
                lit([1 << bit for bit in reversed(range(30))]), lit(0), bisect_step
            )

        def build_entry(anchor: Column, i: Column) -> Column:
            occurrence = when(
                get(sorted_anchors, i - 1).hash == anchor.hash,
                i - lower_bound(anchor.hash),
            ).otherwise(0)
            key = shiftleft(anchor.hash.cast("bigint"), 32) + occurrence
            return struct(
                key.alias("key"),
                lit(side).alias("side"),
                anchor.position.alias("position"),
            )

        return transform(sorted_anchors, build_entry)

    by_hash = transform(
        anchors,
        lambda anchor: struct(
            anchor.hash.alias("hash"), anchor.position.alias("position")
        ),
    )
    return let(sort_array(by_hash), add_keys)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit("(?s)."), 0)


def _split_long_words(words: Column) -> Column:
    def is_long(word: Column) -> Column:
        return (octet_length(word) > _MAX_WORD_LENGTH) & (
            length(word) > _MAX_WORD_LENGTH
        )

    expanded = transform(
        words,
        lambda word: when(is_long(word), _split_characters(word)).otherwise(
            array(word)
        ),
    )
    return when(exists(words, is_long), flatten(expanded)).otherwise(words)


def _make_anchor(position: Column, *content: Column) -> Column:
    return struct(position.alias("position"), F.hash(*content).alias("hash"))


def _window_starts(values: Column, window_size: int) -> Column:
    """Return the start index of each sliding window of ``window_size`` values."""
    last_start = size(values) - window_size
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )
