"""Benchmark contamination detection, including copies with changed names, numbers and units. DataFrame functions only.

Matching ignores case, whitespace and punctuation. Each text is converted to a template in which names, numbers, units
and pronouns are typed placeholders (slots). Sliding windows over the document templates are hash-joined to those
over the benchmark item templates. Aligned windows form an occurrence, which counts only if its substitutions are
consistent: values repeated in the item are repeated in the document, and distinct names remain distinct.

Each slot holds one term, which may span several words: "Mary Ann", "twenty-five", "miles per hour". Names are
detected by capitalisation. To also catch copies with different casing, the plain words are joined in the
same way, as a template without slots.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    forall,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wardlake.llm.corpus import (
    KEY_COLUMNS,
    prepare_join_side,
    select_key_and_text,
    text_or_empty,
    exclude_documents,
)
from wardlake.llm.expressions import let_bind
from wardlake.operators.joins import Dimension, join_many_to_many, join_dimensions
from wardlake.runtime import has_rows, stage

# Benchmark windows are broadcast up to this size. Above it, a Bloom filter of their hashes is broadcast instead, and
# the document windows that pass it are shuffled. The filter uses at most 100 MB, regardless of benchmark size.
MAX_BROADCAST_BYTES = 150 << 20
BLOOM_FILTER_BLOCKS = 1 << 21
_OVERHEAD_BYTES_PER_TERM = 128

_OCCURRENCE_KEY = (*KEY_COLUMNS, "item", "is_template", "shift")

# A word is a run of letters, a number, or one character of a script that is written without spaces.
# The separate [a-z] class is only there to speed up matching.
_LETTER = r"[\p{L}\p{M}&&[^぀-鿿]]"
_DIGITS = r"[0-9]+(?:[.,][0-9]+){0,8}"
_WORD = rf"{_LETTER}[a-z]*{_LETTER}*|{_DIGITS}|[぀-鿿]"

# Vocabulary for each slot type.
_SLOT_WORDS = {
    "<number>": """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion dozen""",
    "<unit>": """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
        yard yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
        ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days
        week weeks month months year years cent cents dollar dollars euro euros yen percent degree degrees""",
    "<pronoun>": "he she him her his hers himself herself",
}

# Words that are capitalised at the start of a sentence and must not be treated as names.
_SENTENCE_STARTERS = """after an and at before but calculate compute during each every find for given how if in is it on
    suppose that the then there these they this to we what when where which while who why with you"""


def _build_alternation(words: str) -> str:
    """Build a case-insensitive regex alternation of the words, grouped by first letter to reduce backtracking."""
    groups = itertools.groupby(sorted(words.split()), lambda word: word[0])
    branches = [
        f"{prefix}(?:{'|'.join(word[1:] for word in group)})"
        for prefix, group in groups
    ]
    return f"(?i:{'|'.join(branches)})"


# A term is either a multi-word number, unit or name, or a single word.
_NUMERAL = _build_alternation(_SLOT_WORDS["<number>"])
_MEASURE = _build_alternation(_SLOT_WORDS["<unit>"])
_CAPITALISED = rf"(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_LONG_NUMBER = rf"(?:(?>{_DIGITS})|{_NUMERAL})(?: {_NUMERAL}){{1,8}}"
_LONG_UNIT = (
    rf"(?i:square|cubic) {_MEASURE}|(?i:(?=[a-z]++ per ){_MEASURE} per {_MEASURE})"
)
_LONG_NAME = rf"(?=\p{{Lu}})(?!{_build_alternation(_SENTENCE_STARTERS)} ){_CAPITALISED}(?: {_CAPITALISED}){{0,3}}"
_TERM = rf"(?=[\p{{L}}0-9])(?:{_LONG_NUMBER}|{_LONG_UNIT}|{_LONG_NAME})(?!{_LETTER})|{_WORD}"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if matching windows cover at least ``min_words`` of its words, or a ``min_share`` fraction.
    Items shorter than a window must match in full. Items under ``min_item_words`` are skipped as too short to
    distinguish from ordinary text. A template occurrence needs at least ``min_fixed_words`` non-slot words.

    Matching uses seed-and-extend. A seed is a window with at least ``min_fixed_words`` non-slot words or, if the
    item has no such window, one with the item's highest count. Matches are then extended over the other windows.
    """

    window_words: int = 8
    min_words: int = 13
    min_share: float = 0.8
    min_item_words: int = 5
    min_fixed_words: int = 3


def with_templates(texts: DataFrame) -> DataFrame:
    """Tokenize ``text``, replacing it with upper-case ``words`` and ``terms`` columns and the terms' ``template``."""
    raw_terms = regexp_extract_all(replace("text", lit("-"), lit(" ")), lit(_TERM), 0)
    joined_terms = concat_ws(" ", "terms")
    for apostrophe in "'’":
        joined_terms = replace(joined_terms, lit(apostrophe), lit(" "))
    return (
        texts.withColumn("text", raw_terms)
        .withColumn("terms", transform("text", lambda term: upper(term)))
        .withColumn("words", array_remove(split(joined_terms, " "), ""))
        .withColumn("template", zip_with("text", "terms", _canonicalize_term))
        .drop("text")
    )


def _canonicalize_term(written: Column, term: Column) -> Column:
    multiword_slot = (
        when(term.rlike(f"^(?:{_LONG_NUMBER})$"), "<number>")
        .when(term.rlike(f"^(?:{_LONG_UNIT})$"), "<unit>")
        .otherwise("<name>")
    )
    slot = when(term < ":", "<number>").when(term.contains(" "), multiword_slot)
    for placeholder, vocabulary in _SLOT_WORDS.items():
        slot = slot.when(term.isin(vocabulary.upper().split()), placeholder)
    is_capitalised = term.startswith(substring(written, 1, 1)) & (term != written)
    return slot.when(
        is_capitalised & ~term.isin(_SENTENCE_STARTERS.upper().split()), "<name>"
    ).otherwise(term)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per (document, leaked item) pair. ``benchmark`` must have ``item_id`` and ``text`` columns.

    ``matched_words`` and ``coverage`` measure how much of the item matched, and ``reparameterised`` is true if any
    slot value changed. Null and empty texts never match, and duplicate rows on either side count once.
    Long texts are searched in full, and null ids are preserved. The result is empty if either input is empty.
    """
    aligned_terms = zip_with(
        "expected", "values", lambda term, found: term.withField("found", found)
    )
    expected, found = col("value"), col("found")
    is_unchanged = when(
        col("slot") == "<name>", _is_same_name(expected, found)
    ).otherwise(expected == found)
    return (
        _find_aligned_windows(
            documents, stage(_build_benchmark_windows(benchmark, rule), "item-windows")
        )
        .select(*_OCCURRENCE_KEY, explode(aligned_terms).alias("term"))
        .groupBy(*_OCCURRENCE_KEY)
        .agg(collect_set("term").alias("terms"))
        .where(
            (_count_fixed_words("terms") >= rule.min_fixed_words)
            & _is_consistent_substitution(col("terms"))
        )
        .select(*KEY_COLUMNS, "item", inline("terms"))
        .withColumn("place", explode("places"))
        .groupBy(*KEY_COLUMNS, "item")
        .agg(
            size(collect_set("place")).alias("matched_words"),
            bool_or(~is_unchanged).alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item.n_words"))
        .where(
            (col("matched_words") >= rule.min_words)
            | (col("coverage") >= rule.min_share)
        )
        .select(
            *KEY_COLUMNS, "item.item_id", "matched_words", "coverage", "reparameterised"
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, the sorted leaked ``item_ids`` and their maximum ``coverage`` for each row."""
    leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy(struct(*KEY_COLUMNS).alias("document"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    document_keys = select_key_and_text(documents).select(
        "doc_id", struct(*KEY_COLUMNS).alias("document")
    )
    return document_keys.join(
        prepare_join_side(stage(leaks, "leaks")), "document", "left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rule))


def _build_text_representations(texts: DataFrame) -> DataFrame:
    """Return two ``terms``/``template`` rows per text: plain words (``is_template`` = 0) and templated (1)."""
    plain = struct(col("words").alias("terms"), col("words").alias("template"))
    representations = posexplode(array(plain, struct("terms", "template"))).alias(
        "is_template", "reading"
    )
    other_cols = texts.drop("text").columns
    return (
        with_templates(texts)
        .select(*other_cols, representations)
        .select(*other_cols, "is_template", "reading.*")
    )


def _explode_windows(representations: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window, with its ``start``, ``width``, ``window_hash`` and terms (``values``)."""
    last_start = size("hashes") - col("width") + 1
    return (
        representations.withColumn(
            "hashes", transform("template", lambda term: xxhash64(term))
        )
        .withColumn("width", explode(widths))
        .withColumn(
            "start", explode(when(last_start >= 1, sequence(lit(1), last_start)))
        )
        .withColumn(
            "window_hash", xxhash64("is_template", F.slice("hashes", "start", "width"))
        )
        .withColumn("values", F.slice("terms", "start", "width"))
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build the windows to search for. Seeds (``is_seed``) match anywhere; other windows must align with a seed.

    ``expected`` holds each term's ``value``, its ``slot`` type if any, and its word positions in the item (``places``).
    """

    def get_word_positions(term: Column, start: Column) -> Column:
        return sequence(start, start + regexp_count(term, lit(_WORD)) - 1)

    def annotate_term(term: Column, index: Column) -> Column:
        canonical = col("template")[index]
        positions = get_word_positions(term, col("first_places")[index])
        slot = when(canonical.startswith("<"), canonical)
        return struct(
            term.alias("value"), slot.alias("slot"), positions.alias("places")
        )

    texts = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    term_starts = array_compact(
        transform("within_term", lambda offset, position: when(offset == 0, position))
    )
    items = (
        _build_text_representations(texts.withColumn("text_hash", xxhash64("text")))
        .withColumn(
            "within_term",
            flatten(transform("terms", lambda term: get_word_positions(term, lit(0)))),
        )
        .withColumns({"n_words": size("within_term"), "first_places": term_starts})
        .where(size("terms") >= rule.min_item_words)
    )
    annotated_items = stage(items, "items").withColumn(
        "described", transform("terms", annotate_term)
    )
    annotated_items = annotated_items.where(
        _count_fixed_words("described") >= rule.min_fixed_words
    )
    max_fixed_words = F.max(_count_fixed_words("expected")).over(
        Window.partitionBy("item", "is_template")
    )
    return (
        _explode_windows(
            annotated_items, array(least(size("terms"), lit(rule.window_words)))
        )
        .select(
            "window_hash",
            "is_template",
            struct("item_id", "text_hash", "n_words").alias("item"),
            col("start").alias("item_start"),
            F.slice("described", "start", "width").alias("expected"),
        )
        .withColumn(
            "is_seed",
            _count_fixed_words("expected")
            >= least(max_fixed_words, lit(rule.min_fixed_words)),
        )
    )


def _count_fixed_words(terms_col: str) -> Column:
    return size(F.filter(terms_col, lambda term: term.slot.isNull()))


def _find_aligned_windows(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the matching windows of each seeded occurrence, with their ``expected`` terms and actual ``values``.

    A window of mostly slots would match any table of numbers, so it is compared only at the offset given by a seed.
    """
    columns = [*_OCCURRENCE_KEY, "expected", "values"]
    non_seeds = item_windows.where("NOT is_seed")
    matches = _find_matching_windows(documents, item_windows.where("is_seed"))
    seeds = matches.withColumn("shift", col("start") - col("item_start")).select(
        *columns
    )
    if not has_rows(non_seeds):
        return seeds

    seeds = stage(seeds, "seeds")
    doc_key = struct(*KEY_COLUMNS)
    occurrences = seeds.select(
        doc_key.alias("document"), "item", "is_template", "shift"
    ).distinct()
    candidates = join_many_to_many(
        occurrences, non_seeds, ["item", "is_template"], "document", "item_start"
    )
    candidates = stage(
        candidates.withColumn("start", col("shift") + col("item_start")),
        "pending-windows",
    )
    candidate_keys = prepare_join_side(candidates.select("document").distinct())
    texts = (
        select_key_and_text(documents)
        .withColumn("document", doc_key)
        .join(candidate_keys, "document", "left_semi")
    )
    widths = lit(
        [width for (width,) in non_seeds.select(size("expected")).distinct().collect()]
    )
    windows = _explode_windows(_build_text_representations(texts), widths).select(
        *KEY_COLUMNS, "document", "start", "window_hash", "values"
    )
    extensions = apply_bloom_filter(windows, non_seeds).join(
        candidates, ["document", "start", "window_hash"]
    )
    return seeds.unionByName(extensions.select(*columns))


def _find_matching_windows(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    width = size("expected")
    payload = concat_ws("", "expected.value", col("item.item_id").cast("string"))
    bytes_by_width = dict(
        item_windows.groupBy(width)
        .agg(F.sum(octet_length(payload) + width * _OVERHEAD_BYTES_PER_TERM))
        .collect()
    )
    widths = array(*map(lit, sorted(bytes_by_width))).cast("array<int>")
    windows = _explode_windows(
        _build_text_representations(select_key_and_text(documents)), widths
    ).select(*KEY_COLUMNS, "start", "window_hash", "values")
    if sum(bytes_by_width.values()) <= MAX_BROADCAST_BYTES:
        return windows.join(broadcast(item_windows), "window_hash")
    candidates = stage(apply_bloom_filter(windows, item_windows), "candidate-windows")
    return join_dimensions(
        candidates,
        Dimension(item_windows, ["window_hash"], "inner"),
        spread_by=[*KEY_COLUMNS, "start"],
    )


def apply_bloom_filter(
    windows: DataFrame, item_windows: DataFrame, blocks: int = BLOOM_FILTER_BLOCKS
) -> DataFrame:
    """Keep windows whose ``window_hash`` may be in ``item_windows``.

    Uses a blocked Bloom filter stored as a table: each hash selects one row and four of that row's 64 bits.
    There are no false negatives, and the false positive rate is about 1% at five hashes per block.
    """
    block = pmod("window_hash", lit(blocks))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window_hash, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = item_windows.groupBy(block.alias("block")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (col("block") == block) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _is_consistent_substitution(terms: Column) -> Column:
    """Return whether fixed words match, each number and unit has a single replacement, and names map one-to-one.

    Pronouns are not checked, since "her" corresponds to both "his" and "him".
    """

    def get_substitutions(*slots: str) -> Column:
        slot_terms = F.filter(terms, lambda term: term.slot.isin(*slots))
        return array_distinct(
            transform(slot_terms, lambda term: term.dropFields("places"))
        )

    def is_consistent_pair(left: Column, right: Column) -> Column:
        return _is_same_name(left.value, right.value) == _is_same_name(
            left.found, right.found
        )

    def is_one_to_one(names: Column) -> Column:
        return forall(
            names,
            lambda left: forall(names, lambda right: is_consistent_pair(left, right)),
        )

    def has_one_replacement_per_value(substitutions: Column) -> Column:
        return size(substitutions) == size(array_distinct(substitutions["value"]))

    return (
        forall(terms, lambda term: term.slot.isNotNull() | (term.value == term.found))
        & let_bind(
            get_substitutions("<number>", "<unit>"), has_one_replacement_per_value
        )
        & let_bind(get_substitutions("<name>"), is_one_to_one)
    )


def _is_same_name(left: Column, right: Column) -> Column:
    """Return whether the names are equal or one is a short form of the other, such as "Ada" and "Ada King"."""
    left, right = (concat(lit(" "), name, lit(" ")) for name in (left, right))
    return left.contains(right) | right.contains(left)
