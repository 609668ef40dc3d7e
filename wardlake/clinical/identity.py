"""Patient identity resolution and duplicate detection."""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.values import any_of, is_true
from wardlake.hospital import PLACEHOLDER_PHONE
from wardlake.operators.components import connected_components, link_by_shared_key
from wardlake.operators.joins import (
    TILES,
    Dimension,
    join_tiles,
    join_dimensions,
    compute_tile_counts,
)
from wardlake.runtime import stage, repartition_small_input

# Contribution of each field to the match score. The weights, including the name's, sum to 1.
NAME_WEIGHT = 0.45
DETAIL_WEIGHTS = {"date_of_birth": 0.25, "email": 0.2, "phone": 0.1}
MATCH_THRESHOLD = 0.5

# Scores are rounded to four decimal places, so a pair just below the threshold can still reach it.
_ROUNDING_MARGIN = 1e-4

_PAIR_COLUMNS = [
    "patient_id",
    "match_id",
    "name_similarity",
    *(f"same_{field}" for field in DETAIL_WEIGHTS),
    "score",
]


def _normalize_contact_details(patients: DataFrame) -> DataFrame:
    """Trim and lowercase emails, and replace blank or placeholder contact details with null."""
    email = lower(trim("email"))
    phone = col("phone")
    return patients.withColumns(
        {
            "email": when(email != "", email),
            "phone": when(~phone.isin("", PLACEHOLDER_PHONE), phone),
        }
    )


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Assign each patient a ``master_id``, the lowest patient id in its connected component.

    Two patients are linked by the same email, or by the same phone and date of birth. A phone alone is
    not enough, because households share one.
    """
    match_keys = array(
        concat(lit("email "), "email"),
        concat(lit("phone "), col("date_of_birth").cast("string"), lit(" "), "phone"),
    )
    keys_df = _normalize_contact_details(patients).select(
        col("patient_id").alias("id"), explode(match_keys).alias("key")
    )
    components_df = connected_components(link_by_shared_key(keys_df.dropna())).toDF(
        "patient_id", "master_id"
    )

    cluster_sizes_df = components_df.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = (
        patients.select("patient_id")
        .join(components_df, "patient_id", "left")
        .withColumn("master_id", coalesce("master_id", "patient_id"))
    )
    joined_df = join_dimensions(
        clustered_df,
        Dimension(cluster_sizes_df, ["master_id"]),
        spread_by=["patient_id"],
    )
    return joined_df.select("patient_id", "master_id", "cluster_size").fillna(
        {"cluster_size": 1}
    )


def find_likely_duplicates(
    patients: DataFrame, min_score: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return scored pairs linking a record to an earlier one that likely describes the same person.

    Identical records are deduplicated into one entry, and every pair of entries that can reach ``min_score`` is scored.
    Each record then keeps its best earlier match. If two of the resulting clusters share a pair that reaches the
    threshold, the best such pair is kept too. The result has the same connected components as the full set of
    matching pairs, but a person registered n times yields O(n) pairs rather than O(n^2).
    """
    first_name, last_name = (
        regexp_replace(lower(coalesce(column, lit(""))), r"[^\p{L}\p{N}]", "")
        for column in ("first_name", "last_name")
    )
    names = concat(first_name, last_name).alias("name"), concat(
        last_name, first_name
    ).alias("exchanged_name")
    records_df = _normalize_contact_details(patients).select(
        "patient_id", struct(*names, *DETAIL_WEIGHTS).alias("entry")
    )
    records_df = stage(repartition_small_input(records_df, "patient_id"), "identities")
    id_bounds = F.min("patient_id").alias("id"), F.max("patient_id").alias("last_id")
    entries_df = stage(records_df.groupBy("entry").agg(*id_bounds), "entries")

    duplicated_entries_df = entries_df.where("id < last_id").select(
        "entry", col("id").alias("match_id")
    )
    exact_pairs_df = (
        join_dimensions(
            records_df,
            Dimension(duplicated_entries_df, ["entry"], "inner"),
            spread_by=["patient_id"],
        )
        .where("patient_id > match_id")
        .selectExpr("patient_id", "match_id", "entry AS later", "entry AS earlier")
    )
    exact_pairs_df = stage(
        _score_and_filter_pairs(exact_pairs_df, min_score).select(_PAIR_COLUMNS),
        "copies",
    )
    return _select_strongest_links(
        stage(_build_blocks(entries_df, min_score), "blocks"), exact_pairs_df, min_score
    )


def _build_blocks(entries_df: DataFrame, min_score: float) -> DataFrame:
    """Return one row per entry and blocking key, dropping blocks with a single entry.

    ``shared`` flags the fields in the key, and ``needed`` is the name similarity required to reach ``min_score``.
    """

    def build_block(shared_mask: tuple[bool, ...]) -> Column:
        fields = list(itertools.compress(DETAIL_WEIGHTS, shared_mask))
        key_parts = [lit(str(fields)), *(col("entry")[field] for field in fields)]
        min_similarity = (
            min_score - _ROUNDING_MARGIN - sum(map(DETAIL_WEIGHTS.get, fields))
        ) / NAME_WEIGHT
        return struct(
            lit(list(shared_mask)).alias("shared"),
            when(
                ~any_of(part.isNull() for part in key_parts), xxhash64(*key_parts)
            ).alias("block"),
            lit(min_similarity).alias("needed"),
        )

    block_structs = array(
        *map(build_block, itertools.product([False, True], repeat=len(DETAIL_WEIGHTS)))
    )
    blocks = entries_df.select("*", inline(block_structs)).where(
        "block IS NOT NULL AND needed <= 1"
    )
    block_sizes_df = stage(
        blocks.groupBy("block").count().where("count > 1"), "crowded-blocks"
    )
    name = col("entry.name")
    return join_dimensions(
        blocks,
        Dimension(compute_tile_counts(block_sizes_df), ["block"], "inner"),
        spread_by=["id"],
    ).withColumns({"length": length(name), "letters": _letter_count_bitmask(name)})


def _letter_count_bitmask(name: Column) -> Column:
    """Encode a name's letter counts in 63 bits: 21 buckets, each a three-bit saturating unary counter.

    Each bit set here but not in another name's bitmask therefore represents a letter with no match in that name.
    """

    def add_letter(acc: Column, letter: Column) -> Column:
        offset = F.ascii(letter) % 21 * 3
        bucket_bits = call_function("shiftright", acc, offset).bitwiseAND(3)
        return acc.bitwiseOR(call_function("shiftleft", 2 * bucket_bits + 1, offset))

    return when(
        name != "", aggregate(split(name, ""), lit(0).cast("bigint"), add_letter)
    ).otherwise(0)


def _select_strongest_links(
    blocks: DataFrame, exact_pairs_df: DataFrame, min_score: float
) -> DataFrame:
    """Return each record's best earlier match, plus the best pair between any two resulting clusters.

    The pair count is quadratic in block size, so pairs are aggregated map-side and never materialized.
    Once the clusters are known, records with multiple matches are compared again, against other clusters only.
    """
    patient_ids_expr = "explode(array_distinct(array(id, last_id))) AS patient_id"
    later_df = blocks.selectExpr(
        "block",
        TILES,
        "shared",
        "needed",
        "id",
        patient_ids_expr,
        "entry AS later",
        "length",
        "letters",
    )
    earlier_df = blocks.selectExpr(
        "block",
        TILES,
        "id AS match_id",
        "entry AS earlier",
        "length AS match_length",
        "letters AS match_letters",
    )
    pairs_df = exact_pairs_df.union(
        _score_and_filter_pairs(
            _find_candidate_pairs(later_df, earlier_df), min_score
        ).select(_PAIR_COLUMNS)
    )
    best_df = stage(_select_best_matches(pairs_df), "best-pairs")
    components_df = connected_components(
        best_df.selectExpr("patient_id AS high", "match_id AS low")
    )

    def with_cluster_ids(df: DataFrame, *id_cols: str) -> DataFrame:
        joined_df = join_dimensions(
            df,
            *(
                Dimension(components_df.toDF(key, f"{key}_group"), [key])
                for key in id_cols
            ),
            spread_by=id_cols,
        )
        return joined_df.withColumns(
            {f"{key}_group": coalesce(f"{key}_group", key) for key in id_cols}
        )

    cluster_cols = ["patient_id_group", "match_id_group"]
    is_cross_cluster = col(cluster_cols[0]) != col(cluster_cols[1])
    multi_match_df = stage(
        later_df.join(best_df.where("n_pairs > 1"), "patient_id", "left_semi"),
        "contested",
    )
    candidates_df = _find_candidate_pairs(
        with_cluster_ids(multi_match_df, "patient_id"),
        with_cluster_ids(earlier_df, "match_id"),
    ).where(is_cross_cluster)
    cross_links_df = _select_best_matches(
        _score_and_filter_pairs(candidates_df, min_score), *cluster_cols
    ).drop("n_pairs")
    cross_links_df = cross_links_df.unionByName(
        with_cluster_ids(exact_pairs_df, "patient_id", "match_id").where(
            is_cross_cluster
        )
    )
    best_pair = min_by(
        struct(*_PAIR_COLUMNS), struct(-col("score"), "match_id", "patient_id")
    ).alias("pair")
    return best_df.select(_PAIR_COLUMNS).union(
        cross_links_df.groupBy(sort_array(array(*cluster_cols)))
        .agg(best_pair)
        .select("pair.*")
    )


def _find_candidate_pairs(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
    """Return the pairs in each block whose names share enough letters to reach the ``needed`` similarity.

    Each unmatched letter in the longer name costs one edit, regardless of first and last name order.
    A pair is emitted once, in the block keyed on exactly the fields it shares. An entry's last record is
    compared only with entries whose first id is greater than its own entry's first id.
    """

    def max_matching_letters(
        length_col: str, mask_col: str, other_mask_col: str
    ) -> Column:
        return col(length_col) - bit_count(
            col(mask_col).bitwiseAND(bitwise_not(other_mask_col))
        )

    max_overlap = least(
        max_matching_letters("length", "letters", "match_letters"),
        max_matching_letters("match_length", "match_letters", "letters"),
    )
    return (
        join_tiles(later_df, earlier_df, ["block"], "patient_id", "match_id")
        .where("match_id < patient_id AND (patient_id = id OR match_id > id)")
        .where(max_overlap >= col("needed") * greatest("length", "match_length"))
        .where(
            ~any_of(
                col("shared")[index] != _detail_matches(field)
                for index, field in enumerate(DETAIL_WEIGHTS)
            )
        )
    )


def _score_and_filter_pairs(pairs_df: DataFrame, min_score: float) -> DataFrame:
    """Add per-field comparisons and a score to each ``later``/``earlier`` pair, and drop those below ``min_score``."""
    later, earlier = col("later"), col("earlier")
    similarity = greatest(
        *(
            _levenshtein_similarity(later[name], earlier["name"])
            for name in ("name", "exchanged_name")
        )
    )
    # The explode blocks predicate pushdown, which would otherwise compute the edit distances twice.
    compared_df = pairs_df.withColumn(
        "name_similarity", explode(array(similarity))
    ).withColumns({f"same_{field}": _detail_matches(field) for field in DETAIL_WEIGHTS})
    score = NAME_WEIGHT * col("name_similarity") + sum(
        weight * col(f"same_{field}").cast("int")
        for field, weight in DETAIL_WEIGHTS.items()
    )
    return compared_df.withColumn("score", F.round(score, 4)).where(
        col("score") >= min_score
    )


def _select_best_matches(pairs_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the top-scoring pair and ``n_pairs`` per record and ``group_cols``, breaking ties by lowest ``match_id``."""
    # A numeric rank and one aggregate per column allow hash aggregation; structs would force a sort of all pairs.
    # The score is scaled so that its smallest increment exceeds any difference between 64-bit ids.
    ranked_df = pairs_df.withColumn(
        "rank", col("match_id") - col("score").cast("decimal(5, 4)") * Decimal(10**24)
    )
    agg_exprs = (
        min_by(column, "rank").alias(column)
        for column in _PAIR_COLUMNS
        if column != "patient_id"
    )
    return ranked_df.groupBy("patient_id", *group_cols).agg(
        *agg_exprs, count("*").alias("n_pairs")
    )


def _detail_matches(field: str) -> Column:
    return is_true(col("later")[field] == col("earlier")[field])


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    """Return one minus the edit distance normalized by the longer length, or 0 if both names are empty."""
    return zeroifnull(
        1 - try_divide(levenshtein(left, right), greatest(length(left), length(right)))
    )
