"""Probabilistic linkage of passenger records (Fellegi and Sunter, "A theory for record linkage", 1969).

1. Normalize names and contact fields, and group exact duplicates into a profile. Each duplicate is paired with
   the profile's earliest record, which represents the profile in later steps.
2. Derive blocking keys that tolerate common data entry errors from each contact field: the last digits of a number,
   the local part of an email, and every single-character deletion. Profiles that share a key form a block.
3. Compare the profiles within each block pairwise.
4. Sum the match weights of all fields. The more profiles share a value, the lower its weight.

A block is *large* if its contact value (e.g. a travel agency's email) plus exact matches on both names cannot reach
the match threshold. Large blocks are sub-blocked on name keys that tolerate the allowed edit distance, and sub-blocks
that are still big are tiled across tasks. Their pairs are scored if the names are similar or, whatever the names, if
their large-block contact values could add up to the threshold. So no likely match that shares a contact value is
missed, regardless of block size.
"""

import math
import unicodedata
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.numbers import null_to_false
from flightmart.functions.text import null_if_missing_word, strip, strip_id_symbols
from flightmart.operators.dedup import FIRST_ROW_ID, get_duplicate_key_rows
from flightmart.operators.joins import (
    MIN_ROWS_PER_SLICE,
    find_hot_keys,
    lookup_join,
    get_hot_key_rows,
    with_hot_key_salt,
)
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse, task_count
from flightmart.plans.identity.clusters import valid_email
from flightmart.schemas import ROW_ID
from flightmart.sources.scratch import materialize, release

SAME = "same"
SIMILAR = "similar"
DIFFERENT = "different"
UNKNOWN = "unknown"

NAMES = ("first_name", "last_name")
MAX_NAME_EDITS = 2
NUMBER_TAIL_DIGITS = 8

# Performance tuning only: the name prefix length used for sub-blocking keys, the profiles per side of a tile, the
# block members counted per task, and the bytes of materialized profiles per key-sorting task.
NAME_KEY_LETTERS = 5
TILE_PROFILES = 500
SLICE_PROFILES = MIN_ROWS_PER_SLICE
PROFILE_BYTES_PER_TASK = 2 * 2**20

# Model assumptions: the fraction of records that duplicate an earlier person, the probability that two
# records of the same person agree on each contact field (m-probability), the relative likelihood of partial
# agreement, and the match weight in bits for each name agreement level.
DUPLICATE_RATE = 0.1
CONTACT_AGREEMENT = {"national_id": 0.7, "email": 0.5, "phone": 0.5, "passport": 0.5}
PARTIAL_AGREEMENT = 0.25
NAME_MATCH_WEIGHTS = {SAME: 6.0, SIMILAR: 4.0, DIFFERENT: -5.0, UNKNOWN: 0.0}
FIELDS = (*NAMES, *CONTACT_AGREEMENT)

# The field and agreement level are encoded in the low bits of the block key to avoid shuffling extra columns.
BLOCK_TYPES = tuple(product(CONTACT_AGREEMENT, (SAME, SIMILAR)))
TYPE_BITS = (len(BLOCK_TYPES) - 1).bit_length()

MATCH_THRESHOLD = 0.5
# Lower bound on the assumed population, so that matching names alone never reach the threshold on small inputs.
MIN_POPULATION = 1000
# A value that a pair agrees on is assumed to have at least this frequency, so only higher frequencies are stored.
MIN_VALUE_FREQUENCY = 2

# Accented Latin letters and their unaccented equivalents.
ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1
)
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)


def link_passengers(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return scored pairs of a record and an earlier record, by descending match weight. The result has no PII.

    A record that duplicates a passenger id is always paired with that id's first record, regardless of score.
    """
    records, blocks = prepare_linkage_records(passengers, bookings)
    scored = materialize(
        score_pairs(materialize_for_reuse(_candidate_pairs(records, blocks)), records)
    )
    release(records, blocks)
    return scored.orderBy(F.desc("match_weight"), ROW_ID, "matched_row_id")


def prepare_linkage_records(
    passengers: DataFrame, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records, with their ``profile`` and the ``frequency`` of common contact values, and the blocks."""
    records = materialize(_build_profiles(passengers, bookings))
    duplicates = _find_exact_duplicates(
        records.filter(F.coalesce(*CONTACT_AGREEMENT).isNotNull())
    )
    with_profile = materialize_for_reuse(
        records.join(duplicates.select(ROW_ID, FIRST_ROW_ID), ROW_ID, "left").select(
            *records.columns, F.coalesce(FIRST_ROW_ID, ROW_ID).alias("profile")
        )
    )
    blocks = _build_blocks(with_profile.filter(F.col(ROW_ID) == F.col("profile")))
    max_block_sizes = [
        F.max(
            F.when((F.col("field") == field) & (F.col("kind") == level), F.col("count"))
        ).alias(f"{level}_{field}")
        for field in CONTACT_AGREEMENT
        for level in (SAME, SIMILAR)
    ]
    frequent_members = _explode_block_members(blocks).filter(
        F.col("count") > MIN_VALUE_FREQUENCY
    )
    frequencies = frequent_members.groupBy("profile").agg(
        F.struct(*max_block_sizes).alias("frequency")
    )
    prepared_records = materialize(lookup_join(with_profile, frequencies, "profile"))
    release(records, with_profile)
    return prepared_records, blocks


def score_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Score pairs of a ``row_id`` and an earlier ``first_row_id``, using records from ``prepare_linkage_records``."""
    joined = pairs
    for side, join_key, other_key in (
        ("later", ROW_ID, FIRST_ROW_ID),
        ("earlier", FIRST_ROW_ID, ROW_ID),
    ):
        lookup = records.select(
            F.col(ROW_ID).alias(join_key),
            F.struct("passenger_id", *FIELDS, "frequency").alias(side),
        )
        joined = lookup_join(
            joined,
            lookup,
            join_key,
            spread_by=[other_key],
            hot=find_hot_keys(pairs, [join_key]),
        )
    return _score(joined, _population_size(records))


def _find_exact_duplicates(records: DataFrame) -> DataFrame:
    """Return records that equal another in every field. Only those with a duplicate hash are compared in full."""
    hashed = records.select(
        ROW_ID, F.struct(*FIELDS).alias("fields"), F.xxhash64(*FIELDS).alias("digest")
    )
    candidates = materialize_for_reuse(
        get_duplicate_key_rows(hashed, "digest").select(ROW_ID, "fields")
    )
    return get_duplicate_key_rows(candidates, "fields")


def _population_size(records: DataFrame) -> int:
    return max(records.count(), MIN_POPULATION)


def _build_profiles(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Normalize each record's fields. Bookings refer to an id's first record, so only that record gets the passport."""

    def normalize_name(name: str) -> Column:
        unaccented = F.translate(
            null_if_missing_word(strip(F.col(name))), ACCENTED, UNACCENTED
        )
        return F.nullif(
            F.regexp_replace(F.lower(unaccented), r"[^\p{L}\p{Mc}]+", ""), F.lit("")
        )

    def extract_digits(column: str) -> Column:
        digits = F.regexp_replace(column, r"\D+", "")
        return F.when(F.length(digits) >= NUMBER_TAIL_DIGITS, digits)

    first_records = passengers.groupBy("passenger_id").agg(F.min(ROW_ID).alias(ROW_ID))
    passports = first_records.join(
        _most_frequent_passports(bookings), "passenger_id"
    ).drop("passenger_id")
    return passengers.select(
        ROW_ID,
        "passenger_id",
        *[normalize_name(name).alias(name) for name in NAMES],
        extract_digits("aadhaar_id").alias("national_id"),
        valid_email().alias("email"),
        extract_digits("phone").alias("phone"),
    ).join(passports, ROW_ID, "left")


def _most_frequent_passports(bookings: DataFrame) -> DataFrame:
    """Return the most used passport per passenger id, ignoring placeholders and partial values with too few digits."""
    sort_key = F.when(
        F.col("passport_number").rlike(r"\d{5}"), F.struct("count", "passport_number")
    )
    passport_counts = bookings.groupBy("passenger_id", "passport_number").count()
    return passport_counts.groupBy("passenger_id").agg(
        strip_id_symbols(F.max_by("passport_number", sort_key)).alias("passport")
    )


def _extract_stable_part(field: str, value: Column) -> Column:
    if field == "email":
        return F.substring_index(value, "@", 1)
    return (
        F.right(value, F.lit(NUMBER_TAIL_DIGITS))
        if field in ("national_id", "phone")
        else value
    )


def _blocking_values(profiles: DataFrame) -> DataFrame:
    """Return the ``text`` to derive keys from and its stable part (``lasting``), per profile and block ``type``."""

    def build_value_struct(type_id: int, field: str, level: str) -> Column:
        value = F.col(field)
        stable_part = value if level == SAME else _extract_stable_part(field, value)
        text = stable_part if field == "email" else value
        return F.struct(
            F.lit(type_id).alias("type"),
            text.alias("text"),
            stable_part.alias("lasting"),
        )

    value_structs = F.array(
        *[
            build_value_struct(type_id, *block_type)
            for type_id, block_type in enumerate(BLOCK_TYPES)
        ]
    )
    return drop_null_rows(profiles.select("profile", F.inline(value_structs)), "text")


def _block_type(type_id: Column) -> dict[str, Column]:
    return {
        name: F.lit(list(values))[type_id]
        for name, values in zip(("field", "kind"), zip(*BLOCK_TYPES))
    }


def _block_keys(blocking_values: DataFrame) -> DataFrame:
    """Return the ``block`` keys of each ``profile``. Values that ``_agreement`` rates same or similar share a key."""
    text, pos = F.col("text"), F.col("at")
    # Position 0 selects the full text, -1 its stable part, and any other the text with that character deleted.
    positions = F.sequence(
        F.when(text == F.col("lasting"), 0).otherwise(-1),
        F.when(_block_type(F.col("type"))["kind"] == SAME, 0).otherwise(F.length(text)),
    )
    variant = (
        F.when(pos == 0, text)
        .when(pos < 0, F.col("lasting"))
        .otherwise(F.overlay(text, F.lit(""), pos, 1))
    )
    is_duplicate = (pos > 1) & (
        F.substring(text, pos, 1) == F.substring(text, pos - 1, 1)
    )
    is_duplicate |= (
        (pos > 0)
        & (F.length(text) == F.length("lasting") + 1)
        & (variant == F.col("lasting"))
    )
    block_key = F.shiftleft(F.xxhash64(variant), TYPE_BITS).bitwiseOR(F.col("type"))
    return (
        blocking_values.withColumn("at", F.explode(positions))
        .filter(~is_duplicate)
        .select("profile", block_key.alias("block"))
    )


def _build_blocks(profiles: DataFrame) -> DataFrame:
    """Return the ``type`` and ``profiles`` of each block with multiple profiles, deduplicating identical blocks.

    Each profile has dozens of keys, so they are shuffled only once, as integers, with a partition count sized to the
    data. A block too big for one task (always a large block) is salted into slices that share a ``hot_block`` key.
    """
    blocking_values = _blocking_values(profiles)
    frequent_values = get_hot_key_rows(
        blocking_values, ["type", "lasting"], SLICE_PROFILES
    )
    hot_keys = find_hot_keys(
        _block_keys(frequent_values), ["block"], min_rows_per_slice=SLICE_PROFILES
    )
    is_hot = F.isnotnull("hot_slice")
    members = with_hot_key_salt(
        _block_keys(blocking_values), ["block"], ["profile"], hot_keys
    ).select(
        F.when(is_hot, F.xxhash64("block", "hot_slice"))
        .otherwise(F.col("block"))
        .alias("part"),
        "profile",
        F.when(is_hot, F.col("block")).alias("hot_block"),
    )
    shared_blocks = (
        members.repartition(task_count(profiles, PROFILE_BYTES_PER_TASK), "part")
        .withColumn("count", F.count("*").over(Window.partitionBy("part")))
        .filter((F.col("count") > 1) | F.isnotnull("hot_block"))
        .groupBy("part")
        .agg(
            F.max("hot_block").alias("hot_block"),
            F.sort_array(F.collect_list("profile")).alias("profiles"),
        )
    )
    type_id = F.coalesce("hot_block", "part").bitwiseAND(2**TYPE_BITS - 1).cast("int")
    return materialize(
        shared_blocks.select(type_id.alias("type"), "hot_block", "profiles").distinct()
    )


def _explode_block_members(blocks: DataFrame) -> DataFrame:
    """Return one row per ``profile`` and ``block``, with the block's ``field``, ``kind`` and profile ``count``."""
    hot_sizes = (
        drop_null_rows(blocks, "hot_block")
        .groupBy("hot_block")
        .agg(F.sum(F.size("profiles")).alias("count"))
    )
    block_cols = {
        "block": F.coalesce("hot_block", F.xxhash64("type", "profiles")),
        "count": F.coalesce("count", F.size("profiles")),
    }
    with_counts = blocks.join(F.broadcast(hot_sizes), "hot_block", "left").withColumns(
        block_cols | _block_type(F.col("type"))
    )
    return with_counts.select(
        F.explode("profiles").alias("profile"), "field", "kind", *block_cols
    )


def _filter_shared_blocks(members: DataFrame) -> DataFrame:
    """Drop single-member blocks, and add each block's ``count`` and membership hash (``roster``)."""
    members_hash = F.bit_xor(F.xxhash64("profile")).alias("roster")
    counts = materialize_for_reuse(
        members.groupBy("block")
        .agg(F.count("*").alias("count"), members_hash)
        .filter(F.col("count") > 1)
    )
    hot_keys = find_hot_keys(counts, ["block"], counted="count")
    return lookup_join(
        members, counts, "block", "inner", spread_by=["profile"], hot=hot_keys
    )


def _large_block_threshold(field: str) -> float:
    """Return the block size above which agreement on this field and both names gives a match probability below 0.5."""
    return 1 + DUPLICATE_RATE * CONTACT_AGREEMENT[field] * 2 ** (
        len(NAMES) * NAME_MATCH_WEIGHTS[SAME]
    )


def _candidate_pairs(records: DataFrame, blocks: DataFrame) -> DataFrame:
    size_threshold = max(map(_large_block_threshold, CONTACT_AGREEMENT))
    small_blocks = blocks.filter(
        F.isnull("hot_block") & (F.size("profiles") <= size_threshold)
    )
    small_block_pairs = small_blocks.withColumn(
        ROW_ID, F.explode("profiles")
    ).withColumn(FIRST_ROW_ID, F.explode("profiles"))
    large_blocks = _filter_shared_blocks(
        _explode_block_members(blocks)
        .filter(F.col("count") > size_threshold)
        .drop("count")
    )
    large_block_pairs = _large_block_pairs(records, large_blocks)
    id_conflicts = get_duplicate_key_rows(
        drop_null_rows(records, "passenger_id"), "passenger_id"
    )
    pairs = records.select(ROW_ID, F.col("profile").alias(FIRST_ROW_ID))
    for candidates in (small_block_pairs, large_block_pairs, id_conflicts):
        pairs = pairs.union(candidates.select(ROW_ID, FIRST_ROW_ID))
    return pairs.filter(F.col(ROW_ID) > F.col(FIRST_ROW_ID)).distinct()


def _large_block_pairs(records: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Return large-block pairs that have similar names or could reach the threshold on large-block values alone."""
    members = _large_block_members(large_blocks, _population_size(records)).join(
        records.select(F.col(ROW_ID).alias("profile"), *NAMES), "profile"
    )
    profile_cols = ["profile", "ceiling", *NAMES]
    keyed = (
        members.select(
            *profile_cols, "rosters", F.explode(_sub_blocking_keys()).alias("key")
        )
        .select(*profile_cols, "key", F.explode("rosters").alias("crowd"))
        .select(*profile_cols, F.xxhash64("crowd", "key").alias("block"))
    )
    sub_blocks = materialize(_filter_shared_blocks(keyed).drop("block").distinct())

    first_matches, last_matches = (
        _agreement(name).isin(SAME, SIMILAR) for name in NAMES
    )
    first_missing, last_missing = (
        F.coalesce(f"later.{name}", f"earlier.{name}").isNull() for name in NAMES
    )
    names_match = (
        first_matches & (last_matches | last_missing) | first_missing & last_matches
    )
    max_weight = sum(
        (_name_match_weight(_agreement(name)) for name in NAMES),
        F.least("later.ceiling", "earlier.ceiling"),
    )
    pairs = _tiled_pairs(sub_blocks).filter(
        names_match | _meets_match_threshold(max_weight)
    )
    candidates = materialize(
        pairs.select("later.profile", "earlier.profile")
        .toDF(ROW_ID, FIRST_ROW_ID)
        .distinct()
    )
    release(sub_blocks)
    return candidates


def _large_block_members(large_blocks: DataFrame, population: int) -> DataFrame:
    """Return each profile's large-block membership hashes (``rosters``) and match weight upper bound (``ceiling``).

    The bound excludes name weights, and holds for every pair of that profile that does not also share a small block.
    """
    upper_bound = F.lit(math.log2(DUPLICATE_RATE / population))
    for field in CONTACT_AGREEMENT:
        field_weight = _contact_match_weight(
            field, F.col("kind"), F.col("count"), population
        )
        upper_bound += F.greatest(
            F.max(F.when(F.col("field") == field, field_weight)), F.lit(0.0)
        )
    return large_blocks.groupBy("profile").agg(
        F.collect_set("roster").alias("rosters"), upper_bound.alias("ceiling")
    )


def _meets_match_threshold(weight: Column) -> Column:
    # The tolerance covers floating-point error from summing the same weights in a different order.
    return weight >= math.log2(MATCH_THRESHOLD / (1 - MATCH_THRESHOLD)) - 1e-9


def _name_keys(name: str) -> Column:
    """Build blocking keys such that two names share one whenever they are the same, similar or both missing.

    Each edit affects at most one letter of the prefix, so the remaining letters form a common subsequence.
    """
    prefix = F.rpad(F.coalesce(name, F.lit("")), NAME_KEY_LETTERS, " ")
    letters = [F.substring(prefix, i + 1, 1) for i in range(NAME_KEY_LETTERS)]
    subsequences = combinations(letters, NAME_KEY_LETTERS - MAX_NAME_EDITS)
    return F.array(
        *[F.xxhash64(F.lit(name), *subsequence) for subsequence in subsequences]
    )


def _sub_blocking_keys() -> Column:
    """Build full-name keys, plus single-name or constant keys where ``ceiling`` allows a match on one name or none."""
    first_keys, last_keys = map(_name_keys, NAMES)
    full_name_keys = F.flatten(
        F.transform(
            first_keys,
            lambda first: F.transform(last_keys, lambda last: F.xxhash64(first, last)),
        )
    )
    unmatched_weight = max(NAME_MATCH_WEIGHTS[UNKNOWN], NAME_MATCH_WEIGHTS[DIFFERENT])
    single_name_keys = F.when(
        _meets_match_threshold(
            F.col("ceiling") + NAME_MATCH_WEIGHTS[SAME] + unmatched_weight
        ),
        F.concat(first_keys, last_keys),
    )
    constant_key = F.when(
        _meets_match_threshold(F.col("ceiling") + 2 * unmatched_weight),
        F.array(F.lit(0).cast("long")),
    )
    return F.array_distinct(
        F.flatten(
            F.array_compact(F.array(full_name_keys, single_name_keys, constant_key))
        )
    )


def _tiled_pairs(members: DataFrame) -> DataFrame:
    """Return all (``later``, ``earlier``) member pairs per ``roster``, tiling the self-join to spread it over tasks."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_strips = F.ceil(F.col("count") / TILE_PROFILES)
    tile_keys = ["roster", "later_strip", "earlier_strip"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return members.select(
            "roster",
            F.struct("*").alias(side),
            F.pmod(F.xxhash64("profile"), num_strips).alias(f"{side}_strip"),
            F.explode(F.sequence(F.lit(0), num_strips - 1)).alias(
                f"{other_side}_strip"
            ),
        ).repartition(num_partitions, *tile_keys)

    pairs = build_join_side("later", "earlier").join(
        build_join_side("earlier", "later").hint("merge"), tile_keys
    )
    return pairs.filter(F.col("later.profile") > F.col("earlier.profile"))


def _agreement(field: str) -> Column:
    later = F.col("later")[field]
    earlier = F.col("earlier")[field]
    if field in NAMES:
        allowed_edits = F.least(F.length(later), F.length(earlier)) / 3
        similar = F.levenshtein(later, earlier, MAX_NAME_EDITS).between(
            0, allowed_edits
        )
    else:
        similar = _extract_stable_part(field, later) == _extract_stable_part(
            field, earlier
        )
        if field != "email":
            similar &= later.endswith(earlier) | earlier.endswith(later)
        similar |= F.levenshtein(later, earlier, 1) >= 0
    return (
        F.when(later == earlier, SAME)
        .when(similar, SIMILAR)
        .when(~similar, DIFFERENT)
        .otherwise(UNKNOWN)
    )


def _name_match_weight(agreement: Column) -> Column:
    return F.create_map(
        *[F.lit(item) for entry in NAME_MATCH_WEIGHTS.items() for item in entry]
    )[agreement]


def _contact_match_weight(
    field: str, agreement: Column, frequency: Column, population: int
) -> Column:
    """Return the match weight in bits for a value shared by ``frequency`` profiles, or null without agreement."""
    agreement_factor = F.when(agreement == SAME, 1.0).when(
        agreement == SIMILAR, PARTIAL_AGREEMENT
    )
    return F.log2(
        CONTACT_AGREEMENT[field] * agreement_factor * population / (frequency - 1)
    )


def _weight(population: int) -> Column:
    """Return the log2 odds that two records are the same person, given the agreement level of each field."""
    weight = sum(
        (_name_match_weight(F.col(name)) for name in NAMES),
        math.log2(DUPLICATE_RATE / population),
    )
    min_frequency = F.lit(MIN_VALUE_FREQUENCY)
    for field, m_probability in CONTACT_AGREEMENT.items():
        for level in (SAME, SIMILAR):
            frequency = F.greatest(
                f"later.frequency.{level}_{field}",
                f"earlier.frequency.{level}_{field}",
                min_frequency,
            )
            field_weight = _contact_match_weight(
                field, F.lit(level), frequency, population
            )
            weight += F.when(F.col(field) == level, field_weight).otherwise(0.0)
        weight += F.when(
            F.col(field) == DIFFERENT, math.log2(1 - m_probability)
        ).otherwise(0.0)
    return weight


def _score(pairs: DataFrame, population: int) -> DataFrame:
    probability = 1 / (1 + F.pow(2.0, -F.col("match_weight")))
    same_id = null_to_false(
        F.col("later.passenger_id") == F.col("earlier.passenger_id")
    )
    finding = (
        F.when((probability >= MATCH_THRESHOLD) & same_id, "repeated_registration")
        .when(probability >= MATCH_THRESHOLD, "one_person_several_ids")
        .when(same_id, "one_id_several_people")
        .otherwise("unrelated")
    )
    return (
        pairs.withColumns({field: _agreement(field) for field in FIELDS})
        .withColumn("match_weight", _weight(population))
        .select(
            ROW_ID,
            F.col("later.passenger_id").alias("passenger_id"),
            F.col(FIRST_ROW_ID).alias("matched_row_id"),
            F.col("earlier.passenger_id").alias("matched_passenger_id"),
            *[F.col(field).alias(f"{field}_agreement") for field in FIELDS],
            "match_weight",
            probability.alias("match_probability"),
            finding.alias("finding"),
        )
    )
