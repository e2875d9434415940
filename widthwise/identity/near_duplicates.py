"""Find pairs of member ids with the same birth date whose names differ by at most a typo.

The similarity join is exact but avoids comparing all pairs within a birth date. Each name is split into
three segments. Two edits leave at least one intact, so a similar name contains that segment at nearly the
same position, and candidates are joined on segment signatures only. Names that share a heavily skewed
segment are joined on finer signatures instead, which takes about ten times as many signatures per name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from widthwise.concurrency import spread, get_num_partitions
from widthwise.functions.text import all_non_empty
from widthwise.members import ENROLLMENT_ORDER
from widthwise.operators.lookup import LookupTable
from widthwise.operators.newest import newest
from widthwise.sources.storage import keeps_only_result, materialize
from widthwise.sources.tables import read_table

MAX_EDIT_DISTANCE = 2

NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# Positions where a name may contain a segment of a similar name that is ``length_diff`` characters shorter. If segment
# k is the first with at most k edits up to its end, it is intact, and the edits before and after it bound its ``shift``.
_PROBE_POSITIONS = [
    (segment, length_diff, shift)
    for segment in range(NUM_SEGMENTS)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment
]
_INDEX_POSITIONS = [(segment, 0, 0) for segment in range(NUM_SEGMENTS)]

# The number of two-character deletions is quadratic in the name length, so names longer than LONG_NAME
# use character-class signatures instead. Characters are bucketed into CHARACTER_CLASSES classes.
LONG_NAME, CHARACTER_CLASSES = 40, 8
# Approximate block size for pairing members with the same name and birth date.
MEMBERS_PER_BLOCK = 1000
# Approximate block size for comparing names with the same signature. A segment with more probes counts as skewed.
NAMES_PER_BLOCK = 500

_PERSON_KEY = ["date_of_birth", "name"]
_NAME_COLUMNS = [*_PERSON_KEY, "blocks"]


def _segment_signatures(
    names: DataFrame, places: list[tuple[int, int, int]]
) -> DataFrame:
    """Return a row per name and position, whose ``signature`` hashes the date, segment and indexed name length."""
    position_structs = ", ".join(
        f"({segment} AS piece, {length_diff} AS shorter, {shift} AS shift)"
        for segment, length_diff, shift in places
    )
    start = f"size * piece DIV {NUM_SEGMENTS}"
    end = f"size * (piece + 1) DIV {NUM_SEGMENTS}"
    segment_sql = f"substring(name, {start} + shift + 1, {end} - {start})"
    return (
        names.selectExpr("*", f"inline(array({position_structs}))")
        .selectExpr("*", "length(name) - shorter AS size")
        .selectExpr(
            *_NAME_COLUMNS,
            f"xxhash64(date_of_birth, size, piece, {segment_sql}) AS signature",
        )
    )


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Return a signature for each variant with up to two characters deleted. Similar names share at least one."""
    # Delete the characters at positions i < j. Positions past the end delete nothing, which
    # produces the variants with one and zero deletions.
    variant_sql = "concat(left(text, i - 1), substring(text, i + 1, j - i - 1), substring(text, j + 1))"
    return (
        names.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, length(text) + 2)) AS j")
        .selectExpr(
            *_NAME_COLUMNS, f"xxhash64(date_of_birth, {variant_sql}) AS signature"
        )
    )


def _char_class_variants(names: DataFrame) -> DataFrame:
    """Return character-class signatures. An edit affects at most two classes, so similar names match on the rest."""
    num_unaffected_classes = CHARACTER_CLASSES - 2 * MAX_EDIT_DISTANCE
    class_masks = [
        mask
        for mask in range(2**CHARACTER_CLASSES)
        if mask.bit_count() == num_unaffected_classes
    ]
    variant_sql = f"filter(split(text, ''), c -> getbit(kept, ascii(c) % {CHARACTER_CLASSES}) = 1)"
    return names.withColumn("kept", explode(lit(class_masks))).selectExpr(
        *_NAME_COLUMNS, f"xxhash64(date_of_birth, kept, {variant_sql}) AS signature"
    )


def _fine_signatures(names: DataFrame) -> DataFrame:
    """Return a row per name and signature. Unlike segment signatures, these depend on the whole name."""
    names_with_text = spread(names, *_PERSON_KEY).selectExpr("*", "name AS text")
    # The length ranges overlap so that any two similar names fall in at least one range together.
    short_names = names_with_text.where(
        f"length(text) <= {LONG_NAME + MAX_EDIT_DISTANCE}"
    )
    long_names = names_with_text.where(f"length(text) > {LONG_NAME}")
    return _deletion_variants(short_names).union(_char_class_variants(long_names))


def _find_skewed_signatures(signatures: DataFrame) -> LookupTable:
    """Return signatures with too many names for one block, with the number of blocks needed as ``parts``."""
    block_counts = signatures.groupBy("signature").agg(
        expr(f"ceil(count(*) / {NAMES_PER_BLOCK}) AS parts")
    )
    return LookupTable(block_counts.where("parts > 1"), ["signature"])


def _prepare_join_side(
    signatures: DataFrame, side: str, join_key: str = "signature"
) -> DataFrame:
    columns = (f"{column} AS {column}_{side}" for column in _NAME_COLUMNS)
    return signatures.selectExpr(*columns, f"{join_key} AS signature_{side}")


def _join_and_compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join on signature and keep similar names. Side ``a`` is the shorter name, with ties broken lexicographically."""
    # Sorting on one numeric key is far cheaper than on several columns, so dates are compared after
    # the join. Spark's size estimate ignores the explode, so the merge hint prevents a broadcast join.
    return (
        a.join(b.hint("merge"), expr("signature_a = signature_b"))
        .where(
            "length(name_a) < length(name_b) OR length(name_a) = length(name_b) AND name_a < name_b"
        )
        .where("datediff(date_of_birth_a, date_of_birth_b) = 0")
        .selectExpr(
            "date_of_birth_a AS date_of_birth",
            "name_a",
            "blocks_a",
            "name_b",
            "blocks_b",
            f"levenshtein(name_a, name_b, {MAX_EDIT_DISTANCE}) AS edit_distance",
        )
        .where("edit_distance >= 0")
    )


def _match_by_fine_signatures(names: DataFrame) -> DataFrame:
    signatures = _fine_signatures(names)
    signatures = _find_skewed_signatures(signatures).join(signatures, ["name"], "left")
    # Salt the join: replicate each name to every block pair that includes its own block, so one task compares each pair.
    own_salt = "pmod(xxhash64(name), coalesce(parts, 1))"
    other_salt = "explode(sequence(0L, coalesce(parts, 1) - 1))"
    signatures = signatures.selectExpr(
        "*", f"{own_salt} AS own", f"{other_salt} AS other"
    )
    return _join_and_compare(
        _prepare_join_side(signatures, "a", "xxhash64(signature, own, other)"),
        _prepare_join_side(signatures, "b", "xxhash64(signature, other, own)"),
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return pairs of distinct names with the same birth date that are within ``MAX_EDIT_DISTANCE``."""
    num_partitions = get_num_partitions(
        names.sparkSession, names.count() * len(_PROBE_POSITIONS)
    )
    # At most one row per calendar day, which bounds the broadcast size.
    skewed_dates = (
        names.groupBy("date_of_birth").count().where(f"count > {NAMES_PER_BLOCK}")
    )
    skewed_date_probes = _segment_signatures(
        names.join(broadcast(skewed_dates), "date_of_birth", "left_semi"),
        _PROBE_POSITIONS,
    )
    skewed_signatures = _find_skewed_signatures(skewed_date_probes)

    partitioned_names = names.repartition(num_partitions, *_PERSON_KEY)
    index_side, probe_side = _segment_signatures(
        partitioned_names, _INDEX_POSITIONS
    ), _segment_signatures(partitioned_names, _PROBE_POSITIONS)
    if not skewed_signatures.is_empty:
        index_side, probe_side = (
            skewed_signatures.join(segments, ["name"], "left_anti")
            for segments in (index_side, probe_side)
        )
    pairs = _join_and_compare(
        _prepare_join_side(index_side, "a").repartition(num_partitions, "signature_a"),
        _prepare_join_side(probe_side, "b").repartition(num_partitions, "signature_b"),
    )
    if not skewed_signatures.is_empty:
        # A name also probes its own segments, so this includes both names of any pair sharing a skewed segment.
        skewed_names = (
            skewed_signatures.join(skewed_date_probes, ["name"], "left_semi")
            .select(*_NAME_COLUMNS)
            .distinct()
        )
        pairs = pairs.union(_match_by_fine_signatures(materialize(skewed_names)))
    return pairs.distinct()


def find_near_duplicates(enrollments: DataFrame) -> DataFrame:
    """Return near-duplicate member pairs and their edit distance, using each member's latest record."""
    member_records = enrollments.where(all_non_empty("member_id")).select(
        "member_id", "date_of_birth", "first_name", "last_name", *ENROLLMENT_ORDER
    )
    members = materialize(
        newest(member_records, ["member_id"], ENROLLMENT_ORDER)
        .where(
            all_non_empty("first_name", "last_name") & col("date_of_birth").isNotNull()
        )
        .selectExpr(
            "member_id",
            "date_of_birth",
            "lower(concat(first_name, ' ', last_name)) AS name",
        )
    )
    name_lookup = LookupTable(
        members.groupBy(*_PERSON_KEY).agg(
            expr("count(*) AS members"),
            expr(f"ceil(count(*) / {MEMBERS_PER_BLOCK}) AS blocks"),
        ),
        _PERSON_KEY,
    )
    pair_columns = [
        f"{column} AS {column}_{side}" for side in "ab" for column in ("name", "blocks")
    ]
    exact_matches = name_lookup.table.where("members > 1").selectExpr(
        "date_of_birth", *pair_columns, "0 AS edit_distance"
    )
    block_pairs = (
        _find_similar_names(name_lookup.table.drop("members"))
        .unionByName(exact_matches)
        .selectExpr("*", "explode(sequence(0L, blocks_a - 1)) AS block_a")
        .selectExpr("*", "explode(sequence(0L, blocks_b - 1)) AS block_b")
    )

    pairs = block_pairs
    members_with_blocks = name_lookup.join(members, ["member_id"])
    for side in "ab":
        side_members = members_with_blocks.selectExpr(
            "date_of_birth",
            f"name AS name_{side}",
            f"pmod(xxhash64(member_id), blocks) AS block_{side}",
            f"member_id AS {side}",
        )
        pairs = pairs.join(
            side_members, ["date_of_birth", f"name_{side}", f"block_{side}"]
        )
    return pairs.where("edit_distance > 0 OR a < b").selectExpr(
        "least(a, b) AS member_id_a",
        "greatest(a, b) AS member_id_b",
        "date_of_birth",
        "edit_distance",
    )


@keeps_only_result
def near_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of member ids in ``data_dir`` that are likely the same person, allowing for name typos."""
    return find_near_duplicates(read_table(spark, data_dir, "enrollments"))
