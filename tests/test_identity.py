"""Compare connected components and near-duplicate detection with brute force on hubs, chains and skewed dates."""

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations, product

import pytest

from tests.support import (
    connect_duckdb,
    make_enrollment,
    logged_tasks,
    collect_sorted_rows,
    write_table,
)
from widthwise.identity import near_duplicates
from widthwise.identity.clusters import household_clusters, member_identity_clusters
from widthwise.operators import components


def group_into_clusters(pairs) -> set[frozenset]:
    clusters = defaultdict(set)
    for member, label in pairs:
        clusters[label].add(member)
    return set(map(frozenset, clusters.values()))


def test_connected_components_on_long_chain_hub_and_random_graph(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 50)
    rng = random.Random(5)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(1500)] + [
        ("hub", f"h{n}") for n in range(800)
    ]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(260)]

    component_by_vertex = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        merged = component_by_vertex[a] | component_by_vertex[b]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    actual = components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert len(actual) == len(component_by_vertex)
    assert group_into_clusters(actual) == set(
        map(frozenset, component_by_vertex.values())
    )


def test_members_link_transitively_by_ssn_and_name_but_not_placeholders(
    spark, tmp_path
):
    # All people and SSNs are synthetic.
    birth_date = {"date_of_birth": date(1980, 1, 1)}
    ssn = {"social_security_number": "900000001"}
    placeholder_fields = {
        "social_security_number": "999999999",
        "address1": "1 Works Yard",
        "country": "USA",
    }
    rows = [
        make_enrollment(1, "b", **ssn),
        make_enrollment(2, "c", first_name="ZOË", last_name="A b", **birth_date, **ssn),
        make_enrollment(3, "a", first_name="zoë", last_name="a B", **birth_date),
        make_enrollment(4, "d", first_name="zoë a", last_name="b", **birth_date),
        make_enrollment(5, "e", last_name="x", **placeholder_fields),
        make_enrollment(6, "f", last_name="y", **placeholder_fields),
        make_enrollment(7, "", **ssn),
    ]
    write_table(tmp_path, "enrollments", rows)
    assert collect_sorted_rows(member_identity_clusters(spark, str(tmp_path))) == [
        *((member, "a", 3) for member in "abc"),
        *((member, member, 1) for member in "def"),
    ]
    household_clusters(spark, str(tmp_path), f"{tmp_path}/mapping")
    mapping_df = spark.read.parquet(f"{tmp_path}/mapping")
    assert collect_sorted_rows(mapping_df, "member_id", "household_id") == [
        (member, member) for member in "abcdef"
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def brute_force_close_pairs(data_dir: str) -> set[tuple]:
    latest_enrollments = connect_duckdb(data_dir).sql("""
        SELECT member_id, date_of_birth, first_name, last_name FROM enrollments WHERE member_id != ''
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, enrollment_id DESC) = 1
        ORDER BY member_id""")
    members_by_birth_date = defaultdict(list)
    for member_id, birth_date, first_name, last_name in latest_enrollments.fetchall():
        if birth_date and first_name and last_name:
            members_by_birth_date[birth_date].append(
                (member_id, f"{first_name} {last_name}".lower())
            )
    return {
        (id_a, id_b, birth_date, distance)
        for birth_date, members in members_by_birth_date.items()
        for (id_a, name_a), (id_b, name_b) in combinations(members, 2)
        if abs(len(name_a) - len(name_b)) <= 2
        and (distance := edit_distance(name_a, name_b)) <= 2
    }


def assert_finds_every_pair(spark, data_dir: str) -> None:
    actual = collect_sorted_rows(
        near_duplicates.near_duplicate_members(spark, data_dir)
    )
    expected = brute_force_close_pairs(data_dir)
    assert len(actual) == len(expected) > 0 and set(actual) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_near_duplicates_match_brute_force(spark, request, tables):
    assert_finds_every_pair(spark, request.getfixturevalue(tables))


def test_near_duplicates_with_skewed_birth_dates(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "NAMES_PER_BLOCK", 4)
    rng = random.Random(9)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # Synthetic names from one letter to very long, some at the length threshold between the two matching strategies.
    names = [
        ("a", "b"),
        ("Maria", "Stone"),
        ("Wolfeschlegel" * 3, "abc"),
        ("x", "Featherstonehaugh" * 3),
    ]
    names += [("Cholmondeley" * 3, "jpqz"), ("Cholmondeley" * 3, "Wu")]
    rows = []
    for n in range(360):
        first_name, last_name = map(add_typos, rng.choice(names))
        birth_date = date(1900, 1, 1 + (n % 20 == 0))
        rows.append(
            make_enrollment(
                n,
                f"M{n}",
                first_name=first_name,
                last_name=last_name,
                date_of_birth=birth_date,
            )
        )
    rows.append(make_enrollment(999, "M1", loaded_at=datetime(2024, 1, 1)))
    write_table(tmp_path, "enrollments", rows)
    assert_finds_every_pair(spark, str(tmp_path))


def test_shuffle_records_per_name_are_bounded_when_many_names_share_birth_date(
    spark, tmp_path
):
    # Random synthetic names, 100 per birth date. Every tenth has a near duplicate with one letter deleted.
    rng, rows = random.Random(3), []
    for n in range(500):
        first_name, last_name = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2)
        )
        shared_fields = {
            "last_name": last_name,
            "date_of_birth": date(1980, 1, 1 + n // 100),
        }
        rows.append(make_enrollment(n, f"M{n}", first_name=first_name, **shared_fields))
        if n % 10 == 0:
            rows.append(
                make_enrollment(
                    1000 + n, f"T{n}", first_name=first_name[1:], **shared_fields
                )
            )
    write_table(tmp_path, "enrollments", rows)
    with logged_tasks(spark, tmp_path) as tasks:
        assert_finds_every_pair(spark, str(tmp_path))
    assert (
        len(rows)
        < sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        < 30 * len(rows)
    )


@pytest.mark.parametrize("names_per_block", [40, 10_000])
def test_finds_edits_at_any_position_regardless_of_segment_frequency(
    spark, tmp_path, monkeypatch, names_per_block
):
    monkeypatch.setattr(near_duplicates, "NAMES_PER_BLOCK", names_per_block)
    # Synthetic names: every pair of short words over a two-character alphabet.
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("a😀", repeat=length)
    ]
    rows = [
        make_enrollment(
            n,
            f"M{n}",
            first_name=first_name,
            last_name=last_name,
            date_of_birth=date(1980, 1, 1),
        )
        for n, (first_name, last_name) in enumerate(product(words, words[:14]))
    ]
    write_table(tmp_path, "enrollments", rows)
    assert_finds_every_pair(spark, str(tmp_path))
