"""Tests that fuzzy record linkage detects injected duplicate registrations. All personal data is synthetic."""

import random
import string
from itertools import combinations, product

import pytest

from flightmart.plans.identity import linkage
from flightmart.plans.identity.linkage import prepare_linkage_records, score_pairs
from flightmart.plans.identity.queries import passenger_fuzzy_linkage
from flightmart.sources.tables import read_delivered
from tests.odd_data import read_rows, write_tables

PEOPLE, REPEATS = 900, 240


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory):
    """Write passengers where row ``1000 + n`` duplicates row ``n`` and rows from 2000 on are similar non-matches.

    Three of the latter are true duplicates. Rows 2006 and 2008 duplicate the preceding row, in a household whose
    phone was first registered by a third person. Row 2009 duplicates 509 with typos in the phone and Aadhaar ID.
    """
    rng = random.Random(6)

    def random_string(alphabet=string.ascii_lowercase, length=8):
        return "".join(rng.choices(alphabet, k=length))

    def make_person(n):
        email = "groups@agency.test" if n % 3 == 0 else f"{random_string()}@mail.test"
        identifiers = {
            "phone": "+99-" + random_string(string.digits, 10),
            "aadhaar_id": random_string(string.digits, 12),
        }
        return {
            "row_id": n,
            "passenger_id": f"P{n}",
            "first": random_string() + "e",
            "last": random_string(),
            "email": email,
            **identifiers,
        }

    people = [make_person(n) for n in range(PEOPLE)]
    passports = {p["passenger_id"]: "Z" + random_string(string.digits) for p in people}
    rows = list(people)
    for n, original in enumerate(people[:REPEATS]):
        first_name = rng.choice(
            [
                original["first"][:-1],
                f" {original['first'].upper()}",
                original["first"].replace("e", "é"),
            ]
        )
        duplicate = make_person(1000 + n) | {
            "first": first_name,
            "last": original["last"],
        }
        if n % 3 == 0:
            passports[duplicate["passenger_id"]] = passports[
                original["passenger_id"]
            ].lower()
        else:
            partial_identifiers = {
                "phone": original["phone"][5:],
                "aadhaar_id": "XXXX" + original["aadhaar_id"][4:],
            }
            duplicate.update(
                [
                    rng.choice(
                        [
                            *partial_identifiers.items(),
                            ("email", original["email"].upper()),
                        ]
                    )
                ]
            )
        rows.append(duplicate)
    rows += [
        make_person(2000) | {"passenger_id": "P500"},
        make_person(2002)
        | {"last": people[502]["last"], "phone": people[502]["phone"]},
        make_person(2003)
        | {"first": people[503]["first"], "last": people[503]["last"]},
        make_person(2005)
        | {
            "first": "housemate",
            "last": people[505]["last"],
            "phone": people[505]["phone"],
        },
        make_person(2006)
        | {
            "first": "housemat",
            "last": people[505]["last"],
            "phone": people[505]["phone"],
        },
        make_person(2007)
        | {
            "first": "Katherine",
            "last": people[508]["last"],
            "phone": people[508]["phone"],
        },
        make_person(2008)
        | {
            "first": "Catherine",
            "last": people[508]["last"],
            "phone": people[508]["phone"],
        },
    ]
    typos = {
        field: people[509][field][:-1] + str(9 - int(people[509][field][-1]))
        for field in ("phone", "aadhaar_id")
    }
    rows.append(
        make_person(2009)
        | {"first": people[509]["first"], "last": people[509]["last"], **typos}
    )
    tables = {
        "passengers": [tuple(row.values()) for row in rows] + [(3000, *[None] * 6)],
        "bookings": [
            (n, f"B{n}", None, passenger_id, None, passports[passenger_id], None, None)
            for n, passenger_id in enumerate(passports)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("people"), tables)


@pytest.fixture(scope="module")
def agency_dir(tmp_path_factory):
    """Write synthetic customers of two agencies, padded to 60,000 rows with blank records.

    Rows 0 to 299 share only an email and a phone, and row ``1000 + n`` duplicates customer ``n`` under another ID.
    Rows 300 to 599 share all four identifiers, so some pairs are likely matches even without a name match.
    """
    rng = random.Random(7)
    names = {
        n: ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(2)]
        for n in range(600)
    }
    names |= {
        1000: names[0],
        1001: ["xy" + names[1][0], names[1][1][2:]],
        1002: [names[2][0], None],
    }
    names |= {301: [names[300][0], "other"], 302: [None, None], 303: ["single", None]}

    def make_identifiers(n):
        if 300 <= n < 600:
            return "desk@tours.test", "+99-7777700002", "999900001111"
        return (
            "groups@agency.test",
            "+99-5555512341",
            "".join(rng.choices(string.digits, k=12)) if n < 300 else None,
        )

    rows = [(n, f"P{n}", *name, *make_identifiers(n)) for n, name in names.items()]
    tables = {
        "passengers": rows
        + [(n, f"P{n}", *[None] * 5) for n in range(60_000) if n not in names],
        "bookings": [
            (n, f"B{n}", None, f"P{n}", None, "Z00000001", None, None)
            for n in range(300, 600)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("agency"), tables)


@pytest.fixture(scope="module")
def links(spark, people_dir):
    return passenger_fuzzy_linkage(spark, people_dir).collect()


@pytest.fixture(scope="module")
def agency_links(spark, agency_dir):
    return passenger_fuzzy_linkage(spark, agency_dir).collect()


@pytest.mark.parametrize("data", ["people_dir", "sample_dir"])
def test_blocking_retains_all_likely_matches_between_profiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records_df, _ = prepare_linkage_records(
        *(read_delivered(spark, data_dir, name) for name in ("passengers", "bookings"))
    )
    profiles_df = records_df.filter("row_id = profile").select("row_id")
    all_pairs_df = (
        profiles_df.repartition(8)
        .crossJoin(profiles_df.toDF("first_row_id"))
        .filter("row_id > first_row_id")
    )
    expected, actual = (
        set(
            scored_df.filter("match_probability >= 0.5")
            .select("row_id", "matched_row_id")
            .collect()
        )
        for scored_df in (
            score_pairs(all_pairs_df, records_df),
            passenger_fuzzy_linkage(spark, data_dir),
        )
    )
    assert expected and expected <= actual


def test_detects_duplicates_without_false_positives(links):
    likely_matches = {
        (link.row_id, link.matched_row_id)
        for link in links
        if link.match_probability >= 0.5
    }
    assert likely_matches == {(1000 + n, n) for n in range(REPEATS)} | {
        (2006, 2005),
        (2008, 2007),
        (2009, 509),
    }


def test_detects_duplicates_sharing_only_agency_email_and_phone(agency_links):
    findings = {
        (link.row_id, link.matched_row_id): link.finding
        for link in agency_links
        if link.matched_row_id < 300
    }
    assert findings == {(1000 + n, n): "one_person_several_ids" for n in range(3)}


def test_splitting_large_blocks_by_name_retains_all_likely_matches(
    spark, agency_dir, agency_links
):
    records_df, _ = prepare_linkage_records(
        *(
            read_delivered(spark, agency_dir, name)
            for name in ("passengers", "bookings")
        )
    )
    customers_df = records_df.filter("email is not null").select("row_id")
    all_pairs_df = (
        customers_df.repartition(8)
        .crossJoin(customers_df.toDF("first_row_id"))
        .filter("row_id > first_row_id")
    )
    expected_df = (
        score_pairs(all_pairs_df, records_df)
        .filter("match_probability >= 0.5")
        .select("row_id", "matched_row_id")
    )
    actual = {
        (link.row_id, link.matched_row_id)
        for link in agency_links
        if link.match_probability >= 0.5
    }
    assert actual == set(expected_df.collect()) >= {(301, 300), (302, 300), (303, 300)}


def test_all_similar_names_in_large_email_block_are_scored_across_tiles(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(linkage, "TILE_PROFILES", 40)
    # Generate names from a two-letter alphabet to cover every edit operation at every position.
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    names = [(word, "solano") for word in words] + [(None, word) for word in words]
    rows = [
        (n, f"P{n}", *name, "groups@agency.test", None, None)
        for n, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, {"passengers": rows, "bookings": []})
    pairs_df = spark.createDataFrame(
        [(*a, *b) for a, b in combinations(enumerate(words), 2)], ["i", "a", "j", "b"]
    )
    similar_pairs = pairs_df.filter(
        "levenshtein(a, b) <= least(length(a), length(b)) / 3"
    ).collect()
    actual = (
        passenger_fuzzy_linkage(spark, data_dir)
        .select("row_id", "matched_row_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        (pair.j + offset, pair.i + offset)
        for pair in similar_pairs
        for offset in (0, len(words))
    )


def test_shared_identifier_blocks_are_not_duplicated_per_character(spark, tmp_path):
    # The email address is synthetic.
    rows = [
        (n, f"P{n}", name, "solano", "thesolanohousehold@mail.test", None, None)
        for n, name in enumerate("abc")
    ]
    data_dir = write_tables(tmp_path, {"passengers": rows, "bookings": []})
    records_df, blocks_df = prepare_linkage_records(
        *(read_delivered(spark, data_dir, name) for name in ("passengers", "bookings"))
    )
    assert blocks_df.count() == 2
    assert (
        records_df.select("frequency.same_email", "frequency.similar_email").collect()
        == [(3, 3)] * 3
    )


def test_counting_skewed_blocks_in_slices_preserves_scores(
    spark, agency_dir, agency_links, as_if_large, monkeypatch
):
    monkeypatch.setattr(linkage, "SLICE_PROFILES", 290)
    assert sorted(passenger_fuzzy_linkage(spark, agency_dir).collect()) == sorted(
        agency_links
    )


def test_candidate_pair_count_stays_linear_with_shared_email(links):
    assert len(links) < 2 * (PEOPLE + REPEATS)


def test_pairs_are_classified_and_sorted_by_descending_probability(links):
    probabilities = [link.match_probability for link in links]
    findings = {(link.row_id, link.matched_row_id): link.finding for link in links}
    assert probabilities == sorted(probabilities, reverse=True)
    assert findings[1001, 1] == "one_person_several_ids"
    assert findings[2000, 500] == "one_id_several_people"
    assert findings[2002, 502] == "unrelated"


def test_every_id_conflict_is_scored(spark, odd_dir, as_if_large):
    first_row_ids, conflicts = {}, set()
    for row in sorted(read_rows(odd_dir, "passengers"), key=lambda row: row["row_id"]):
        first_row_id = first_row_ids.setdefault(row["passenger_id"], row["row_id"])
        if row["passenger_id"] is not None and first_row_id != row["row_id"]:
            conflicts.add((row["row_id"], first_row_id))
    scored_pairs = passenger_fuzzy_linkage(spark, odd_dir).collect()
    assert conflicts <= {(link.row_id, link.matched_row_id) for link in scored_pairs}
    assert all(0 <= link.match_probability <= 1 for link in scored_pairs)
