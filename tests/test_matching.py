"""Test the graph, similarity and bin-packing algorithms against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duesbook.operators.graphs import connected_components, resolve_pointer_chains
from duesbook.operators.similarity import find_similar_texts
from duesbook.plans.matching.allocation import allocate_payments, pack_best_fit
from duesbook.plans.matching.identities import find_similar_members
from duesbook.plans.matching.strays import with_typo_candidates
from duesbook.schemas import FEES, MEMBERS, PAYMENTS
from tests.support.books import GOLDEN_FEES
from tests.support.rows import AS_OF, bag, make_fee, make_df, member, payment
from tests.support.sql import connect


def test_resolve_pointer_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 2000), 300)
    pointers = {node: rng.randrange(220) for node in range(200)} | dict(
        zip(chain, chain[1:])
    )
    pointers |= {500: 501, 501: 502, 502: 500, 503: 500, 504: 504}

    def follow_chain(node):
        for hops in range(1, len(pointers) + 1):
            if (node := pointers[node]) not in pointers:
                return node, hops
        return None, None

    resolved = resolve_pointer_chains(
        make_df(spark, "node long, target long", pointers.items())
    )
    assert bag(resolved) == bag((node, *follow_chain(node)) for node in pointers)


def test_connected_components_handles_paths_stars_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 2000), 120)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + list(
        zip(path, path[1:])
    )
    edges += [(900, leaf) for leaf in range(800, 840)] + [
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert bag(connected_components(make_df(spark, "a long, b long", edges))) == bag(
        expected
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize(("max_edits", "bucket_size"), [(1, 64), (2, 64), (2, 3)])
def test_find_similar_texts_returns_all_matches_regardless_of_bucket_size(
    spark, max_edits, bucket_size
):
    rng = random.Random(3)
    texts = {
        (rng.randrange(2), "".join(rng.choices("aø𝒳", [5, 2, 1], k=rng.randrange(11))))
        for _ in range(500)
    }
    texts |= {(0, "a" * 200 + suffix) for suffix in ("", "x", "xyz")}
    expected = [
        (left_block, *sorted((left, right)), distance)
        for (left_block, left), (right_block, right) in combinations(texts, 2)
        if left_block == right_block
        and (distance := edit_distance(left, right)) <= max_edits
    ]
    matches = find_similar_texts(
        make_df(spark, "day int, name string", texts),
        ["day"],
        "name",
        max_edits,
        bucket_size,
    )
    assert bag(
        (day, *sorted((a, b)), distance) for day, a, b, distance in matches.collect()
    ) == bag(expected)


def test_typo_candidates_differ_by_one_substitution_or_adjacent_transposition(spark):
    def is_typo(left, right):
        diff_indices = [i for i, (a, b) in enumerate(zip(left, right)) if a != b]
        if len(left) != len(right) or any(
            "-" in (left[i], right[i]) for i in diff_indices
        ):
            return False
        return len(diff_indices) == 1 or (
            len(diff_indices) == 2
            and diff_indices[1] - diff_indices[0] == 1
            and sorted(left) == sorted(right)
        )

    numbers = [0, 7, 10, 112, 909, -1, -105]
    expected = [
        (n, candidate)
        for n in numbers
        for candidate in range(-999, 1000)
        if is_typo(str(n), str(candidate))
    ]
    assert bag(
        with_typo_candidates(
            make_df(spark, "n long", [(n,) for n in numbers]), "n", "near"
        )
    ) == bag(expected)


counts_by_sum = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=6)


@settings(max_examples=300)
@given(payments=counts_by_sum, fees=counts_by_sum)
def test_pack_best_fit_on_counts_matches_per_payment_packing(payments, fees):
    expected_balances = sorted(Counter(fees).elements())
    for cents in sorted(Counter(payments).elements(), reverse=True):
        if candidates := [balance for balance in expected_balances if balance >= cents]:
            expected_balances[expected_balances.index(min(candidates))] -= cents

    balances = {
        (cents, i + 1): cents for cents, count in fees.items() for i in range(count)
    }
    unallocated = {
        (cents, i + 1) for cents, count in payments.items() for i in range(count)
    }
    for run in pack_best_fit(payments, fees):
        for offset in range(run.fees * run.per_fee):
            unallocated.remove((run.cents, run.first_payment + offset))
            balances[run.open_cents, run.first_fee + offset // run.per_fee] -= run.cents
    assert sorted(balances.values()) == sorted(expected_balances)


def test_allocates_payments_to_best_fit_fees(spark):
    members = [member(1), member(2), member(3, "1.3.2012"), member(4), member(50)]
    payments = [payment(1, 450), payment(4, 900), payment(77, 900)] + [
        payment(50, 5000)
    ] * 60
    payments += [
        payment(None, 450),
        payment(50, 900),
        payment(None, -5),
        payment(None, None),
        payment(None, 1, 2023),
    ]
    payments += [payment(None, 200)] * 3
    tables = (
        make_df(spark, MEMBERS, members),
        make_df(spark, FEES, GOLDEN_FEES),
        make_df(spark, PAYMENTS, payments),
    )
    allocated = allocate_payments(*tables, AS_OF).select(
        "amount", "member_id", "open_amount"
    )
    unallocated = [(amount, None, None) for amount in [5000] * 60 + [-5, None, 1, 200]]
    assert bag(allocated) == bag(
        [(450, 1, 450), (900, 2, 900), (200, 3, 400), (200, 3, 400), *unallocated]
    )


@pytest.mark.parametrize(("office_payments", "named"), [(60, None), (1, 50)])
def test_allocation_skips_weekly_instalments_and_settles_unpaid_gap_year(
    spark, office_payments, named
):
    fees = make_df(
        spark,
        FEES,
        [make_fee("Senior", period, 530, "18+") for period in range(2020, 2025)],
    )
    payments = [payment(1, 10)] * 53 + [
        payment(2, 530, period) for period in (2021, 2023, 2024)
    ]
    payments += [payment(50, 530, 2022)] * office_payments + [payment(None, 530, 2020)]
    members = make_df(spark, MEMBERS, map(member, [1, 2, 50]))
    allocated = allocate_payments(
        members, fees, make_df(spark, PAYMENTS, payments), AS_OF, named
    )
    expected = [
        (50, 2022, 2),
        *[(50, 2022, None)] * (office_payments - 1),
        (None, 2020, None),
    ]
    assert bag(allocated.select("booked_member_id", "period", "member_id")) == bag(
        expected
    )


def test_pairs_for_skewed_name_are_distributed_across_partitions(shuffling_spark):
    same_name_members = make_df(
        shuffling_spark, MEMBERS, [member(i, "01.01.1900") for i in range(3000)]
    )
    pairs = find_similar_members(same_name_members, AS_OF).filter(
        "member_id_a < member_id_b"
    )
    stats = pairs.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.col("member_id_a") * F.col("member_id_b"))
    )
    _, partition_sizes, checksums = zip(*stats.collect())
    assert (
        sum(partition_sizes) == 4_498_500
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert 2 * sum(checksums) == sum(range(3000)) ** 2 - sum(i**2 for i in range(3000))


@pytest.mark.parametrize("folder", ["medium", "awkward", "lopsided"])
def test_allocation_is_maximal_without_reusing_payments_or_overpaying_fees(
    result_of, folders, folder
):
    conn = connect(folders[folder], "valid_members", "fee_bands")
    collective_sql = """SELECT member_id FROM payments SEMI JOIN members USING (member_id)
        GROUP BY member_id ORDER BY count(*) DESC, member_id LIMIT 1"""
    conn.sql(collective_sql).create_view("collective")
    anonymous_rows = conn.sql(
        "FROM payments WHERE member_id IS NULL OR member_id IN (FROM collective)"
    ).fetchall()
    open_balances = conn.sql(
        """WITH paid AS (
            SELECT member_id, period, sum(amount) AS paid FROM payments
            WHERE period BETWEEN (SELECT min(period) FROM fees) AND (SELECT max(period) FROM fees) GROUP BY ALL
        ), due AS (
            SELECT member_id, unnest(generate_series(min(period), max(period))) AS period FROM paid GROUP BY member_id
            UNION SELECT member_id, 2024 FROM members
        )
        SELECT member_id, period, min(fee) - coalesce(any_value(paid), 0) AS balance
        FROM due JOIN valid_members USING (member_id) JOIN fee_bands USING (period)
        LEFT JOIN paid USING (member_id, period) ANTI JOIN collective USING (member_id)
        WHERE age BETWEEN min_age AND coalesce(max_age, age) GROUP BY member_id, period HAVING balance > 0"""
    ).fetchall()
    balances_by_period = defaultdict(dict)
    for member_id, period, balance in open_balances:
        balances_by_period[period][member_id] = balance

    result = result_of("allocate_anonymous_payments", folder)
    assert bag(
        result.select(["booked_member_id", "amount", "period", "paid_date"])
    ) == bag(anonymous_rows)
    for row in result.to_pylist():
        if row["member_id"] is not None:
            balances_by_period[row["period"]][row["member_id"]] -= row["amount"]
    assert all(
        remaining >= 0
        for balances in balances_by_period.values()
        for remaining in balances.values()
    )
    for row in result.to_pylist():
        if row["member_id"] is None and (row["amount"] or 0) > 0:
            assert row["amount"] > max(
                balances_by_period[row["period"]].values(), default=0
            )
