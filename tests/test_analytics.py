"""Test top-k searches against brute force on skewed data, and approximate aggregates against exact values."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from matchlake.analytics import friends, partners, queries, similarity
from matchlake.analytics.block_scoring import best_per_block
from matchlake.analytics.engagement import ROLES, find_heavy_hitters
from matchlake.quality import queries as quality
from matchlake.quality.accounts import sample_per_gender
from matchlake.sql_files import read_sql
from tests.support import (
    assert_tables_equal,
    make_df,
    rows,
    run_sql,
    user,
    values,
    collect_job_metrics,
)


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request, folders):
    return folders[request.param]


@pytest.mark.parametrize(("head_size", "page_size"), [(1_000, 128), (9, 128), (3, 2)])
def test_partner_suggestions_match_sql_when_town_spans_many_blocks(
    make_data, head_size, page_size
):
    rng = random.Random(3)
    user_ids = range(120)

    def sample_pairs(choices, max_per_user):
        return [
            (uid, choice)
            for uid in user_ids
            for choice in rng.sample(choices, rng.randint(0, max_per_user))
        ]

    data = make_data(
        nutzer=[
            user(
                uid,
                plz="1",
                ort="big" if uid < 110 else "small",
                geschlecht_id=rng.randint(1, 2),
            )
            for uid in user_ids
        ],
        interessiert_an=sample_pairs(range(1, 4), 3),
        nutzer_hobby=sample_pairs(range(6), 3),
        nutzer_hobby_praeferenz=[
            (*pair, rng.choice([None, -101, -50, 0, 50, 100]))
            for pair in sample_pairs(range(6), 4)
        ],
        likes=sorted(
            {*sample_pairs(user_ids, 15), *((0, other) for other in range(100))}
        ),
    )
    actual = partners.suggest_partners(
        data, head_size=head_size, block_size=7, page_size=page_size
    )
    assert_tables_equal(actual, run_sql(read_sql("partner_suggestions"), data.root))


def test_partner_search_scores_only_first_page_when_all_users_require_same_trait(
    make_data, monkeypatch
):
    user_ids = range(3_000)
    top_raters = range(2_990, 3_000)
    comparison_counts = []
    data = make_data(
        nutzer=[user(uid, plz="1", ort="big", geschlecht_id=1) for uid in user_ids],
        interessiert_an=[(uid, 1) for uid in user_ids],
        nutzer_hobby=[(uid, 7) for uid in user_ids],
        nutzer_hobby_praeferenz=[
            (uid, 7, 100 if uid in top_raters else uid % 90) for uid in user_ids
        ],
    )

    def best_per_block_spy(seekers, candidates, **options):
        if "rater" in options["group"]:
            key_dfs = (df.select(*options["group"]) for df in (seekers, candidates))
            seeker_counts, candidate_counts = (Counter(rows(df)) for df in key_dfs)
            comparison_counts.append(
                sum(
                    count * candidate_counts[key]
                    for key, count in seeker_counts.items()
                )
            )
        return best_per_block(seekers, candidates, **options)

    monkeypatch.setattr(partners, "best_per_block", best_per_block_spy)
    actual = partners.suggest_partners(data, head_size=100)
    assert values(actual.filter("nutzer_id = 0"), "candidate_id") == [*top_raters[:5]]
    assert 0 < sum(comparison_counts) <= 3 * len(user_ids) * partners.FIRST_PAGE_SIZE


@pytest.mark.parametrize(("hub_degree", "hubs_per_user"), [(1_000, 8), (12, 8), (3, 2)])
def test_friend_suggestions_match_brute_force_with_hubs(
    spark, hub_degree, hubs_per_user
):
    rng = random.Random(4)
    user_ids = range(150)
    pairs = [
        *(
            (hub, other)
            for hub, degree in ((70, 120), (3, 60), (140, 40), (9, 20))
            for other in rng.sample(user_ids, degree)
        ),
        *(rng.sample(user_ids, 2) for _ in range(120)),
        *((149, other) for other in range(30)),
    ]
    statuses = {
        tuple(sorted(pair)): rng.choice(["accepted"] * 5 + [None])
        for pair in pairs
        if len({*pair}) == 2
    }
    adjacency = {
        u: {v for v in user_ids if statuses.get((min(u, v), max(u, v))) == "accepted"}
        for u in user_ids
    }
    expected = []
    for uid in user_ids:
        candidates = [
            other
            for other in user_ids
            if other != uid and tuple(sorted((uid, other))) not in statuses
        ]
        ranked = sorted(
            (-len(adjacency[uid] & adjacency[other]), other) for other in candidates
        )
        expected += [
            (uid, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(ranked[:3], 1)
            if neg_count
        ]

    friendships = make_df(
        spark, "freundschaften", [(*pair, status) for pair, status in statuses.items()]
    )
    assert (
        rows(friends.suggest_friends(friendships, 3, hub_degree, hubs_per_user))
        == expected
    )


def test_hub_candidates_scale_linearly_with_friendships(spark):
    def count_candidates(num_users):
        rng = random.Random(num_users)
        edges = [
            (uid, hub)
            for uid in range(40, num_users)
            for hub in rng.sample(range(40), 4)
        ]
        hub_edges = make_df(spark, "user long, friend long", edges)
        return friends.find_hub_candidates(
            hub_edges, hub_edges.toDF("user", "candidate"), 3
        ).count()

    assert count_candidates(8_000) < 2.5 * count_candidates(4_000)


def test_shuffle_scales_linearly_for_users_with_many_hubs(spark):
    def measure_job(num_users):
        rng = random.Random(num_users)
        edges = [
            (hub, 20 + i, "accepted")
            for i in range(num_users)
            for hub in rng.sample(range(20), 9)
        ]
        return collect_job_metrics(
            spark,
            lambda: friends.suggest_friends(
                make_df(spark, "freundschaften", edges)
            ).count(),
        )

    assert measure_job(1000).shuffled_rows < 2.5 * measure_job(500).shuffled_rows


def test_profile_pages_match_expected_rows(spark, make_data):
    data = make_data(
        nutzer=[user(1, vorname="Kim", ort="Graz"), user(2), user(10)],
        hobby=[(1, "Yoga"), (2, "Angeln"), (3, "Ärzte"), (4, "Zoo")],
        nutzer_hobby=[(1, 3), (1, 1), (1, 1), (1, 2), (1, 99)],
        nutzer_hobby_praeferenz=[
            (1, 1, 50),
            (1, 2, 50),
            (1, 3, 100),
            (1, 4, 101),
            (2, 1, -1),
            (2, 4, -9),
            (2, 2, 0),
        ],
        stored_pictures=[
            (3, None, True, None, 1),
            (4, None, None, "", 1),
            *((n, b"", True, None, 1) for n in (9, 10)),
        ],
        stored_friendships=[
            (1, 10, "accepted"),
            (2, 1, "accepted"),
            (1, 2, "accepted"),
            (1, 1, "accepted"),
            (2, 10),
        ],
    )
    assert rows(queries.build_profile_pages(spark, data.root)) == [
        (
            1,
            "Kim",
            "Graz",
            9,
            "4|10",
            "2|10",
            "Angeln|Yoga|Ärzte",
            "Ärzte|Angeln|Yoga",
            None,
        ),
        (2, None, None, None, None, "1", None, None, "Zoo|Yoga"),
        (10, None, None, None, None, "1", None, None, None),
    ]


def test_candidate_pairs_scale_linearly_for_large_hobby_sets(spark):
    def count_candidates(num_sets):
        rng = random.Random(num_sets)
        sets = [(set_id, rng.sample(range(24), 13), 13) for set_id in range(num_sets)]
        return similarity.generate_candidate_pairs(
            make_df(spark, "set_id long, hobbies array<long>, size int", sets), 4
        ).count()

    assert count_candidates(8_000) < 2.5 * count_candidates(4_000)


@pytest.mark.parametrize("source", ["dense", "generated"])
def test_similar_users_approximate_exact_top_k(spark, folders, source):
    rng, hobbies = random.Random(5), defaultdict(set)
    if source == "dense":
        hobbies |= {
            uid: set(rng.sample(range(16), rng.choice([1, 3, 3, 4, 5, 7, 14])))
            for uid in range(150)
        }
        hobbies |= {uid: {0, 1, 2} for uid in range(150, 220)}
    else:
        for uid, hobby in rows(run_sql("FROM nutzer_hobby", folders["medium"])):
            hobbies[uid].add(hobby)
    hobbies_df = make_df(
        spark,
        "nutzer_hobby",
        [(uid, hobby) for uid, hobby_ids in hobbies.items() for hobby in hobby_ids],
    )

    def jaccard(left, right):
        return len(hobbies[left] & hobbies[right]) / len(hobbies[left] | hobbies[right])

    actual = defaultdict(dict)
    for uid, neighbour, score in rows(similarity.find_similar_users(hobbies_df, 3)):
        assert uid != neighbour and score == jaccard(uid, neighbour) >= 0.5
        actual[uid][neighbour] = score
    eligible = [uid for uid, hobby_ids in hobbies.items() if len(hobby_ids) >= 3]
    assert actual.keys() <= {*eligible} and max(map(len, actual.values())) == 3
    top_k = [
        score
        for uid in eligible
        for score in sorted(jaccard(uid, other) for other in eligible if other != uid)[
            -3:
        ]
    ]
    assert sum(sum(scores.values()) for scores in actual.values()) > 0.97 * sum(
        score for score in top_k if score >= 0.5
    )


@pytest.mark.parametrize("options", [{}, {"page_size": 4}])
def test_similar_users_match_brute_force_with_mixed_set_sizes_and_shared_hobby(
    spark, options
):
    rng = random.Random(7)
    hobbies = {
        uid: {0, *rng.sample(range(1, 22), rng.randint(2, 14))} for uid in range(900)
    }
    hobbies |= {900 + i: hobbies[i % 20] for i in range(50)}
    hobbies_df = make_df(
        spark,
        "nutzer_hobby",
        [(uid, hobby) for uid, hobby_ids in hobbies.items() for hobby in hobby_ids],
    )

    def jaccard(left, right):
        return len(hobbies[left] & hobbies[right]) / len(hobbies[left] | hobbies[right])

    actual = defaultdict(dict)
    for uid, neighbour, score in rows(
        similarity.find_similar_users(hobbies_df, 3, **options)
    ):
        assert neighbour not in (uid, *actual[uid]) and score == jaccard(uid, neighbour)
        actual[uid][neighbour] = score
    for uid in hobbies:
        top_k = sorted(jaccard(uid, other) for other in hobbies if other != uid)[-3:]
        assert sorted(actual[uid].values()) == [
            score for score in top_k if score >= 0.5
        ]


def test_approx_active_users_are_within_five_percent(spark, folder):
    actions = "SELECT zeitstempel, liker_id FROM likes UNION ALL SELECT zeitstempel, sending_nutzer_id FROM messages"
    users_by_day = defaultdict(list)
    for timestamp, uid in rows(
        run_sql(f"FROM ({actions}) WHERE COLUMNS(*) IS NOT NULL", folder)
    ):
        users_by_day[timestamp.date()].append(uid)

    actual = rows(queries.approx_active_users(spark, folder))
    assert [day for day, *_ in actual] == sorted(users_by_day)
    for day, action_count, daily, rolling in actual:
        rolling_users = {
            uid
            for days_ago in range(30)
            for uid in users_by_day.get(day - timedelta(days_ago), [])
        }
        assert action_count == len(users_by_day[day])
        assert (daily, rolling) == pytest.approx(
            (len({*users_by_day[day]}), len(rolling_users)), rel=0.05, abs=2
        )


def test_approx_source_overlap_is_within_five_percent(spark, folder):
    mentions = rows(run_sql(read_sql("email_mentions"), folder))
    actual = rows(quality.approx_source_overlap(spark, folder))
    assert len(actual) == 15
    for sources, record_count, distinct_count in actual:
        emails = [
            email for source, _, email in mentions if source in sources.split("+")
        ]
        assert (record_count, distinct_count) == (
            len(emails),
            pytest.approx(len({*emails}), rel=0.05),
        )


def test_approx_reply_quantiles_are_within_rank_error_bound(spark, folder):
    delays_by_month = defaultdict(list)
    for delay, timestamp in rows(
        run_sql(f"SELECT delay, zeitstempel FROM ({read_sql('reply_delays')})", folder)
    ):
        if delay is not None:
            delays_by_month[timestamp.date().replace(day=1)].append(delay)

    actual = rows(queries.approx_reply_times(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (month, len(delays)) for month, delays in delays_by_month.items()
    )
    for month, reply_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_month[month], 1)
                if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * reply_count) for rank in ranks)
                <= 0.01 * reply_count + 1
            )


def test_approx_dominant_users_include_heavy_hitters_and_exclude_infrequent_users(
    spark, folder
):
    actual = rows(queries.approx_dominant_users(spark, folder))
    for role, (table, column) in ROLES.items():
        counts = Counter(
            uid for (uid,) in rows(run_sql(f"SELECT {column} FROM {table}", folder))
        )
        counts.pop(None, None)
        total = counts.total()
        reported = {uid: metrics for name, uid, *metrics in actual if name == role}
        assert {
            uid for uid, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for uid, (estimate, role_rows) in reported.items():
            assert counts[uid] >= 0.0025 * total
            assert (estimate, role_rows) == (
                pytest.approx(counts[uid], abs=0.001 * total),
                total,
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 120 = 1 THEN -2 WHEN id % 450 = 2 THEN -3 ELSE id END"
    ids = spark.range(total, numPartitions=4).selectExpr(
        *(f"{id_expr} AS {column}" for _, column in ROLES.values())
    )
    actual = rows(find_heavy_hitters({"likes": ids, "messages": ids}))
    assert actual == [
        (role, uid, pytest.approx(total / modulus, abs=total / 1_000), total)
        for role in sorted(ROLES)
        for uid, modulus in ((-2, 120), (-1, 3))
    ]


def test_stratified_sample_is_deterministic_uniform_and_retains_small_groups(spark):
    users = spark.range(6_003).selectExpr(
        "id", "string(id) AS email", "if(id < 6000, id DIV 20, NULL) AS geschlecht_id"
    )
    sample_df = sample_per_gender(users, 5, seed=1)
    assert (
        rows(sample_per_gender(users.repartition(7), 5, seed=1))
        == rows(sample_df)
        != rows(sample_per_gender(users, 5, seed=2))
    )
    assert rows(sample_df, "geschlecht_id", "draw_no", "group_size") == [
        *((None, draw_no, 3) for draw_no in (1, 2, 3)),
        *((group, draw_no, 20) for group in range(300) for draw_no in range(1, 6)),
    ]
    position_counts = Counter(uid % 20 for uid in values(sample_df, "nutzer_id"))
    assert all(
        position_counts[position] == pytest.approx(75, abs=30) for position in range(20)
    )
