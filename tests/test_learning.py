"""Test the models on held-out data or data with known patterns. All users and messages built here are synthetic."""

import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from matchlake.learning import (
    abuse,
    acceptance,
    identities,
    link_reviews,
    moderation,
    ratings,
    segments,
)
from matchlake.learning.queries import TRAIN_UNTIL
from matchlake.sources.data_folder import DataFolder
from tests.support import NOW, document, make_df, rows, sheet_row, user, xml_record


@pytest.fixture
def data(spark, folders):
    return DataFolder(spark, folders["medium"])


def predictions(evaluation):
    return {row[:2]: row[-1] for row in rows(evaluation.predictions)}


def test_rating_model_beats_hobby_mean_baseline_without_label_leakage(data, store):
    evaluation = ratings.evaluate_ratings(data)
    errors = [
        predicted - actual for *_, actual, predicted in rows(evaluation.predictions)
    ]
    assert len(errors) > 1_000
    assert evaluation.metrics["rmse"] == pytest.approx(
        np.sqrt(np.mean(np.square(errors)))
    )
    assert evaluation.metrics["rmse"] < 0.95 * evaluation.metrics["baseline_rmse"]
    evaluation.report("ratings", store)
    assert (
        dict(rows(store.current()["model_metrics"], "metric", "value"))
        == evaluation.metrics
    )

    flipped = expr("if((nutzer_id + hobby_id) % 5 = 0, -praeferenz, praeferenz)")
    altered = {
        **data,
        "nutzer_hobby_praeferenz": data["nutzer_hobby_praeferenz"].withColumn(
            "praeferenz", flipped
        ),
    }
    assert predictions(ratings.evaluate_ratings(altered)) == pytest.approx(
        predictions(evaluation)
    )


def test_rating_model_recovers_known_preferences_and_handles_cold_start(make_data):
    synthetic = [
        (user_id, hobby, 10 * hobby - 40 * (user_id % 2))
        for user_id in range(60)
        for hobby in range(10)
    ]
    unseen = [(-7, 2, 0), (3, 902, 0), (500, 500, 0)]
    invalid = [(70, 0, None), (75, 0, 101), (71, 0, 999)]
    data = make_data(
        nutzer_hobby_praeferenz=synthetic + unseen + invalid,
        nutzer_hobby=[(0, 5), (0, 5), (99, 1)],
    )
    results = predictions(ratings.evaluate_ratings(data))

    assert results.keys() == {
        (user_id, hobby)
        for user_id, hobby, _ in synthetic + unseen
        if (user_id + hobby) % 5 == 0
    }
    assert all(-100 <= predicted <= 100 for predicted in results.values())
    # A per-hobby mean baseline would have an absolute error of 20 on every row.
    assert all(
        abs(results[user_id, hobby] - rating) < 10
        for user_id, hobby, rating in synthetic
        if (user_id, hobby) in results
    )


def test_acceptance_model_learns_known_rule_and_scores_empty_profiles(make_data):
    user_ids, empty_profile_id = range(24), 99
    train_time = TRAIN_UNTIL - timedelta(microseconds=1)
    test_time = TRAIN_UNTIL
    labeled_likes = [
        (
            sender,
            receiver,
            "accepted" if sender % 2 else "declined",
            train_time if (sender + receiver) % 3 else test_time,
        )
        for sender in user_ids
        for receiver in user_ids
        if sender != receiver
    ]
    ignored_likes = [
        (1, 1, "accepted", test_time),
        (1, 77, "accepted", test_time),
        (1, empty_profile_id, "Accepted", test_time),
        (2, empty_profile_id, "declined"),
    ]
    data = make_data(
        nutzer=[
            user(empty_profile_id),
            *(user(user_id, geschlecht_id=user_id % 2) for user_id in user_ids),
        ],
        interessiert_an=[(user_id, 1) for user_id in user_ids],
        likes=[
            *labeled_likes,
            *ignored_likes,
            (empty_profile_id, 1, "declined", test_time),
        ],
    )
    evaluation = acceptance.evaluate_acceptance(data, TRAIN_UNTIL)
    results = predictions(evaluation)
    assert results.keys() == {
        (empty_profile_id, 1),
        *(like[:2] for like in labeled_likes if like[-1] == test_time),
    }
    assert all(0 <= probability <= 1 for probability in results.values())
    assert evaluation.metrics["area_under_roc"] > 0.99


def test_segmentation_recovers_known_clusters_and_ignores_orphaned_rows(make_data):
    user_hobbies = [
        (user_id, 10 * (user_id % 2) + hobby)
        for user_id in range(40)
        for hobby in (0, 1, 2, 3 + user_id % 3)
    ]
    data = make_data(
        nutzer=[user(user_id) for user_id in range(42)],
        hobby=[(hobby, str(hobby)) for hobby in range(20)],
        nutzer_hobby=[*user_hobbies, user_hobbies[0], (0, 99), (40, 99), (77, 0)],
    )
    results = rows(
        segments.segment_users(data, segments=2), "nutzer_id", "hobby_count", "segment"
    )
    assert [row[:2] for row in results] == [(user_id, 4) for user_id in range(40)]
    assert {(user_id % 2, segment) for user_id, _, segment in results} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_acceptance_model_ranks_held_out_likes_without_label_leakage(data):
    evaluation = acceptance.evaluate_acceptance(data, TRAIN_UNTIL)
    accepted, probability = map(
        np.array,
        zip(*rows(evaluation.predictions, "accepted", "probability"), strict=True),
    )
    auc = np.mean(probability[accepted][:, None] > probability[~accepted])
    assert auc > 0.70
    assert evaluation.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    masked_status = expr(
        "if(zeitstempel >= '2025-01-01T00:00:00Z' AND zustand = 'accepted', 'declined', zustand)"
    )
    altered = acceptance.evaluate_acceptance(
        {**data, "likes": data["likes"].withColumn("zustand", masked_status)},
        TRAIN_UNTIL,
    )
    assert predictions(altered) == pytest.approx(predictions(evaluation), abs=1e-6)
    assert altered.metrics["area_under_roc"] is None


def test_segmentation_has_lower_inertia_than_single_cluster(data):
    hobby_ids, user_ids = (
        {row.id for row in data[name].collect()} for name in ("hobby", "nutzer")
    )
    hobbies_by_user = defaultdict(set)
    for user_id, hobby in rows(data["nutzer_hobby"]):
        if user_id in user_ids and hobby in hobby_ids:
            hobbies_by_user[user_id].add(hobby)

    ids, counts, segment, distance = map(
        np.array, zip(*rows(segments.segment_users(data)), strict=True)
    )
    assert list(zip(ids, counts, strict=True)) == sorted(
        (user_id, len(hobbies)) for user_id, hobbies in hobbies_by_user.items()
    )
    assert {*segment} == {*range(8)}
    vectors = (
        np.array(
            [
                [hobby in hobbies_by_user[user_id] for hobby in hobby_ids]
                for user_id in ids
            ]
        )
        / np.sqrt(counts)[:, None]
    )
    centroids = np.array([vectors[segment == i].mean(axis=0) for i in range(8)])
    assert distance == pytest.approx(
        np.square(vectors - centroids[segment]).sum(axis=1)
    )
    assert distance.sum() <= 0.93 * np.square(vectors - vectors.mean(axis=0)).sum()


def test_record_linkage_handles_typos_and_profile_changes_without_merging_households(
    make_data,
):
    rng = random.Random(6)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    users, sheet, xml, documents = [], [], [], []
    for user_id in range(300):
        if user_id % 10 != 1:
            surname = f"ß{random_word()}"
            phone = str(rng.randrange(10**9))
            street = random_word()
        first_name = random_word()
        birthdate = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        email = f"{first_name}.{surname}@x.test"
        contact_fields = {
            "telefonnummer": phone,
            "strasse": street,
            "hausnummer": "1",
            "plz": "01067",
        }
        users.append(
            user(
                user_id,
                email,
                nachname=surname,
                vorname=first_name,
                geburtsdatum=birthdate,
                **contact_fields,
            )
        )

        variant = user_id % 20
        sheet_emails = {
            2: email.upper(),
            4: email.replace("@", "(at)"),
            6: f"{random_word()}@y.test",
            8: "nobody@x.test",
            12: None,
        }
        name = f"{random_word() if variant == 4 else surname}, {first_name}"
        sheet_fields = {
            "name": name,
            "birthdate": f"{birthdate:%d.%m.%Y}",
            "address": f"{random_word() if variant == 2 else street} 1, 01067",
        }
        sheet.append(
            sheet_row(
                user_id,
                sheet_emails.get(variant, email),
                phone="0000" if variant > 12 else phone,
                **sheet_fields,
            )
        )
        email_typos = {
            3: f"é{email[1:]}",
            5: email[:3] + email[4:],
            7: f"q{email}",
            14: email.replace("x.test", "z.test"),
        }
        xml.append(xml_record(user_id, email_typos.get(variant, email), name))
        documents.append(document(user_id, email))

    data = make_data(
        nutzer=users, profile_sheet=sheet, hobby_xml=xml, activity_docs=documents
    )
    assignments = Counter(
        rows(identities.link_identities(data), "record_id", "person_id")
    )
    assert len(assignments) == len({person_id for _, person_id in assignments}) == 300
    assert set(assignments.values()) == {4}


def test_links_records_with_typo_in_long_email_local_part(make_data):
    users = [
        user(n, f"{'kim.lee.' * 9}{suffix}@x.test", vorname="Kim", nachname="Lee")
        for n, suffix in enumerate("ab")
    ]
    assert (
        len({*rows(identities.link_identities(make_data(nutzer=users)), "person_id")})
        == 1
    )


def test_does_not_link_distinct_users_with_same_name_and_similar_emails(make_data):
    birthdates = {
        "kim1@x.test": None,
        "kim2@x.test": None,
        "kima@y.test": date(1990, 1, 1),
        "kimb@y.test": date(1991, 1, 1),
    }
    users = [
        user(n, email, vorname="Kim", nachname="Lee", geburtsdatum=birthdates[email])
        for n, email in enumerate(birthdates)
    ]
    assert (
        len({*rows(identities.link_identities(make_data(nutzer=users)), "person_id")})
        == 4
    )


def test_abuse_scoring_flags_spam_and_harassment_but_not_popular_users(make_data):
    spammer, harasser, popular, inactive = range(4)
    others = range(10, 210)
    messages = [
        *((other, other ^ 1, f"hi {other}", NOW) for other in others),
        *(
            (other, spammer, "Buy now", NOW + timedelta(seconds=other))
            for other in others[:60]
        ),
        *(
            (other, harasser, f"why not, {other}", NOW + timedelta(days=other))
            for other in others[:12]
        ),
        *(
            (*pair, f"hello {o}", NOW + timedelta(days=o))
            for o in others
            for pair in ((o, popular), (popular, o))
        ),
    ]
    data = make_data(
        nutzer=[
            user(user_id) for user_id in (spammer, harasser, popular, inactive, *others)
        ],
        likes=[(harasser, other, "declined", NOW) for other in others[:12]],
        messages=[(i, *message) for i, message in enumerate(messages)],
    )
    scored = {row.nutzer_id: row for row in abuse.score_accounts(data).collect()}
    assert {user_id for user_id, row in scored.items() if row.flagged} == {
        spammer,
        harasser,
    }
    assert "same_text_receivers" in scored[spammer].reasons
    assert "written_despite_decline" in scored[harasser].reasons
    assert scored[harasser].score > scored[popular].score >= scored[inactive].score == 0


def test_moderation_model_generalizes_to_unlabeled_accounts_without_label_leakage(
    make_data,
):
    user_ids, receivers = range(100), range(100, 110)
    abusers = {user_id for user_id in user_ids if user_id % 3 == 0}
    messages = [
        (receiver, sender, "hello", NOW)
        for sender in user_ids
        for receiver in receivers[: 9 if sender in abusers else 1]
    ]
    superseded = [(1, "abusive"), (3, "cleared")]
    ignored = [(3, "open"), (6, None), (777, "abusive"), (None, "cleared")]
    decisions = [
        *superseded,
        *((uid, "abusive" if uid in abusers else "cleared") for uid in user_ids[:80]),
        *ignored,
    ]
    data = make_data(
        nutzer=[user(user_id) for user_id in (*user_ids, *receivers)],
        messages=[(i, *message) for i, message in enumerate(messages)],
        moderation_decisions=[(i, *decision) for i, decision in enumerate(decisions)],
    )
    evaluation = moderation.evaluate_verdicts(data, data["moderation_decisions"])
    results = rows(
        evaluation.predictions,
        "nutzer_id",
        "abusive",
        "flagged",
        "held_out",
        "probability",
    )
    assert [row[:3] for row in results] == [
        (uid, uid in abusers if uid < 80 else None, uid in abusers)
        for uid in range(110)
    ]
    assert evaluation.metrics == pytest.approx(
        {"area_under_roc": 1, "precision": 1, "recall": 1}
    )

    is_held_out = col("nutzer_id").isin([row[0] for row in results if row[3]])
    altered = moderation.evaluate_verdicts(
        data, data["moderation_decisions"].filter(~is_held_out)
    )
    assert dict(rows(altered.predictions, "nutzer_id", "probability")) == pytest.approx(
        {r[0]: r[4] for r in results}
    )
    assert set(altered.metrics.values()) == {None}


def test_link_evaluation_classifies_each_review_outcome(spark):
    records = [("stored", 1, 10), ("sheet", 1, 20), ("xml", 1, 10), ("docs", 1, 20)]
    reviews = {
        (1, 1, None, 1, None, True): "confirmed",
        (2, 1, 1, None, None, False): "confirmed",
        (3, None, 1, None, 1, False): "false_link",
        (4, None, None, 1, 1, True): "missed_link",
        (5, None, None, 1, 1, True): "missed_link",
        (6, 1, None, 1, None, None): "undecided",
        (7, 1, 99, None, None, True): "unknown_pair",
        (8, 1, None, None, None, True): "unknown_pair",
    }
    links_df = make_df(spark, "source string, record_id long, person_id long", records)
    evaluation = link_reviews.evaluate_links(
        links_df, make_df(spark, "identity_reviews", list(reviews))
    )
    assert rows(evaluation.predictions, "review_id", "outcome") == list(
        enumerate(reviews.values(), 1)
    )
    assert evaluation.metrics == pytest.approx({"precision": 1 / 2, "recall": 1 / 3})
