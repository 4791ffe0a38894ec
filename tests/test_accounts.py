"""Account and hashtag reports against SQL and plain Python; times and accounts are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from microlake.plans import accounts as P
from microlake.streaming import activity as A
from tests.conftest import tables
from tests.oracle import assert_same

START = datetime(2020, 11, 23, 10, 30)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (P.post_account_bursts, P.ACCOUNT_BURSTS_SQL),
    (P.post_reach_at_posting, P.REACH_AT_POSTING_SQL),
    (P.post_trending_hashtags, P.TRENDING_HASHTAGS_SQL),
], ids=["bursts", "reach", "hashtags"])
def test_equals_sql(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), tables(scale), sql)


def test_a_burst_allows_pauses_of_exactly_one_hour(spark):
    hour, tick = timedelta(hours=1), timedelta(microseconds=1)
    times = {1: [START, START + hour, START + 2 * hour], 2: [START, START + hour + tick],
             3: [START, START], 4: [START], 5: [None, START], None: [START, START]}
    rows = [(user, at) for user, found in times.items() for at in found]
    messages = spark.createDataFrame(rows, "user_id bigint, created_at timestamp")
    found = {(r.user_id, r.burst_end - r.burst_start, r.n_messages)
             for r in A.account_bursts(messages).collect()}
    assert found == {(1, 2 * hour, 3), (3, timedelta(0), 2)}


def test_reach_equals_a_search_through_all_sightings(spark):
    draw = random.Random(5)

    def some(values):
        return None if draw.random() < 0.1 else draw.choice(values)

    times = [START + timedelta(minutes=20 * i) for i in range(40)]
    seen = [(i, some([1, 2, 3]), some(times), some(range(100))) for i in range(60)]
    asked = [(i, some([1, 2, 3, 4]), some(times)) for i in range(80)]
    messages = spark.createDataFrame(asked, "id bigint, user_id bigint, created_at timestamp")
    sightings = spark.createDataFrame(
        seen, "stream_offset bigint, user_id bigint, created_at timestamp, followers_count bigint")

    want = {}
    for number, user, at in asked:
        before = [(then, offset, followers) for offset, who, then, followers in seen
                  if None not in (user, at, who, then, followers) and who == user and then < at]
        want[number] = (max(before)[0], max(before)[2]) if before else (None, None)
    found = A.reach_before(messages, sightings).collect()
    assert len(found) == len(asked)
    assert {r.id: (r.seen_before, r.followers_before) for r in found} == want


def test_hashtags_of_one_message_count_once(spark):
    rows = [(START, ["É", "é", "", None]), (START, ["b", "a"]), (START, ["b"]), (START, None), (None, ["a"])]
    messages = spark.createDataFrame(rows, "created_at timestamp, hashtags array<string>")
    found = A.trending_hashtags(messages, 2).collect()
    assert {(r.hashtag, r.n_messages) for r in found} == {("b", 2), ("a", 1)}
    assert {r.window_start for r in found} == {datetime(2020, 11, 23, 10)}
    assert {r.hashtag for r in A.trending_hashtags(messages).collect()} == {"a", "b", "é"}
