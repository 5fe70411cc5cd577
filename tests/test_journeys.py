"""Journey reports against plain Python, with a very active user, equal times and times at the limits."""

import random
from collections import Counter, defaultdict

import pytest

from clickscope.plans import journeys as J
from clickscope.sources.clicks import CLICK_SCHEMA
from fixtures import collect, order_key

GAP = 1_800_000
URLS = ["./home", "./cart", "./prod?id=1", "./prod?id=2", " ./Home/ /", "./CART", "", None, "./a b\t/"]


def _clicks():
    rng = random.Random(6)
    times = [-5, 0, 1, GAP, GAP + 1, 2 * GAP + 1, 3 * GAP + 2, J.DAY_MS, J.DAY_MS + 1] + [rng.randrange(-GAP, 4 * J.DAY_MS) for _ in range(60)]
    return [(seq, rng.choice(["hot"] * 5 + ["ann", "Ann", None]), rng.choice(URLS), rng.choice(times), 0, 0) for seq in range(700)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clicks"))
    spark.createDataFrame(_clicks() + _clicks()[5:60], CLICK_SCHEMA).repartition(3).write.parquet(f"{folder}/click_events.parquet")
    return folder


def _by_user():
    users = defaultdict(list)
    for seq, user, url, ts, *_ in _clicks():
        if user is not None:
            users[user].append((ts, seq, url))
    return {user: sorted(own, key=lambda c: c[:2]) for user, own in users.items()}


def test_page_transitions(spark, data_dir):
    steps, users = Counter(), defaultdict(set)
    for user, own in _by_user().items():
        for (a, _, left), (b, _, right) in zip(own, own[1:]):
            if b - a <= GAP:
                steps[left, right] += 1
                users[left, right].add(user)
    want = sorted(((*pair, n, len(users[pair])) for pair, n in steps.items()), key=order_key)
    assert collect(J.page_transitions(spark, data_dir), "from_url", "to_url", "transition_count", "user_count") == want


def test_landing_page_report(spark, data_dir):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for own in _by_user().values():
        visits = []
        for before, click in zip([None, *own], own):
            if before is None or click[0] - before[0] > GAP:
                visits.append([])
            visits[-1].append(click[2])
        for urls in visits:
            for place, n in enumerate((1, len(urls) == 1, "./cart" in urls, len(urls))):
                want[urls[0]][place] += n
    got = J.landing_page_report(spark, data_dir)
    assert collect(got, "url", "visit_count", "bounce_count", "cart_count", "click_count") == sorted(
        ((url, *n) for url, n in want.items()), key=order_key)


def test_product_cart_conversion(spark, data_dir):
    carts = {user: [ts for ts, _, url in own if url == "./cart"] for user, own in _by_user().items()}
    views, carted = Counter(), Counter()
    for _, user, url, ts, *_ in _clicks():
        if (url or "").startswith("./prod?id="):
            views[url] += 1
            carted[url] += any(1 <= cart - ts <= GAP for cart in carts.get(user, []))
    want = sorted((url, n, carted[url]) for url, n in views.items())
    assert collect(J.product_cart_conversion(spark, data_dir), "url", "view_count", "carted_count") == want
    assert all(0 < c < v for _, v, c in want)


def test_user_retention(spark, data_dir):
    want = Counter()
    for own in _by_user().values():
        days = {ts // J.DAY_MS for ts, *_ in own}
        want.update((min(days), day) for day in days)
    assert collect(J.user_retention(spark, data_dir), "cohort_day", "active_day", "user_count") == sorted((*k, n) for k, n in want.items())


def test_views_of_normalized_pages(spark, data_dir):
    space = "".join(map(chr, range(33)))
    want = Counter(url and "".join(c.lower() if c < "\x7f" else c for c in url.lstrip(space).rstrip(space + "/")) for _, _, url, *_ in _clicks())
    assert collect(J.url_normalized_view_count(spark, data_dir), "page", "view_count") == sorted(want.items(), key=order_key)
    assert want["./home"] > want["./cart"] * 0.5
