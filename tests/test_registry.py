import datetime as dt

from bazaarlens.operators import registry

T0 = dt.datetime(2024, 6, 1, 9, 0, 0)
REG = "user_email string, user_login string, store_url string, registered_at timestamp"
SUB = "submission_id long, user_email string, submitted_at timestamp, url string"


def _sub(i, email, sec, url):
    return (i, email, T0 + dt.timedelta(seconds=sec), url)


def test_write_once_registration(spark):
    # Made-up users and store addresses.
    reg = spark.createDataFrame([
        ("a@example.com", "a", None, T0), ("b@example.com", "b", "", T0), ("c@example.com", "c", "x", T0),
        ("d@example.com", "d", "  ", T0), ("e@example.com", "e", None, T0), ("f@example.com", "f", "", T0),
    ], REG)
    subs = spark.createDataFrame([
        _sub(1, "a@example.com", 1, ""), _sub(2, "a@example.com", 2, "https://s.example/a-m-1"),
        _sub(3, "a@example.com", 3, "https://s.example/b-m-2"),
        _sub(4, "b@example.com", 5, "https://s.example/late-m-9"), _sub(5, "b@example.com", 4, "https://s.example/early-m-8"),
        _sub(6, "c@example.com", 1, "https://s.example/new-m-3"),
        _sub(7, "d@example.com", 1, "https://s.example/new-m-4"),
        _sub(8, "E@example.com", 1, "https://s.example/case-m-5"),
        _sub(9, "f@example.com", 1, None), _sub(10, "f@example.com", 2, ""),
        _sub(9, "f@example.com", 1, None),
        _sub(11, "nobody@example.com", 1, "https://s.example/z-m-6"),
    ], SUB)
    out = {r.user_email: (r.store_url, r.changed) for r in registry.register_store_urls(reg, subs).collect()}
    assert out == {
        "a@example.com": ("https://s.example/a-m-1", True),
        "b@example.com": ("https://s.example/early-m-8", True),
        "c@example.com": ("x", False),
        "d@example.com": ("  ", False),
        "e@example.com": (None, False),
        "f@example.com": ("", False),
    }


def test_registration_is_idempotent(spark):
    reg = spark.createDataFrame([("a@example.com", "a", None, T0)], REG)
    subs = spark.createDataFrame([_sub(1, "a@example.com", 1, "https://s.example/a-m-1")], SUB)
    once = registry.register_store_urls(reg, subs).drop("changed")
    twice = registry.register_store_urls(once, subs)
    assert [(r.store_url, r.changed) for r in twice.collect()] == [("https://s.example/a-m-1", False)]


def test_lookup_unknown_user(spark):
    reg = spark.createDataFrame([("a@example.com", "a", "https://s.example/kalem-24-m-107703", T0)], REG)
    req = spark.createDataFrame([("a@example.com",), ("a@example.com",), ("zz@example.com",)], "user_email string")
    got = sorted(tuple(r) for r in registry.lookup_stores(req, reg).collect())
    assert got == [("a@example.com", "a", "https://s.example/kalem-24-m-107703", "24"),
                   ("zz@example.com", None, None, None)]
