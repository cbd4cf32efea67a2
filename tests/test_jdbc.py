from starforge.sources.jdbc import batch_count


def test_batch_count_follows_the_key_range():
    assert batch_count(0, 25_000, 10_000) == 3
    assert batch_count(5, 5, 10_000) == 1
    assert batch_count(1, 10_000, 10_000) == 1
    assert batch_count(1, 10**9, 10_000) == 100_000
