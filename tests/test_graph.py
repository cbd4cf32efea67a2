import pytest

from starforge.operators.graph import connected_components
from starforge.plans import graph


def brute_force_groups(suppliers, offers):
    parent = {s: s for s in suppliers}
    for _, s in offers:
        parent.setdefault(s, s)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_part = {}
    for p, s in offers:
        by_part.setdefault(p, []).append(s)
    for members in by_part.values():
        for s in members[1:]:
            a, b = find(members[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    out = {}
    for members in groups.values():
        for s in members:
            out[s] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_union_find(spark, scale, sf001, odd, duck_sf001, duck_odd):
    folder, duck = (sf001, duck_sf001) if scale == "sf001" else (odd, duck_odd)
    suppliers = [r[0] for r in duck.execute("SELECT s_suppkey FROM src_supplier").fetchall()]
    offers = duck.execute("SELECT DISTINCT ps_partkey, ps_suppkey FROM src_partsupp").fetchall()
    want = brute_force_groups(suppliers, offers)
    got = {r.s_suppkey: (r.group_id, r.group_size)
           for r in graph.supplier_substitution_groups(spark, folder).collect()}
    assert got == want


def test_chain_and_isolated_nodes(spark):
    # Made-up chain 5-4-3-2-1 through parts, plus an isolated supplier 9.
    edges = spark.createDataFrame([(5, 100), (4, 100), (4, 101), (3, 101), (3, 102), (2, 102),
                                   (2, 103), (1, 103), (7, 200)], "s long, part long")
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (9,)], "s long")
    got = {r.s: (r.group_id, r.group_size)
           for r in connected_components(nodes, edges, "s", "part").collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 7: (7, 1), 9: (9, 1)}
