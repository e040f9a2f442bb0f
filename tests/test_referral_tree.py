"""The referral tree against a plain walk over the parent links."""

from partnerlens.operators.graph import referral_tree
from partnerlens.plans import reports
from tests.conftest import data_dir


def brute_force(pairs):
    ids = {i for i, _ in pairs}
    parent = {i: (p if p is not None and p != i and p in ids else None) for i, p in pairs}
    out = {}
    for start in ids:
        seen, node, depth = {start}, start, 0
        while parent[node] is not None:
            node = parent[node]
            depth += 1
            if node in seen:
                out[start] = (None, None, True)
                break
            seen.add(node)
        else:
            out[start] = (node, depth, False)
    return out


def check(spark, pairs):
    users = spark.createDataFrame(pairs, "id long, parent_id long")
    got = {r.id: (r.root_id, r.depth, r.in_cycle) for r in referral_tree(users).collect()}
    assert got == brute_force(pairs)


def test_chains_cycles_and_dirty_links(spark):
    pairs = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8),
             (10, 10),            # refers to itself: a root
             (11, 999),           # refers to a missing account: a root
             (12, 13), (13, 14), (14, 12),   # a cycle
             (15, 12), (16, 15),  # leading into the cycle
             (17, 1), (18, 17), (19, None)]
    check(spark, pairs)


def test_long_chain(spark):
    check(spark, [(1, None)] + [(i, i - 1) for i in range(2, 300)])


def test_planning_does_not_grow_with_the_chain(spark, capsys):
    users = spark.range(1, 3000).selectExpr("id", "nullif(id - 1, 0) AS parent_id")
    tree = referral_tree(users)
    assert tree.where("root_id = 1 AND depth = id - 1 AND NOT in_cycle").count() == 2999
    capsys.readouterr()
    tree.explain("cost")
    # sizes that Spark expects; beyond exabytes they are printed as powers of ten
    assert "sizeInBytes=" in (plan := capsys.readouterr().out) and "E+" not in plan


def test_short_and_long_cycles(spark):
    check(spark, [(1, 2), (2, 1), (3, 1), (4, 3), (5, None)]
          + [(i, 10 + (i - 9) % 2000) for i in range(10, 2010)] + [(3000 + i, 10 + i) for i in range(5)])


def test_whole_users_table(spark):
    tables = data_dir("sf0.001")
    rows = spark.read.parquet(f"{tables}/users.parquet").collect()
    got = {r.id: (r.root_id, r.depth, r.in_cycle)
           for r in reports.referral_tree(spark, tables).collect()}
    assert got == brute_force([(r.id, r.parent_id) for r in rows])


def test_older_network_with_very_long_chains_and_cycles(spark):
    tables = data_dir("sf0.001")
    parent = {r.id: r.parent_id for r in spark.read.parquet(f"{tables}/legacy_accounts.parquet").collect()}
    parent = {i: p if p != i and p in parent else None for i, p in parent.items()}
    got = {r.id: (r.root_id, r.depth, r.in_cycle)
           for r in reports.legacy_referral_tree(spark, tables).collect()}
    assert got.keys() == parent.keys()
    for i, p in parent.items():  # an account follows from its parent
        root, depth, in_cycle = got[i]
        assert (root, depth, in_cycle) == ((i, 0, False) if p is None else
                                           (None, None, True) if got[p][2] else (got[p][0], got[p][1] + 1, False))
    assert max(depth or 0 for _, depth, _ in got.values()) >= len(parent) // 5 - 1
    assert sum(c for *_, c in got.values()) >= len(parent) // 10
