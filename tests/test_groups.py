import duckdb

from cabflow.operators import graph
from cabflow.plans import group_reports as gr


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        lefts = sorted(m[1] for m in members if m[0] == "L")
        rights = [m for m in members if m[0] == "R"]
        for left in lefts:
            out[left] = (lefts[0], len(lefts), len(rights))
    return out


def _pairs(sql):
    return duckdb.connect().execute(sql).fetchall()


def test_driver_vehicle_groups_match_union_find(spark, sf001):
    pairs = _pairs(f"SELECT DISTINCT med, hack FROM '{sf001}/med_trips.parquet' "
                   "WHERE med IS NOT NULL AND hack IS NOT NULL AND hack <> '0000000'")
    want = _union_find(pairs)
    got = {r.med: (r.group_id, r.group_vehicles, r.group_drivers)
           for r in gr.driver_vehicle_groups(spark, sf001).collect()}
    assert got == want


def test_fhv_driver_plate_groups_match_union_find(spark, sf001):
    pairs = _pairs(f"SELECT DISTINCT tlc_drivers_license_number, license_plate FROM '{sf001}/fhv_trips.parquet' "
                   "WHERE tlc_drivers_license_number IS NOT NULL AND license_plate IS NOT NULL "
                   f"UNION SELECT DISTINCT tlc_driver_license_num, license_plate FROM '{sf001}/hv_trips.parquet' "
                   "WHERE tlc_driver_license_num IS NOT NULL AND license_plate IS NOT NULL")
    want = _union_find(pairs)
    got = {r.driver: (r.group_id, r.group_drivers, r.group_plates)
           for r in gr.fhv_driver_plate_groups(spark, sf001).collect()}
    assert got == want


def test_chain_graph_settles(spark):
    # A long path a1-b1-a2-b2-... needs many propagation steps without pointer jumping.
    pairs = [(f"a{i:03d}", f"b{i:03d}") for i in range(60)] + [(f"a{i + 1:03d}", f"b{i:03d}") for i in range(59)]
    df = spark.createDataFrame(pairs, "left string, right string")
    from cabflow.operators.graph import bipartite_groups
    rows = bipartite_groups(df, "left", "right").collect()
    assert {r.min_left for r in rows} == {"a000"}
    assert {(r.n_left, r.n_right) for r in rows} == {(60, 60)}


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    """The smallest id at one end and the others falling away from it is the slowest order for passing ids on."""
    rounds, stored = [], graph._stored
    monkeypatch.setattr(graph, "_stored", lambda edges: rounds.append(1) or stored(edges))
    ids = [0, *range(199, 0, -1)]
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (1000, 1000), (5000, 4000), (None, 1)], "src long, dst long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {i: 0 for i in ids} | {1000: 1000, 5000: 4000, 4000: 4000}
    assert len(rounds) <= 12
