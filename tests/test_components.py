import random

from casereports.operators import components


def _smallest_reachable(links):
    """Plain version: walk over the links of each node."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for first in sorted(near):
        waiting = [first]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = first
                waiting.extend(near[node])
    return found


def test_components_with_hubs_and_chains(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "_HUB_LINKS", 20)
    rng = random.Random(3)
    links = [(500, i) for i in range(501, 700)] + [(300, i) for i in range(400, 480)] + [(450, 650)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000 + rng.randrange(90), 2000 + rng.randrange(90)) for _ in range(60)]
    links += links[:30] + [(b, a) for a, b in links[30:60]]
    got = components.connected_components(spark, spark.createDataFrame(links, "a long, b long"), str(tmp_path / "rounds"))
    rows = [(r.node, r.component) for r in got.collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == _smallest_reachable([(a, b) for a, b in links if a != b])
