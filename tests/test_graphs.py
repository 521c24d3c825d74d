"""Test the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import groupby, pairwise

import pytest

from clickweir.analytics import attribution
from clickweir.analytics.audience import resolve_visitor_identities
from clickweir.analytics.navigation import (
    click_depth,
    page_communities,
    page_conversion_probability,
    page_rank,
)
from clickweir.operators import elimination
from clickweir.operators.absorption import removal_losses
from clickweir.operators.communities import detect_communities
from clickweir.operators.components import connected_components
from clickweir.operators.propagation import PartitionedEdges
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    INVALID_TIMESTAMPS,
    make_edge_case_clicks,
    click,
    make_dataframe,
)

START = object()
SUCCESS = object()
FAILURE = object()


def make_session(
    session_id: str, pages: list[str], converts: bool = False, **fields
) -> list[dict]:
    rows = [
        click(second, page, session_id=session_id, **fields)
        for second, page in enumerate(pages)
    ]
    return rows[:-1] + [rows[-1] | {"conversion_value": 9.0 * converts}]


def make_graph_edge_case_clicks() -> list[dict]:
    """Return the edge-case clicks plus a hub, a long chain, a cycle with low exit probability and a closed cycle."""
    return [
        *make_edge_case_clicks(),
        *(
            row
            for spoke in range(90)
            for row in make_session(
                f"spoke{spoke}", ["/hub", f"/spoke/{spoke}"], spoke < 2
            )
        ),
        *make_session(
            "corridor", [f"/step/{step}" for step in range(14)], converts=True
        ),
        *make_session("loop", ["/ping", "/pong"] * 30 + ["/basket"]),
        *make_session("circle", ["/x", "/y", "/z", "/x"]),
        *make_session("alone", ["/alone", "/alone"]),
    ]


def build_journeys(
    clicks: list[dict], key_col: str, state_col: str
) -> list[list[dict]]:
    valid_clicks = [
        c
        for c in clicks
        if c["timestamp"] not in INVALID_TIMESTAMPS
        and None not in (c[key_col], c[state_col])
    ]
    valid_clicks.sort(
        key=lambda c: (c[key_col], c["timestamp"], c[state_col], is_conversion(c))
    )
    return [list(rows) for _, rows in groupby(valid_clicks, lambda c: c[key_col])]


def is_conversion(row: dict) -> bool:
    return (row["conversion_value"] or 0) > 0


def count_transitions(paths: list[list]) -> dict:
    counts = defaultdict(Counter)
    for path in paths:
        for src, dst in pairwise(path):
            counts[src][dst] += 1
    return dict(counts)


def compute_conversion_probabilities(
    counts: dict, removed_state: str | None = None
) -> dict:
    probabilities = defaultdict(float, {SUCCESS: 1.0})
    for _ in range(2000):
        for src, targets in counts.items():
            if src != removed_state:
                probabilities[src] = (
                    sum(n * probabilities[dst] for dst, n in targets.items())
                    / targets.total()
                )
    return probabilities


def test_page_rank_matches_power_iteration(spark, small_keys_are_hot):
    sessions = build_journeys(make_graph_edge_case_clicks(), "session_id", "page_url")
    paths = [
        [page for page, _ in groupby(row["page_url"] for row in rows)]
        for rows in sessions
    ]
    transitions = count_transitions(paths)
    pages = {page for path in paths for page in path}
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        contributions = Counter()
        for src, targets in transitions.items():
            contributions.update(
                {
                    dst: 0.85 * scores[src] * n / targets.total()
                    for dst, n in targets.items()
                }
            )
        scores = {
            page: contributions[page] + (1 - contributions.total()) / len(pages)
            for page in pages
        }

    inbound_counts = sum(transitions.values(), Counter())
    actual = collect_rows(
        page_rank(make_dataframe(spark, make_graph_edge_case_clicks()))
    )
    assert_same_rows(
        actual,
        [(page, scores[page], inbound_counts[page]) for page in pages],
        tolerance=1e-3,
    )
    assert sum(score for _, score, _ in actual) == pytest.approx(1)


def test_conversion_probability_matches_absorption_probability(
    spark, small_keys_are_hot
):
    paths = []
    for rows in build_journeys(make_graph_edge_case_clicks(), "session_id", "page_url"):
        conversion_position = next(
            (position for position, row in enumerate(rows, 1) if is_conversion(row)),
            None,
        )
        paths.append(
            [row["page_url"] for row in rows[:conversion_position]]
            + [SUCCESS if conversion_position else FAILURE]
        )
    counts = count_transitions(paths)
    probabilities = compute_conversion_probabilities(counts)

    actual = collect_rows(
        page_conversion_probability(
            make_dataframe(spark, make_graph_edge_case_clicks())
        )
    )
    assert_same_rows(
        actual,
        [
            (page, targets.total(), probabilities[page])
            for page, targets in counts.items()
        ],
        1e-2,
    )
    assert {page for page, _, probability in actual if probability == 0} == {
        page for page in counts if probabilities[page] == 0
    }


@pytest.mark.parametrize("block_size", [512, 3])
def test_removal_effects_match_reference_implementation(
    spark, small_keys_are_hot, monkeypatch, block_size
):
    monkeypatch.setattr(
        attribution, "removal_losses", partial(removal_losses, block_size=block_size)
    )
    clicks = make_edge_case_clicks() + [
        click(n, user_id="idle", referrer=f"idle{n % 2}.example") for n in range(9)
    ]
    paths = []
    for rows in build_journeys(clicks, "user_id", "referrer"):
        converted_at = min(
            (row["timestamp"] for row in rows if is_conversion(row)), default=None
        )
        sources = groupby(
            row["referrer"]
            for row in rows
            if converted_at is None or row["timestamp"] <= converted_at
        )
        paths.append(
            [
                START,
                *(source for source, _ in sources),
                SUCCESS if converted_at else FAILURE,
            ]
        )
    counts = count_transitions(paths)
    users = Counter(source for path in paths for source in set(path[1:-1]))
    baseline = compute_conversion_probabilities(counts)[START]
    after_removal = {
        source: compute_conversion_probabilities(counts, source)[START]
        for source in users
    }

    effects = collect_rows(
        attribution.markov_attribution(make_dataframe(spark, clicks))
    )
    assert_same_rows(
        effects,
        [
            (s, users[s], baseline, after_removal[s], 1 - after_removal[s] / baseline)
            for s in users
        ],
    )
    assert {row[0] for row in effects if row[-1] == 0} == {
        "idle0.example",
        "idle1.example",
    }


def test_attribution_handles_more_sources_than_block_size(spark):
    clicks = []
    for n in range(700):
        clicks.append(click(0, user_id=f"u{n}", referrer=f"{n}.example"))
        clicks.append(click(1, user_id=f"u{n}", conversion_value=n % 2))
    effects = attribution.markov_attribution(make_dataframe(spark, clicks)).select(
        "referrer", "removal_effect"
    )
    assert_same_rows(
        effects, [("direct", 1.0)] + [(f"{n}.example", 1 / 700) for n in range(700)]
    )


def test_click_depth_is_unbounded_and_follows_edges_across_sessions(spark):
    pages = ["/"] + [f"/list?page={number}" for number in range(1, 3000)]
    clicks = [
        row
        for src, dst in pairwise([*pages, "/"])
        for row in make_session(src, [src, dst])
    ]
    clicks += make_session("skips ten", [pages[1000], pages[1011]]) + make_session(
        "one way", ["/outside", "/"]
    )
    expected = [
        (page, number - 10 * (number > 1010)) for number, page in enumerate(pages)
    ]
    assert_same_rows(
        click_depth(make_dataframe(spark, clicks)), [*expected, ("/outside", None)]
    )


def test_conversion_probability_propagates_through_long_chain(spark):
    pages = [f"/list?page={number}" for number in range(1000)]
    clicks = make_session("crawl", pages, converts=True) + make_session(
        "leaves", [pages[700]]
    )
    clicks += make_session("buys", [pages[300]], converts=True)
    probabilities = page_conversion_probability(make_dataframe(spark, clicks)).select(
        "page_url", "probability"
    )
    assert_same_rows(
        probabilities,
        zip(pages, [0.75] * 301 + [0.5] * 400 + [1.0] * 299),
        tolerance=1e-2,
    )


@pytest.fixture
def steps(monkeypatch) -> list:
    """Return a list that records each edge propagation step and each node elimination pass."""

    def track_calls(func):
        return lambda *args: calls.append(func) or func(*args)

    calls = []
    monkeypatch.setattr(
        PartitionedEdges, "leaving", track_calls(PartitionedEdges.leaving)
    )
    monkeypatch.setattr(
        elimination,
        "_entrances_to_bypass",
        track_calls(elimination._entrances_to_bypass),
    )
    return calls


def test_click_depth_converges_quickly_on_bidirectional_chain(spark, steps):
    pages = ["/"] + [f"/list?page={number}" for number in range(1, 3000)]
    depths = click_depth(
        make_dataframe(spark, make_session("crawl", pages + pages[::-1]))
    )
    assert_same_rows(depths, [(page, number) for number, page in enumerate(pages)])
    assert len(steps) < 60


def test_conversion_probability_converges_quickly_on_cycles(spark, steps):
    rng, clicks = random.Random(0), []
    for name, length in (("a", 3000), ("b", 1000)):
        clicks += make_session(
            name, [f"/{name}/{rng.randrange(4)}" for _ in range(length)], converts=True
        )
    clicks += make_session("leaves", ["/b/0"])
    probabilities = page_conversion_probability(make_dataframe(spark, clicks)).select(
        "page_url", "probability"
    )
    assert_same_rows(
        probabilities,
        [(f"/{name}/{n}", p) for name, p in (("a", 1.0), ("b", 0.5)) for n in range(4)],
        1e-2,
    )
    assert len(steps) < 100


def test_community_modularity_converges_with_default_threshold(spark):
    def modularity(labels: dict) -> float:
        volumes = Counter(labels[node] for edge in edges for node in edge)
        internal_edges = sum(labels[src] == labels[dst] for src, dst in edges)
        return internal_edges / len(edges) - sum(
            (volume / len(edges) / 2) ** 2 for volume in volumes.values()
        )

    rng = random.Random(0)
    nodes = [*range(300)] * 4
    edges = [
        (
            n,
            (
                rng.randrange(300)
                if rng.random() < 0.1
                else n // 30 * 30 + rng.randrange(30)
            ),
        )
        for n in nodes
    ]
    edges = [(src, dst) for src, dst in edges if src != dst]
    graph = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "src long, dst long, weight long"
    )
    default_score, converged_score = (
        modularity(dict(collect_rows(labels)))
        for labels in (detect_communities(graph), detect_communities(graph, 0.0))
    )
    assert (
        default_score
        >= max(converged_score, modularity({n: n // 30 for n in range(300)})) - 0.005
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 900)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
        (-1, -1),
    ]
    members = defaultdict(set)
    for node, label in connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    ).collect():
        members[label].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(500, 900)),
        {1000, 1001},
    ]


def test_identity_resolution_ignores_blank_sessions_and_devices(spark):
    clicks = [
        click(user_id="guest", session_id="s1", ip_address=None),
        click(user_id="member", session_id="s1"),
        click(user_id="partner", session_id="s2"),
        click(user_id="stranger", session_id="", user_agent=""),
        click(user_id="another", session_id="", user_agent=""),
    ]
    expected = [(user, "guest", 3) for user in ("guest", "member", "partner")]
    expected += [(user, user, 1) for user in ("stranger", "another")]
    assert_same_rows(
        resolve_visitor_identities(make_dataframe(spark, clicks)), expected
    )


def test_communities_recover_departments_despite_a_hub(spark, small_keys_are_hot):
    rng, clicks = random.Random(0), []
    for number in range(400):
        department = "abcd"[number % 4]
        pages = [
            f"/{rng.choice(department * 30 + 'abcd')}/{rng.randrange(12)}?n={number}"
            for _ in range(6)
        ]
        clicks += make_session(f"s{number}", ["/", *pages])
    clicks += [click(None), click(0, None), click(0, "/lonely", session_id="lonely")]

    members = defaultdict(set)
    for row in (
        page_communities(make_dataframe(spark, clicks))
        .where("page_path != '/'")
        .collect()
    ):
        members[row.community].add(row.page_path)
        assert row.community_pages in (12, 13) and row.inside_share > 0.5
    assert sorted(members.values(), key=min) == [
        {f"/{name}/{n}" for n in range(12)} for name in "abcd"
    ]
