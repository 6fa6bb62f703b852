"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import product

import pytest

from docferry.audits.ownership import find_near_miss_roots
from docferry.operators import chains
from docferry.operators.prefixes import prefix_join
from docferry.operators.rows import (
    first_row_per_key,
    left_join_salting_nulls,
    diff_rows,
)
from docferry.operators.walk import walk
from docferry.runtime import materialize
from docferry.schemas import ACCOUNTS, FOLDER_MANIFEST, SOURCE_ITEMS, Table
from tests.support.tables import bag, create_dataframe, collect_as_dict

LINKS = Table("links", {"id": "bigint", "parent_id": "bigint"})


def words(alphabet, max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def get_ancestor_chain(node, parents):
    """Return the node followed by its ancestors, and whether the chain reaches a cycle."""
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node in visited


@pytest.fixture
def parents():
    """Return a node-to-parent map with a chain, cycles of various lengths with tails, and random links."""
    randrange = random.Random(1).randrange
    links = {node: node - 1 for node in range(1, 70)} | {0: None}
    for start, length in ((100, 1), (200, 2), (300, 16), (400, 37)):
        links |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
        links |= {
            start + length + offset: start + length + offset - 1 for offset in range(5)
        }
    return links | {node: randrange(990, 1200) for node in range(1000, 1200)}


def test_prefix_join_finds_exactly_the_literal_prefixes(spark):
    texts = words("a%/𝒜", 4)
    prefixes = [None, *words("a%/𝒜", 3)[::2]]
    texts_df = create_dataframe(spark, Table("rows", {"text": "string"}), zip(texts))
    prefixes_df = create_dataframe(
        spark, Table("prefixes", {"start": "string"}), zip(prefixes)
    )
    expected = Counter(
        (text, prefix)
        for text in texts
        for prefix in prefixes[1:]
        if text.startswith(prefix)
    )
    assert (
        bag(prefix_join(texts_df, "text", prefixes_df, "start"), "text", "start")
        == expected
    )


def test_near_misses_are_exactly_the_pairs_within_edit_distance_one(spark):
    names = words("ab𝒜", 3)
    folders = [f"C/{name}" for name in names]
    roots = [f"c/{name}/" for name in names]

    def generate_edits(name):
        splits = [(name[:index], name[index:]) for index in range(len(name) + 1)]
        return {
            left + char + right[skip:]
            for left, right in splits
            for char in ("", *"ab𝒜/")
            for skip in (0, 1)
        }

    candidates = [
        (root, folder, root.rstrip("/"), folder.lower())
        for root in roots
        for folder in folders
    ]
    expected = Counter(
        (root, folder, int(a != b))
        for root, folder, a, b in candidates
        if b in generate_edits(a)
    )
    near_misses_df = find_near_miss_roots(
        create_dataframe(spark, ACCOUNTS, zip(roots, roots)),
        create_dataframe(spark, FOLDER_MANIFEST, [{"folder_path": f} for f in folders]),
    )
    assert bag(near_misses_df, "account_id", "folder_path", "distance") == expected


def test_first_row_per_key_sorts_nulls_last(spark):
    df = create_dataframe(
        spark, LINKS, [(1, None), (1, 9), (1, 5), (2, None), (None, 3), (None, 2)]
    )
    assert collect_as_dict(
        first_row_per_key(df, ["id"], ["parent_id"]), "id", "parent_id"
    ) == {1: 5, 2: None, None: 2}


def test_salted_null_keys_stay_unmatched_and_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(4000).selectExpr("id", "if(id < 2, string(id), NULL) AS key")
    # Include every salt value as a right-side join key to expose false matches.
    right_df = left_df.selectExpr(
        "coalesce(key, string(xxhash64(id, key))) AS key", "id AS found"
    )
    joined_df = left_join_salting_nulls(left_df, right_df, "key")
    assert bag(joined_df, "found") == Counter({(0,): 1, (1,): 1, (None,): 3998})
    assert max(bag(joined_df, "spark_partition_id()", "found").values()) < 700


def test_diff_rows_distinguishes_null_values_from_missing_rows(spark):
    before_df = create_dataframe(
        spark, LINKS, [(1, None), (2, None), (3, None), (4, 4)]
    )
    after_df = create_dataframe(spark, LINKS, [(1, None), (2, 7), (4, None), (5, None)])
    assert collect_as_dict(
        diff_rows(before_df, after_df, "id"),
        "id",
        "change",
        "old_parent_id",
        "parent_id",
    ) == {
        2: ("update", None, 7),
        3: ("delete", None, None),
        4: ("update", 4, None),
        5: ("insert", None, None),
    }


def test_follow_parent_chains_finds_roots_and_cycles(spark, parents):
    expected = {}
    for node in parents:
        chain, has_cycle = get_ancestor_chain(node, parents)
        expected[node] = (
            (None, None, None)
            if has_cycle
            else (parents[chain[-1]], len(chain), tuple(reversed(chain)))
        )
    chains_df = chains.follow_parent_chains(
        create_dataframe(spark, LINKS, parents.items()).selectExpr(
            "*", "array(id) AS trail"
        ),
        ["trail"],
    )
    assert (
        collect_as_dict(
            chains_df,
            "id",
            *(f"if(endless, NULL, {column})" for column in ("top", "hops", "trail")),
        )
        == expected
    )


@pytest.mark.parametrize("length", [3, 4, 15, 16, 17])
def test_cycle_does_not_truncate_chain_at_iteration_boundary(spark, length):
    links = {node: node - 1 for node in range(1, length + 1)} | {100: 101, 101: 100}
    acyclic_df = chains.follow_parent_chains(
        create_dataframe(spark, LINKS, links.items())
    ).filter("NOT endless")
    assert collect_as_dict(acyclic_df, "id", "hops") == {
        node: node for node in range(1, length + 1)
    }


def test_ancestors_stops_before_revisiting_a_node(spark, parents):
    chains_by_node = {node: get_ancestor_chain(node, parents)[0] for node in parents}
    expected = Counter(
        (node, chain[hops], hops)
        for node, chain in chains_by_node.items()
        for hops in range(1, len(chain))
    )
    links_df = create_dataframe(spark, LINKS, parents.items())
    assert (
        bag(chains.ancestors(links_df).filter("ancestor_id NOT BETWEEN 990 AND 999"))
        == expected
    )


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(200)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }
    assert (
        collect_as_dict(
            chains.connected_components(
                create_dataframe(spark, LINKS, edges).toDF("a", "b")
            ),
            "id",
            "component",
        )
        == expected
    )


def walk_breadth_first(rows, root, prefix):
    visited, paths, frontier, depth = (
        {("folder", root): None},
        {root: prefix},
        {root},
        0,
    )
    while frontier:
        depth += 1
        candidates = sorted(
            (
                (
                    paths[parent_id]
                    if item_type == "file"
                    else f"{paths[parent_id]}/{name}".lstrip("/")
                ),
                name,
                parent_id,
                item_type,
                item_id,
            )
            for item_id, parent_id, item_type, name in rows
            if parent_id in frontier
        )
        frontier = set()
        for path, name, parent_id, item_type, item_id in candidates:
            if (item_type, item_id) not in visited:
                visited[item_type, item_id] = (
                    item_type,
                    item_id,
                    parent_id,
                    name,
                    path,
                    depth,
                )
                if item_type == "folder":
                    paths[item_id] = path
                    frontier.add(item_id)
    return Counter(row for row in visited.values() if row)


@pytest.mark.parametrize(
    ("seed", "root", "prefix"), [(1, "0", "Clients"), (2, "3", "")]
)
def test_walk_matches_breadth_first_search_on_random_listing(spark, seed, root, prefix):
    choice = random.Random(seed).choice
    ids = [str(number) for number in range(60)]
    item_types = ["folder", "folder", "file"]
    names = ["a", "a b", "a!", "b"]
    rows = [
        (choice(ids), choice(ids), choice(item_types), choice(names))
        for _ in range(220)
    ]
    rows += [(choice(ids), root, "folder", name) for name in ("a", "a", "a b")]
    expected = walk_breadth_first(rows, root, prefix)
    items_df = walk(create_dataframe(spark, SOURCE_ITEMS, rows), root, prefix).items()
    assert len(expected) > 40
    assert (
        bag(items_df, "type", "item_id", "parent_id", "name", "path", "depth")
        == expected
    )


def test_walk_traverses_deep_tree_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df, label: materialize_calls.append(label) or materialize(df, label),
    )
    rows = [(str(level), str(level - 1), "folder", "d") for level in range(1, 1501)] + [
        ("1", "1500", "file", "deep")
    ]
    files_df = walk(create_dataframe(spark, SOURCE_ITEMS, rows)).files()
    assert collect_as_dict(files_df, "name", "depth", "path") == {
        "deep": (1501, "Clients" + "/d" * 1500)
    }
    assert len(materialize_calls) == 6
