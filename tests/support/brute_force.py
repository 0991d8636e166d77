"""Brute-force reference implementations for jobs that have no reference SQL."""

from collections import defaultdict, namedtuple
from collections.abc import Callable, Hashable, Iterable, Mapping

from tests.support.compare import run_query

FIELDS = "side id dated account_id matching_reference transaction_type direction currency_code amount".split()
Transaction = namedtuple("Transaction", FIELDS)


def sides(
    data_dir: str, transactions_sql: str
) -> tuple[list[Transaction], list[Transaction]]:
    transactions = [
        Transaction(*row)
        for row in run_query(
            data_dir, f"SELECT {', '.join(FIELDS)} FROM {transactions_sql}"
        )
    ]
    return [t for t in transactions if t.side == "INTERNAL"], [
        t for t in transactions if t.side == "EXTERNAL"
    ]


def group_by_key(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def pairs_by_key(bookings: list, lines: list, key: Callable) -> list[tuple]:
    lines_by_key = group_by_key(lines, key)
    return [
        (booking, line)
        for booking in bookings
        for line in lines_by_key.get(key(booking), ())
    ]


def components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[column] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def maximum_bipartite_matching(adjacency: Mapping[Hashable, list]) -> dict:
    """Find a maximum matching using augmenting paths and return it as a mapping of right nodes to left nodes."""
    matching = {}

    def try_augment(left, visited: set) -> bool:
        for right in sorted(adjacency[left], key=lambda node: node in matching):
            if right not in visited:
                visited.add(right)
                if right not in matching or try_augment(matching[right], visited):
                    matching[right] = left
                    return True
        return False

    for left in adjacency:
        try_augment(left, set())
    return matching
