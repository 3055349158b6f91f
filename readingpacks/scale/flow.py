"""Maximum flow from suppliers to consumers in a small connected bipartite graph."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence


def max_bipartite_flow(
    supply: Mapping[str, int],
    suppliers_by_consumer: Mapping[str, Sequence[str]],
    capacity: int,
) -> dict[tuple[str, str], int]:
    """Return a maximum flow as amounts per (supplier, consumer), with each consumer limited to ``capacity``.

    Consumers are filled one at a time along augmenting paths: once a consumer's suppliers are exhausted, units may be
    reassigned to it from another consumer that can be supplied elsewhere. The result is independent of input order.
    """
    remaining_supply = dict(supply)
    flow: dict[str, Counter[str]] = defaultdict(Counter)

    def find_augmenting_path(start: str) -> list[tuple[str, str, int]]:
        """Return the (supplier, consumer, sign) updates that add a unit to ``start``; the last uses spare supply."""
        queue, visited = deque([(start, [])]), {start}
        while queue:
            consumer, path = queue.popleft()
            for supplier in sorted(suppliers_by_consumer[consumer]):
                extended_path = [*path, (supplier, consumer, 1)]
                if remaining_supply[supplier]:
                    return extended_path
                for other_consumer in sorted(set(+flow[supplier]) - visited):
                    visited.add(other_consumer)
                    queue.append(
                        (
                            other_consumer,
                            [*extended_path, (supplier, other_consumer, -1)],
                        )
                    )
        return []

    for start in sorted(suppliers_by_consumer):
        remaining_capacity = capacity
        while remaining_capacity and (path := find_augmenting_path(start)):
            source = path[-1][0]
            amount = min(
                remaining_capacity,
                remaining_supply[source],
                *(
                    flow[supplier][consumer]
                    for supplier, consumer, sign in path
                    if sign < 0
                ),
            )
            for supplier, consumer, sign in path:
                flow[supplier][consumer] += sign * amount
            remaining_supply[source] -= amount
            remaining_capacity -= amount
    return {
        (supplier, consumer): amount
        for supplier, outflows in flow.items()
        for consumer, amount in (+outflows).items()
    }
