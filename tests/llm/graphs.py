"""Brute-force reference implementations for the graph operators."""

from collections.abc import Iterable, Sequence


def components_and_degrees(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return, for each row, the minimum ID in its connected component and its degree. Edges are row index pairs."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    component_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(component_ids, degrees))
