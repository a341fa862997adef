"""Reference connected-components implementation for validating the distributed versions."""


def compute_components_and_degrees(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return each node's component ID (the smallest reachable node) and degree."""
    neighbours = [set() for _ in range(n_nodes)]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component = {}
    for start in range(n_nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component:
                component[node] = start
                frontier += neighbours[node]
    return [(component[node], len(neighbours[node])) for node in range(n_nodes)]
