"""Brute-force reference implementations of the distributed operators."""


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
