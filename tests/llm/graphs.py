"""Pure-Python reference implementation of connected components."""


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node, numbered from 0, with the smallest node ID in its component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
