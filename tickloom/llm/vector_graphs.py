"""Neighbour graphs over the vectors of one shard, built and searched in NumPy for many vectors at once.

Vectors have length 1, so the largest dot product is the nearest. A graph is a matrix
with the neighbours of each vector in a row, padded with -1.
"""

from __future__ import annotations

import numpy as np

CHUNK = 512       # queries searched together
MOST_BACK = 32    # new neighbours that one vector can get from one batch


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest places found for each query and their dot products, nearest first.

    ``starts`` has a row of places for each query. Missing places are -1 with a product of -inf.
    """
    parts = [_search(vectors, links, queries[k:k + CHUNK], starts[k:k + CHUNK], min(beam, len(vectors)))
             for k in range(0, len(queries), CHUNK)]
    if not parts:
        return np.empty((0, beam), np.int64), np.empty((0, beam), np.float32)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _search(vectors, links, queries, starts, beam):
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, -1] = True  # where -1 points
    found = np.full((len(queries), beam), -1, dtype=np.int64)
    near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    done = np.ones((len(queries), beam), dtype=bool)
    active, new, step = rows, starts, max(4, beam // 16)  # places expanded for each query in one pass
    while True:
        new = np.sort(new, axis=1)
        fresh = ~seen[active[:, None], new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        at, column = np.nonzero(fresh)
        places = new[at, column]
        seen[active[at], places] = True
        products = np.full(new.shape, -np.inf, dtype=np.float32)
        products[at, column] = np.einsum("ij,ij->i", vectors[places], queries[active[at]])
        all_near = np.concatenate([near[active], products], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate([found[active], new], axis=1), order, axis=1)
        waiting = np.concatenate([done[active], ~fresh], axis=1)
        done[active] = np.take_along_axis(waiting, order, axis=1)
        active = active[~done[active].all(axis=1)]
        if not len(active):
            break
        following = np.argsort(done[active], axis=1, kind="stable")[:, :step]
        open_ = ~np.take_along_axis(done[active], following, axis=1)
        done[active[:, None], following] = True
        new = links[np.where(open_, found[active[:, None], following], -1)]
        new = np.where(open_[:, :, None], new, -1).reshape(len(active), -1)
    found[np.isinf(near)] = -1
    return found, near


def diverse(vectors: np.ndarray, nodes: np.ndarray, options: np.ndarray, most: int, relax: float = 1.0,
            fill: bool = False) -> np.ndarray:
    """Choose up to ``most`` neighbours for each node from a row of ``options``.

    Nearest first, an option is left out if one already chosen is nearer to it than the
    node is, by the factor ``relax``. With ``fill``, free places go to the nearest left out.
    """
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == nodes[:, None]] = -1
    chosen = np.full((len(nodes), most), -1, dtype=np.int64)
    for k in range(0, len(nodes), 256):
        part = options[k:k + 256]
        near = np.einsum("bcd,bd->bc", vectors[part], vectors[nodes[k:k + 256]])
        near[part < 0] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")
        part, near = np.take_along_axis(part, order, axis=1), np.take_along_axis(near, order, axis=1)
        between = vectors[part] @ vectors[part].transpose(0, 2, 1)
        alive, kept = part >= 0, np.zeros(part.shape, dtype=bool)
        for c in range(part.shape[1]):
            kept[:, c] = alive[:, c] & (kept.sum(axis=1) < most)
            alive &= ~(kept[:, c, None] & (relax ** 2 * (1 - between[:, c]) <= 1 - near))
        rank = np.where(kept, 0, 1) if fill else np.where(kept, 0, 2)
        rank[part < 0] = 2
        order = np.argsort(rank, axis=1, kind="stable")[:, :most]
        picked = np.where(np.take_along_axis(rank, order, axis=1) < 2, np.take_along_axis(part, order, axis=1), -1)
        chosen[k:k + 256, :picked.shape[1]] = picked
    return chosen


def link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, relax: float = 1.0, fill: bool = False) -> None:
    """Let the neighbours of ``nodes`` know them too, choosing anew among old and new neighbours."""
    source, target = np.repeat(nodes, links.shape[1]), links[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    targets, first, row = np.unique(target, return_index=True, return_inverse=True)
    rank = np.arange(len(target)) - first[row]
    extra = np.full((len(targets), MOST_BACK), -1, dtype=np.int64)
    extra[row[rank < MOST_BACK], rank[rank < MOST_BACK]] = source[rank < MOST_BACK]
    links[targets] = diverse(vectors, targets, np.concatenate([links[targets], extra], axis=1), links.shape[1], relax, fill)


class LayeredGraph:
    """A hierarchical navigable small world: layer k holds the first ``len(vectors) / 16**k`` vectors.

    Callers pass vectors in random order. A search starts from every vector of the top
    layer and goes down layer by layer.
    """

    LINKS, BUILD_BEAM, SHRINK, TOP = 24, 64, 16, 64

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > self.TOP:
            sizes.append(-(-sizes[-1] // self.SHRINK))
        self.top = sizes.pop() if len(sizes) > 1 else len(vectors)
        self.layers = layers or []
        if layers is None:
            for size in reversed(sizes):
                self.layers.insert(0, self._build(size))

    def _build(self, size: int) -> np.ndarray:
        links = np.full((size, self.LINKS), -1, dtype=np.int64)
        start = 0
        while start < size:
            nodes = np.arange(start, min(size, max(self.TOP, start + min(start, CHUNK))))
            together = self.vectors[nodes] @ self.vectors[nodes].T
            options = nodes[np.argsort(-together, axis=1)[:, :self.LINKS + 1]]
            if start:
                found = beam_search(self.vectors[:start], links[:start], self.vectors[nodes],
                                    self._entries(self.vectors[nodes], start), self.BUILD_BEAM)[0]
                options = np.concatenate([options, found], axis=1)
            links[nodes] = diverse(self.vectors, nodes, options, self.LINKS, fill=True)
            link_back(self.vectors, links, nodes, fill=True)
            start = nodes[-1] + 1
        return links

    def _entries(self, queries: np.ndarray, below: int) -> np.ndarray:
        """Where to start: the nearest places of the top layer that are under ``below``."""
        return np.argsort(-(queries @ self.vectors[:min(self.top, below)].T), axis=1)[:, :8]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        places = self._entries(queries, len(self.vectors))
        for links in reversed(self.layers[1:]):
            places = beam_search(self.vectors[:len(links)], links, queries, places, 8)[0]
        return beam_search(self.vectors, self.layers[0], queries, places, beam)


def pruned_graph(vectors: np.ndarray, most: int = 32, beam: int = 64, relax: float = 1.2) -> tuple[np.ndarray, int]:
    """A directed graph with robust pruning, and the place where searches start.

    It begins with random neighbours. In two passes, a greedy search for every vector
    proposes neighbours, and pruning keeps diverse ones; the second pass relaxes the
    pruning, which leaves long links for searches to travel on.
    """
    count = len(vectors)
    draw = np.random.default_rng(count)
    links = draw.integers(0, count, (count, most))
    links[links == np.arange(count)[:, None]] = -1
    start = int(np.argmax(vectors @ vectors.mean(axis=0)))
    for factor in (1.0, relax):
        order = draw.permutation(count)
        for k in range(0, count, CHUNK):
            nodes = order[k:k + CHUNK]
            found = beam_search(vectors, links, vectors[nodes], np.full((len(nodes), 1), start), beam)[0]
            links[nodes] = diverse(vectors, nodes, np.concatenate([found, links[nodes]], axis=1), most, factor)
            link_back(vectors, links, nodes, factor)
    return links, start
