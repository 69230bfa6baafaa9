"""A hierarchical navigable small-world graph over vectors held in memory.

Searches run for many queries at once: every step is a few array operations on a whole
block of beams.
"""

from __future__ import annotations

import numpy as np

# Neighbours that a new vector links to, and the most that any vector keeps.
LINKS = 16
MOST_LINKS = 32
BLOCK = 256
# How many members of a beam are followed in one step.
FOLLOWED = 4


class SmallWorld:
    """Layers of ever fewer vectors; each layer's search starts where the one above ended.

    vectors has unit rows.  Layers are built from the top, and within a layer the
    vectors that higher layers hold come first, so a search can enter anywhere."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 0):
        self.vectors, self.beam = np.ascontiguousarray(vectors, np.float32), beam
        draws = np.random.default_rng(seed).random(len(vectors))
        height = np.floor(-np.log(np.maximum(draws, 1e-12)) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")
        self.entry = order[:1]
        self.layers: list[np.ndarray] = []
        for level in range(int(height.max(initial=0)), -1, -1):
            members = order[: int((height >= level).sum())]
            self._add_layer(members)

    def _add_layer(self, members: np.ndarray) -> None:
        links = np.full((len(self.vectors), MOST_LINKS), -1, np.int32)
        done = 0
        while done < len(members):
            block = members[done : done + min(BLOCK, max(64, done))]
            own = self.vectors[block] @ self.vectors[block].T
            np.fill_diagonal(own, -2)
            near = np.argsort(-own, axis=1)[:, :LINKS]
            found, likeness = block[near], np.take_along_axis(own, near, 1)
            found = np.where(likeness > -2, found, -1)
            if done:
                older, their = self._search(self.vectors[block], self.beam, [*self.layers, links])
                found, likeness = np.hstack([older, found]), np.hstack([their, likeness])
            links[block] = self._choose(found, likeness, LINKS)
            self._link_back(links, block)
            done += len(block)
        self.layers.append(links)

    def _choose(self, found: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
        """Of the found vectors, near ones in different directions: one that is nearer to
        a chosen one than to the vector itself only fills places that stay free."""
        order = np.argsort(np.where(found < 0, 3.0, -likeness), axis=1, kind="stable")
        found, likeness = np.take_along_axis(found, order, 1), np.take_along_axis(likeness, order, 1)
        around = self.vectors[np.maximum(found, 0)]
        between = around @ around.transpose(0, 2, 1)
        hidden, n = found < 0, np.zeros(len(found), int)
        chosen = np.zeros(found.shape, bool)
        for place in range(found.shape[1]):
            taken = ~hidden[:, place] & (n < most)
            chosen[:, place] = taken
            n += taken
            hidden |= taken[:, None] & (between[:, place] > likeness)
        rank = np.argsort(np.where(found < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
        result = np.full((len(found), MOST_LINKS), -1, np.int32)
        result[:, : rank.shape[1]] = np.take_along_axis(found, rank, 1)
        return result

    def _link_back(self, links: np.ndarray, block: np.ndarray) -> None:
        """Let the chosen neighbours know of the new vectors; full lists are chosen anew."""
        to = links[block].ravel()
        new = np.repeat(block, MOST_LINKS)[to >= 0]
        to = to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, new = to[order], new[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        more = np.full((len(targets), counts.max(initial=0)), -1, np.int64)
        more[np.repeat(np.arange(len(targets)), counts), np.arange(len(to)) - np.repeat(first, counts)] = new
        for start in range(0, len(targets), 1024):
            part = slice(start, start + 1024)
            at = targets[part]
            found = np.hstack([links[at], more[part]])
            # A vector that is listed already is not added twice.
            twice = (found[:, :MOST_LINKS, None] == more[part][:, None, :]).any(1)
            found[:, MOST_LINKS:][twice] = -1
            free = (found >= 0).sum(1) <= MOST_LINKS
            packed = np.take_along_axis(found, np.argsort(found < 0, axis=1, kind="stable"), 1)[:, :MOST_LINKS]
            links[at[free]] = packed[free]
            if not free.all():
                full, rows = at[~free], found[~free]
                likeness = np.einsum("bkd,bd->bk", self.vectors[np.maximum(rows, 0)], self.vectors[full])
                links[full] = self._choose(rows, likeness, MOST_LINKS)

    def _search(self, queries: np.ndarray, beam: int, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        start = np.repeat(self.entry, len(queries))
        for links in layers[:-1]:
            start = self._walk(queries, start, 4, links)[0][:, 0]
        return self._walk(queries, start, beam, layers[-1])

    def _walk(self, queries: np.ndarray, start: np.ndarray, beam: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that a beam search finds, best first; -1 fills free places."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        ids[:, 0] = start
        likeness = np.full((n, beam), -3.0, np.float32)
        likeness[:, 0] = np.einsum("bd,bd->b", self.vectors[start], queries)
        followed = ids < 0
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[np.arange(n), start] = True
        active = np.arange(n)
        while len(active):
            place = np.argsort(followed[active], axis=1, kind="stable")[:, :FOLLOWED]
            open_ = ~np.take_along_axis(followed[active], place, 1)
            followed[active[:, None], place] = True
            near = links[np.take_along_axis(ids[active], place, 1)]
            near = np.where(open_[:, :, None], near, -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = (near >= 0) & ~seen[active[:, None], np.maximum(near, 0)]
            row, column = np.nonzero(fresh)
            found = near[row, column]
            seen[active[row], found] = True
            like = np.full(near.shape, -3.0, np.float32)
            like[row, column] = np.einsum("kd,kd->k", self.vectors[found], queries[active[row]])
            every = np.hstack([likeness[active], like])
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            likeness[active] = np.take_along_axis(every, best, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(fresh, near, -1)]), best, 1)
            followed[active] = np.take_along_axis(np.hstack([followed[active], ~fresh]), best, 1)
            active = active[~followed[active].all(1)]
        return ids, likeness

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Places of the nearest vectors that a beam search finds, best first; -1 fills free places."""
        beam = min(beam, len(self.vectors))
        blocks = [self._search(queries[i : i + BLOCK], beam, self.layers)[0] for i in range(0, len(queries), BLOCK)]
        return np.concatenate([np.empty((0, beam), np.int64), *blocks])

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) places with at least that cosine.  A query whose whole beam is
        that near searches again with a beam twice as wide, up to all vectors."""
        rows, found = [], []
        waiting = np.arange(len(queries))
        while len(waiting):
            beam = min(beam, len(self.vectors))
            again = []
            block = max(8, min(BLOCK, 50_000 // beam))
            for start in range(0, len(waiting), block):
                part = waiting[start : start + block]
                ids, likeness = self._search(queries[part], beam, self.layers)
                full = (likeness[:, -1] >= least) & (beam < len(self.vectors))
                again.append(part[full])
                row, column = np.nonzero((likeness >= least) & ~full[:, None])
                rows.append(part[row])
                found.append(ids[row, column])
            waiting, beam = np.concatenate(again), beam * 2
        return np.concatenate([np.empty(0, np.int64), *rows]), np.concatenate([np.empty(0, np.int64), *found])

    def audited_beam(self, least: float, recall: float = 0.99, queries: int = 512, seed: int = 1) -> int:
        """The beam width, doubled until searches find enough of what comparing with all
        vectors finds, on average over the queries, so that a large group of close
        vectors counts no more than lone pairs.  The audit's queries are stored vectors moved away until their
        cosine is just above `least`, so that every one of them has something to find."""
        draw = np.random.default_rng(seed)
        picked = self.vectors[draw.integers(0, len(self.vectors), queries)]
        aside = draw.normal(size=picked.shape).astype(np.float32)
        aside -= (aside * picked).sum(1, keepdims=True) * picked
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        near = least + 0.1 * (1 - least)
        moved = near * picked + np.sqrt(1 - near**2) * aside
        expected = np.concatenate([(moved[i : i + 32] @ self.vectors.T >= least).sum(1) for i in range(0, queries, 32)])
        beam = self.beam
        while beam < len(self.vectors):
            found = np.bincount(self.within(moved, least, beam)[0], minlength=queries)
            if np.mean(np.minimum(found / np.maximum(expected, 1), 1)) >= recall:
                break
            beam *= 2
        return beam
